"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from reelsift.queries.common_sql import (
    CLEAN,
    CLEAN_NEW,
    FEED_LISTS,
    LIVE_EVENTS,
    MOVIE_GENRES,
    REQUESTED_USERS,
    SPLIT,
    build_query,
)
from reelsift.queries.feeds_sql import TOP_K_PER_USER
from reelsift.queries.retrieval_sql import popular_lists

STREAM_CLEAN_RATINGS = build_query(CLEAN_NEW, "SELECT * FROM clean_new")

STREAM_POPULARITY_SCORES = build_query(
    CLEAN,
    """
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
           ln(1 + count(*)) * avg(rating) / 5 AS score
    FROM clean GROUP BY movie_id
    """,
)

STREAM_WEEKLY_POPULARITY = build_query(
    CLEAN,
    """
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start
                              ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank_no,
           movie_id, rating_count, score
    FROM (SELECT epoch(date_trunc('week', make_timestamp(rated_at * 1000000)))::BIGINT AS week_start,
                 movie_id, count(*) AS rating_count, ln(1 + count(*)) * avg(rating) / 5 AS score
          FROM clean GROUP BY ALL)
    QUALIFY rank_no <= 10
    """,
)

STREAM_USER_GENRE_AFFINITY = build_query(
    LIVE_EVENTS,
    MOVIE_GENRES,
    """
    SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS affinity
    FROM live_events JOIN movie_genres USING (movie_id) GROUP BY ALL
    """,
)

STREAM_HOLDOUT = build_query(
    SPLIT,
    """
    SELECT * EXCLUDE (side), count(*) OVER (PARTITION BY user_id) - 1 AS train_rows
    FROM sides QUALIFY side = 'test'
    """,
)

STREAM_HIT_MONITOR = build_query(
    LIVE_EVENTS,
    FEED_LISTS,
    """
    SELECT retriever, (floor(rated_at / 86400) * 86400)::BIGINT AS day_start,
           count(*) AS liked_events, count(*) FILTER (rank_no <= 10) AS hit_events,
           hit_events / liked_events AS hit_share
    FROM (FROM live_events, (SELECT DISTINCT retriever FROM candidate_feed) WHERE rating >= 4)
    LEFT JOIN feed_lists USING (retriever, user_id, movie_id) GROUP BY retriever, day_start
    """,
)

STREAM_TOP_K = TOP_K_PER_USER

STREAM_RECOMMEND_REQUESTS = build_query(
    SPLIT,
    REQUESTED_USERS,
    popular_lists("requested", 10),
    """
    SELECT DISTINCT request_id, rank_no, user_id, movie_id, score
    FROM user_requests JOIN popular_lists USING (user_id)
    """,
)
