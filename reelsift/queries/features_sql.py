"""DuckDB reference SQL for the profile and feature queries."""

from reelsift.queries.common_sql import MOVIE_GENRES, SPLIT, build_query

_STATISTICS = (
    SPLIT,
    MOVIE_GENRES,
    """
    overall AS (
        SELECT count(*) AS train_rows, count(DISTINCT user_id) AS user_count,
               count(DISTINCT movie_id) AS movie_count, avg(rating) AS mean_rating,
               count(*) / nullif(count(DISTINCT movie_id), 0) AS mean_movie_count
        FROM train
    ),
    user_stats AS (SELECT user_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY ALL),
    movie_stats AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY ALL),
    affinities AS (
        SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS affinity
        FROM train JOIN movie_genres USING (movie_id) GROUP BY ALL
    ),
    user_sets AS (SELECT user_id, list_sort(list(genre)) AS genres FROM affinities GROUP BY ALL),
    movie_sets AS (SELECT movie_id, list_sort(list(genre)) AS genres FROM movie_genres GROUP BY ALL)""",
)


def features_ctes(candidates_sql: str) -> tuple:
    """Build the CTEs for ``featured``, which adds the nine features to the rows of ``candidates_sql``."""
    return (
        _STATISTICS,
        f"""
    candidates AS ({candidates_sql}),
    shared_genres AS (
        SELECT user_id, movie_id, count(*) AS shared, avg(affinity) AS affinity
        FROM (SELECT DISTINCT user_id, movie_id FROM candidates)
        JOIN movie_genres USING (movie_id) JOIN affinities USING (user_id, genre) GROUP BY ALL
    ),
    featured AS (
        SELECT c.* EXCLUDE (score), score AS candidate_score,
               coalesce(u.n, 0)::DOUBLE AS user_rating_count,
               coalesce(u.mean, mean_rating) AS user_avg_rating,
               coalesce(m.n, mean_movie_count) AS item_rating_count,
               coalesce(m.mean, mean_rating) AS item_avg_rating,
               ln(1 + coalesce(m.n, 0)) AS item_popularity_score,
               coalesce(shared / len(ms.genres), 0) AS user_item_genre_overlap,
               coalesce(shared / (len(ms.genres) + len(us.genres) - shared), 0)
                   AS user_item_genre_jaccard,
               coalesce(affinity, mean_rating) AS user_item_genre_affinity
        FROM candidates c
        LEFT JOIN user_stats u USING (user_id) LEFT JOIN movie_stats m USING (movie_id)
        LEFT JOIN user_sets us USING (user_id) LEFT JOIN movie_sets ms USING (movie_id)
        LEFT JOIN shared_genres USING (user_id, movie_id), overall
    )""",
    )


GLOBAL_RATING_STATS = build_query(_STATISTICS, "SELECT * FROM overall")

USER_FEATURES = build_query(
    _STATISTICS,
    """
    SELECT user_id, n AS user_rating_count, mean AS user_avg_rating,
           coalesce(genres, []) AS genre_set
    FROM user_stats LEFT JOIN user_sets USING (user_id)
    """,
)

MOVIE_FEATURES = build_query(
    _STATISTICS,
    """
    SELECT movie_id, coalesce(n, 0) AS item_rating_count, mean AS item_avg_rating,
           ln(1 + coalesce(n, 0)) AS item_popularity_score, coalesce(s.genres, []) AS genre_set
    FROM latest_movies LEFT JOIN movie_stats USING (movie_id) LEFT JOIN movie_sets s USING (movie_id)
    """,
)

USER_GENRE_AFFINITY = build_query(_STATISTICS, "SELECT * FROM affinities")

_FEED_WITH_FEATURES = features_ctes(
    "SELECT row_no, user_id, movie_id, score FROM candidate_feed WHERE isfinite(score)"
)

CANDIDATE_STAT_FEATURES = build_query(
    _FEED_WITH_FEATURES,
    """
    SELECT * EXCLUDE (user_item_genre_overlap, user_item_genre_jaccard, user_item_genre_affinity)
    FROM featured
    """,
)

CANDIDATE_GENRE_FEATURES = build_query(
    _FEED_WITH_FEATURES,
    """
    SELECT row_no, user_id, movie_id,
           user_item_genre_overlap, user_item_genre_jaccard, user_item_genre_affinity
    FROM featured
    """,
)
