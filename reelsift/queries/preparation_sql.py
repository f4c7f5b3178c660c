"""DuckDB reference SQL for the cleaning and splitting queries."""

from reelsift.queries.common_sql import CATALOG, CLEAN, CLEAN_NEW, SPLIT, build_query

CLEAN_RATINGS = build_query(CLEAN, "SELECT * FROM clean")

CLEAN_MOVIES = build_query(CATALOG, "SELECT * FROM latest_movies")

CLEANING_AUDIT = build_query(
    SPLIT,
    """
    outcomes AS (
        SELECT user_id, movie_id,
               CASE WHEN r.rating IS NULL OR NOT isfinite(r.rating) THEN 'no_rating'
                    WHEN r.rating < 0.5 THEN 'below_minimum'
                    WHEN row_no < max(row_no) FILTER (isfinite(r.rating) AND r.rating >= 0.5)
                                  OVER (PARTITION BY user_id, movie_id, rated_at) THEN 'superseded'
                    WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
                    ELSE coalesce(side, 'short_history') END AS outcome
        FROM ratings r LEFT JOIN sides USING (user_id, movie_id, rated_at)
    )""",
    """
    SELECT outcome, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT movie_id) AS movie_count
    FROM (SELECT unnest(['no_rating', 'below_minimum', 'superseded', 'unknown_movie',
                         'short_history', 'test', 'train']) AS outcome)
    LEFT JOIN outcomes USING (outcome) GROUP BY outcome
    """,
)

TEMPORAL_SPLIT = build_query(SPLIT, "SELECT * FROM sides")

TEMPORAL_LEAKAGE_CHECK = build_query(
    CLEAN,
    CLEAN_NEW,
    """
    SELECT user_id, last_train_at, min(rated_at) AS first_test_at,
           count(*) FILTER (rated_at < last_train_at) AS leaking_rows
    FROM clean_new
    JOIN (SELECT user_id, max(rated_at) AS last_train_at FROM clean GROUP BY ALL) USING (user_id)
    GROUP BY ALL HAVING first_test_at < last_train_at
    """,
)

SEEN_MOVIES = build_query(
    SPLIT,
    """
    SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids,
           count(DISTINCT movie_id) AS seen_count
    FROM train GROUP BY user_id
    """,
)

USER_MOVIE_MATRIX = build_query(
    SPLIT,
    """
    SELECT user_id, movie_id, avg(rating) AS mean_rating, count(*) AS rating_count
    FROM train GROUP BY ALL
    """,
)
