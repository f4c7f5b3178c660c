"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favor readability, using brute force where that is simplest.
They are intended for small tables and share no logic with the Spark implementation.
"""


def build_query(*parts: str | tuple) -> str:
    """Build a query from CTEs followed by a final SELECT, deduplicating repeated CTE fragments."""

    def flatten(part: str | tuple) -> list[str]:
        return (
            [part]
            if isinstance(part, str)
            else [fragment for child in part for fragment in flatten(child)]
        )

    *ctes, select = flatten(parts)
    return f"WITH {','.join(dict.fromkeys(ctes))}\n{select}" if ctes else select


def clean_events_cte(name: str, table: str, known_only: bool = True) -> str:
    """Build the CTE ``name`` with the valid, deduplicated rating events from ``table``."""
    catalog_filter = (
        "AND movie_id IN (SELECT movie_id FROM movies)" if known_only else ""
    )
    return f"""
    {name} AS (
        SELECT user_id, movie_id, rated_at, rating, row_no FROM {table}
        WHERE isfinite(rating) AND rating >= 0.5 {catalog_filter}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_at ORDER BY row_no DESC) = 1
    )"""


CLEAN = clean_events_cte("clean", "ratings")
CLEAN_NEW = clean_events_cte("clean_new", "new_ratings")
LIVE_EVENTS = clean_events_cte("live_events", "new_ratings", known_only=False)


def split(test_count: int) -> tuple:
    """Build the temporal split CTEs: ``sides``, ``train``, ``train_users`` and ``relevant``."""
    return (
        CLEAN,
        f"""
    sides AS (
        SELECT user_id, movie_id, rated_at, rating,
               CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
                         <= {test_count} THEN 'test' ELSE 'train' END AS side
        FROM clean QUALIFY count(*) OVER (PARTITION BY user_id) >= {test_count} + 2
    ),
    train AS (SELECT * FROM sides WHERE side = 'train'),
    train_users AS (SELECT DISTINCT user_id FROM train),
    relevant AS (SELECT DISTINCT user_id, movie_id FROM sides WHERE side = 'test' AND rating >= 4)""",
    )


SPLIT = split(1)


def strip_whitespace(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def catalog(name: str, table: str) -> str:
    """Build the CTE ``name`` with the deduplicated movies from ``table`` and their parsed genres."""
    return f"""
    {name} AS (
        SELECT movie_id, title, genres,
               CASE WHEN {strip_whitespace("genres")} <> '(no genres listed)'
                    THEN [g FOR g IN [{strip_whitespace("p")} FOR p IN string_split(genres, '|')] IF g <> '']
                    ELSE [] END AS genre_list
        FROM {table} QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_no DESC) = 1
    )"""


CATALOG = catalog("latest_movies", "movies")
MOVIE_GENRES = (
    CATALOG,
    """
    movie_genres AS (SELECT DISTINCT movie_id, unnest(genre_list) AS genre FROM latest_movies)""",
)

REQUESTED_USERS = """
    requested AS (SELECT DISTINCT user_id FROM user_requests WHERE user_id IS NOT NULL)"""

FEED_LISTS = """
    feed_lists AS (
        SELECT retriever, user_id,
               row_number() OVER (PARTITION BY retriever, user_id
                                  ORDER BY max(score) DESC, movie_id)::INTEGER AS rank_no,
               movie_id, max(score) AS score
        FROM candidate_feed WHERE isfinite(score) GROUP BY retriever, user_id, movie_id
    )"""


def top_k_unseen_cte(
    name: str, scores_sql: str, count: int, seen: str = "train"
) -> str:
    """Build the CTE ``name`` with each user's top ``count`` unseen movies from ``scores_sql``."""
    return f"""
    {name} AS (
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank_no,
               movie_id, score
        FROM ({scores_sql}) ANTI JOIN {seen} USING (user_id, movie_id) QUALIFY rank_no <= {count}
    )"""


def hybrid_merge_sql(weights: dict[str, float], count: int) -> str:
    """Build a SELECT that merges the candidate relations in ``weights`` by weighted min-max score."""
    weighted_scores_sql = " UNION ALL ".join(
        f"""SELECT user_id, movie_id, {weight}::DOUBLE * coalesce(
                (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0), 1
            ) AS part FROM {relation}""" for relation, weight in weights.items()
    )
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY round(sum(part), 9) DESC, movie_id)::INTEGER AS rank_no,
           movie_id, sum(part) AS score, count(*)::INTEGER AS retriever_count
    FROM ({weighted_scores_sql}) GROUP BY user_id, movie_id QUALIFY rank_no <= {count}"""
