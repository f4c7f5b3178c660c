"""DuckDB reference SQL that fully recomputes the incrementally refreshed tables."""

from reelsift.queries.common_sql import CATALOG, CLEAN, CLEAN_NEW, build_query
from reelsift.queries.ingest_sql import CATALOG_SNAPSHOT
from reelsift.queries.retrieval_sql import neighbors

_MERGED = (
    CLEAN,
    CLEAN_NEW,
    """
    merged AS (
        SELECT user_id, movie_id, rated_at, coalesce(n.rating, o.rating) AS rating,
               CASE WHEN o.rating IS NULL THEN 'inserted' WHEN n.rating <> o.rating THEN 'updated'
                    ELSE 'unchanged' END AS change_kind
        FROM clean o FULL JOIN clean_new n USING (user_id, movie_id, rated_at)
    )""",
)

RATINGS_UPSERT = build_query(_MERGED, "SELECT * FROM merged")

MOVIES_UPSERT = build_query(
    CATALOG,
    CATALOG_SNAPSHOT,
    """
    SELECT n.*, CASE WHEN o.movie_id IS NULL THEN 'inserted'
                     WHEN n.title IS DISTINCT FROM o.title OR n.genre_list <> o.genre_list
                     THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM edition n LEFT JOIN latest_movies o ON n.movie_id = o.movie_id
    UNION ALL
    SELECT *, 'unchanged' FROM latest_movies ANTI JOIN edition USING (movie_id)
    """,
)

RATING_STATS_REFRESH = build_query(
    _MERGED,
    " UNION ALL ".join(f"""
        SELECT '{kind}' AS kind, {kind}_id AS entity_id, count(*) AS rating_count,
               avg(rating) AS mean_rating,
               count(*) FILTER (change_kind <> 'inserted') AS previous_count
        FROM merged GROUP BY ALL""" for kind in ("user", "movie")),
)

ITEM_NEIGHBORS_REFRESH = build_query(
    _MERGED,
    neighbors("earlier", "clean"),
    neighbors("later", "merged"),
    """
    SELECT later.*, earlier.rank_no AS previous_rank
    FROM later LEFT JOIN earlier USING (movie_id, neighbor_id)
    """,
)
