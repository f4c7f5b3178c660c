"""DuckDB reference SQL for the queries on external candidate lists."""

from reelsift.queries.common_sql import FEED_LISTS, SPLIT, hybrid_merge_sql, build_query

SCALED_FEED = (
    FEED_LISTS,
    """
    scaled_feed AS (
        SELECT retriever, user_id, movie_id, score AS raw_score,
               coalesce((score - min(score) OVER w) / nullif(max(score) OVER w - min(score) OVER w, 0),
                        1) AS scaled_score
        FROM feed_lists WHERE rank_no <= 100 WINDOW w AS (PARTITION BY retriever)
    )""",
)

TOP_K_PER_USER = build_query(FEED_LISTS, "SELECT * FROM feed_lists WHERE rank_no <= 10")

NORMALIZE_RETRIEVER_SCORES = build_query(SCALED_FEED, "SELECT * FROM scaled_feed")

_WEIGHTS = {"trending": 0.20, "covisit": 0.55, "content": 0.15, "editorial": 0.10}
_TOP_CANDIDATES_TEMPLATE = "(FROM feed_lists WHERE retriever = '{}' AND rank_no <= 100)"

MERGE_RETRIEVER_LISTS = build_query(
    FEED_LISTS,
    hybrid_merge_sql(
        {
            _TOP_CANDIDATES_TEMPLATE.format(name): weight
            for name, weight in _WEIGHTS.items()
        },
        100,
    ),
)

RETRIEVER_OVERLAP = build_query(
    FEED_LISTS,
    "sizes AS (SELECT retriever, count(*) AS pairs FROM feed_lists GROUP BY retriever)",
    """
    SELECT *, shared_pairs / (pairs_a + pairs_b - shared_pairs) AS jaccard
    FROM (SELECT a.retriever AS retriever_a, b.retriever AS retriever_b,
                 a.pairs AS pairs_a, b.pairs AS pairs_b,
                 (SELECT count(*) FROM feed_lists x JOIN feed_lists y USING (user_id, movie_id)
                  WHERE x.retriever = a.retriever AND y.retriever = b.retriever) AS shared_pairs
          FROM sizes a JOIN sizes b ON a.retriever < b.retriever)
    """,
)

RETRIEVER_RULE_CHECK = build_query(
    SPLIT,
    """
    marked AS (
        SELECT *, (user_id, movie_id) AS pair,
               count(DISTINCT movie_id) OVER (PARTITION BY retriever, user_id) AS list_size,
               EXISTS (FROM train t WHERE t.user_id = f.user_id AND t.movie_id = f.movie_id) AS seen,
               movie_id IN (SELECT movie_id FROM movies) AS known
        FROM candidate_feed f
    )""",
    """
    SELECT retriever, count(*) AS row_count,
           count(*) FILTER (score IS NULL OR NOT isfinite(score)) AS bad_score_rows,
           count(*) - count(DISTINCT pair) AS repeated_rows,
           count(DISTINCT pair) FILTER (seen) AS seen_pairs,
           count(DISTINCT pair) FILTER (NOT known) AS unknown_movie_pairs,
           count(DISTINCT user_id) FILTER (list_size > 100) AS overlong_lists
    FROM marked GROUP BY retriever
    """,
)

CATALOG_COVERAGE = build_query(
    FEED_LISTS,
    """
    SELECT retriever, count(DISTINCT movie_id) AS catalog_coverage,
           count(DISTINCT movie_id) FILTER (rank_no <= 10) AS top10_coverage,
           count(DISTINCT movie_id) FILTER (movie_id IN (SELECT movie_id FROM movies))
               / (SELECT nullif(count(DISTINCT movie_id), 0) FROM movies) AS catalog_share
    FROM feed_lists GROUP BY retriever
    """,
)
