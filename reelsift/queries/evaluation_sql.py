"""DuckDB reference SQL for the evaluation queries."""

from reelsift.queries.common_sql import CLEAN_NEW, FEED_LISTS, SPLIT, split, build_query
from reelsift.queries.feeds_sql import SCALED_FEED
from reelsift.queries.retrieval_sql import popular_lists, similar_lists

_CUTOFFS = "(SELECT unnest([5, 10, 20]) AS k)"
_RETRIEVERS = "(SELECT DISTINCT retriever FROM candidate_feed)"
_MEAN_METRICS = """
    coalesce(avg(precision_at_k), 0) AS precision_at_k, coalesce(avg(recall_at_k), 0) AS recall_at_k,
    coalesce(avg(ndcg_at_k), 0) AS ndcg_at_k, coalesce(avg(hit_rate_at_k), 0) AS hit_rate_at_k,
    count(user_id) AS evaluated_users"""


def _user_metrics_sql(
    ranked_table: str, retrievers: str = _RETRIEVERS, relevant: str = "relevant"
) -> str:
    return f"""(
        SELECT retriever, user_id, k, hits / k AS precision_at_k, hits / wanted AS recall_at_k,
               gain / list_sum([1 / log2(p + 2) FOR p IN range(least(wanted, k))]) AS ndcg_at_k,
               (hits > 0)::DOUBLE AS hit_rate_at_k
        FROM (SELECT retriever, user_id, k, count(*) AS wanted,
                     count(*) FILTER (rank_no <= k) AS hits,
                     coalesce(sum(1 / log2(rank_no + 1)) FILTER (rank_no <= k), 0) AS gain
              FROM (FROM {retrievers}, {relevant}, {_CUTOFFS})
              LEFT JOIN {ranked_table} USING (retriever, user_id, movie_id) GROUP BY ALL)
    )"""


def _model_metrics_sql(
    ranked_table: str, *extra_columns: str, relevant: str = "relevant"
) -> str:
    user_metrics = _user_metrics_sql(
        f"(SELECT 1 AS retriever, * FROM {ranked_table})",
        "(SELECT 1 AS retriever)",
        relevant,
    )
    return f"""
    SELECT k, {", ".join([_MEAN_METRICS, *extra_columns])} FROM {_CUTOFFS} LEFT JOIN {user_metrics} USING (k) GROUP BY k"""


def _coverage(ranked_table: str) -> str:
    return f"(SELECT count(DISTINCT movie_id) FROM {ranked_table}) AS catalog_coverage"


USER_RANKING_METRICS = build_query(
    SPLIT, FEED_LISTS, f"SELECT * FROM {_user_metrics_sql('feed_lists')}"
)

EVALUATE_RETRIEVERS = build_query(
    SPLIT,
    FEED_LISTS,
    """
    reach AS (
        SELECT retriever, count(DISTINCT movie_id) AS catalog_coverage FROM feed_lists GROUP BY ALL
    )""",
    f"""
    SELECT retriever, k, {_MEAN_METRICS}, catalog_coverage
    FROM (FROM reach, {_CUTOFFS}) LEFT JOIN {_user_metrics_sql("feed_lists")} USING (retriever, k)
    GROUP BY ALL
    """,
)

METRICS_BY_HISTORY_LENGTH = build_query(
    SPLIT,
    FEED_LISTS,
    f"""
    SELECT retriever, (2 ** floor(log2(n)))::BIGINT AS history_from, count(*) AS evaluated_users,
           avg(recall_at_k) AS recall_at_10, avg(ndcg_at_k) AS ndcg_at_10
    FROM {_user_metrics_sql("feed_lists")}
    JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY ALL) USING (user_id)
    WHERE k = 10 GROUP BY ALL
    """,
)

HYBRID_WEIGHT_SWEEP = build_query(
    SPLIT,
    SCALED_FEED,
    """
    quarters AS (SELECT unnest([0, 25, 50, 75, 100]) AS pct),
    mixes AS (
        SELECT [a.pct, b.pct, c.pct, d.pct] AS mix
        FROM quarters a, quarters b, quarters c, quarters d WHERE list_sum(mix) = 100
    ),
    mixed AS (
        SELECT mix, user_id, movie_id,
               row_number() OVER (PARTITION BY mix, user_id
                                  ORDER BY round(sum(pct / 100 * scaled_score), 9) DESC, movie_id) AS p
        FROM (SELECT *,
                     mix[list_position(['trending', 'covisit', 'content', 'editorial'], retriever)] AS pct
              FROM scaled_feed, mixes)
        WHERE pct > 0 GROUP BY mix, user_id, movie_id QUALIFY p <= 10
    )""",
    """
    SELECT mix[1] AS trending_pct, mix[2] AS covisit_pct, mix[3] AS content_pct,
           mix[4] AS editorial_pct, n AS evaluated_users, count(p) / greatest(n, 1) AS recall_at_10,
           coalesce(sum(1 / log2(p + 1)) / n, 0) AS ndcg_at_10
    FROM mixes LEFT JOIN (FROM mixed SEMI JOIN relevant USING (user_id, movie_id)) USING (mix),
         (SELECT count(*) AS n FROM relevant)
    GROUP BY mix, n
    """,
)

POPULARITY_BASELINE_EVALUATION = build_query(
    SPLIT,
    popular_lists("train_users", 500),
    _model_metrics_sql("popular_lists", _coverage("popular_lists")),
)

EVALUATE_MULTI_HOLDOUT = build_query(
    split(5), popular_lists("train_users", 20), _model_metrics_sql("popular_lists")
)

EVALUATE_ON_NEW_RATINGS = build_query(
    SPLIT,
    CLEAN_NEW,
    similar_lists("train_users", 500),
    """
    liked_later AS (
        SELECT DISTINCT user_id, movie_id FROM clean_new
        WHERE rating >= 4 AND rated_at > (SELECT max(rated_at) FROM ratings)
    )""",
    _model_metrics_sql(
        "similar_lists",
        """(SELECT count(DISTINCT user_id)
            FROM liked_later ANTI JOIN similar_lists USING (user_id)) AS cold_users""",
        relevant="liked_later",
    ),
)

CANDIDATE_RECALL_CEILING = build_query(
    SPLIT,
    popular_lists("train_users", 500),
    similar_lists("train_users", 500),
    """
    places AS (
        SELECT unnest(['popularity', 'similarity', 'either']) AS retriever,
               unnest([p.rank_no, s.rank_no, least(p.rank_no, s.rank_no)]) AS place
        FROM relevant LEFT JOIN popular_lists p USING (user_id, movie_id)
        LEFT JOIN similar_lists s USING (user_id, movie_id)
    )""",
    """
    SELECT retriever, list_size, count(places.retriever) AS evaluated_users,
           count(*) FILTER (place <= list_size) AS found_users,
           found_users / greatest(evaluated_users, 1) AS candidate_recall
    FROM (SELECT unnest(['popularity', 'similarity', 'either']) AS retriever)
    LEFT JOIN places USING (retriever), (SELECT unnest([100, 500]) AS list_size)
    GROUP BY retriever, list_size
    """,
)

NEIGHBOR_COUNT_SWEEP = build_query(
    SPLIT,
    *(similar_lists("train_users", 500, f"lists_{n}", n) for n in (20, 50, 100)),
    " UNION ALL ".join(
        f"SELECT {n} AS neighbor_count, * FROM ({_model_metrics_sql(f'lists_{n}', _coverage(f'lists_{n}'))})"
        for n in (20, 50, 100)
    ),
)
