"""DuckDB reference SQL for the labelling and training data queries."""

from reelsift.queries.common_sql import SPLIT, build_query
from reelsift.queries.features_sql import features_ctes

_POSITIVES = (
    "SELECT DISTINCT user_id, movie_id, 1 AS label FROM train WHERE rating >= 4"
)

_LABELLED = f"""
    SELECT user_id, movie_id, coalesce(score, 1) AS score, coalesce(label, 0) AS label
    FROM (SELECT user_id, movie_id, arg_min(score, row_no) AS score
          FROM candidate_feed WHERE isfinite(score) GROUP BY ALL)
    FULL JOIN ({_POSITIVES}) USING (user_id, movie_id)"""

POSITIVE_PAIRS = build_query(SPLIT, _POSITIVES)

LABELLED_CANDIDATES = build_query(SPLIT, _LABELLED)

RANKER_TRAINING_FRAME = build_query(
    features_ctes(_LABELLED), "SELECT * EXCLUDE (label), label FROM featured"
)

FEATURE_DIAGNOSTICS = build_query(
    features_ctes(_LABELLED),
    """
    SELECT feature, label, count(*) AS row_count, min(x) AS min_value, max(x) AS max_value,
           avg(x) AS mean_value, stddev_pop(x) AS std_value
    FROM featured UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (user_id, movie_id, label))))
    GROUP BY ALL
    """,
)
