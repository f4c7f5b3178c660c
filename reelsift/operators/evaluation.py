"""Top-k ranking metrics: precision, recall, nDCG, hit rate and coverage.

``ranked`` holds per-user recommendations with a 1-based ``rank_no``, and ``relevant`` holds the distinct
ground-truth user-movie pairs. ``by`` names grouping columns for evaluating several sets of lists at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from reelsift.functions.scores import discounted_gain, safe_divide
from reelsift.operators.retrieval.lists import explode_lists, with_user_movies
from reelsift.scaling.joins import guard_broadcast
from reelsift.scaling.ordering import repeat_for_each_value, top_k
from reelsift.schema import USER_MOVIE_KEY, require_positive

METRICS = ("precision_at_k", "recall_at_k", "ndcg_at_k", "hit_rate_at_k")
K_VALUES = (5, 10, 20)


def hits(ranked: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Return the relevant entries in the top ``k`` of each list."""
    return ranked.filter(col("rank_no") <= k).join(
        guard_broadcast(relevant), USER_MOVIE_KEY, "left_semi"
    )


def extract_hits_and_coverage(
    lists: DataFrame, relevant: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce array-valued lists to the rows ``compute_mean_metrics`` needs, without shuffling every entry.

    Hits keep their ``user_id`` and ``rank_no``. Other entries have both nulled and deduplicate to one row per movie.
    """
    entries = explode_lists(
        with_user_movies(
            lists.select(*by, "user_id", "movie_ids"), relevant, "relevant_ids"
        )
    )
    is_hit = array_contains("relevant_ids", col("movie_id"))
    hit_cols = (when(is_hit, col(name)).alias(name) for name in ("user_id", "rank_no"))
    return entries.select(*by, *hit_cols, "movie_id").distinct()


def evaluated_users(relevant: DataFrame) -> Column:
    """Return a scalar subquery counting the users with at least one relevant movie."""
    return relevant.agg(count_distinct("user_id")).scalar().alias("evaluated_users")


def compute_user_metrics(
    ranked: DataFrame,
    relevant: DataFrame,
    groups: DataFrame,
    k_values: Sequence[int] = K_VALUES,
) -> DataFrame:
    """Compute metrics for every evaluated user at every k, for each value in the single-column ``groups``."""
    users = (
        relevant.select("user_id")
        .distinct()
        .withColumn("k", _explode_k_values(k_values))
    )
    user_metrics = _compute_metrics_for_users_with_hits(
        ranked, relevant, k_values, groups.columns
    )
    join_keys = [*groups.columns, "user_id", "k"]
    return (
        repeat_for_each_value(users, groups)
        .join(user_metrics, join_keys, "left")
        .fillna(0.0, METRICS)
    )


def compute_mean_metrics(
    ranked: DataFrame,
    relevant: DataFrame,
    k_values: Sequence[int] = K_VALUES,
    by: Sequence[str] = (),
    offered: DataFrame | None = None,
) -> DataFrame:
    """Average the metrics over all evaluated users for each k. Users without recommendations score 0.

    If ``ranked`` is truncated, pass the full lists as ``offered`` to compute ``catalog_coverage`` from them.
    """
    offered = ranked if offered is None else offered
    coverage = count_distinct("movie_id").alias("catalog_coverage")
    if by:
        report = offered.groupBy(*by).agg(coverage)
    else:
        # Use a scalar subquery so that coverage is not computed if the caller drops the column.
        total_coverage = offered.agg(coverage).scalar().alias("catalog_coverage")
        report = ranked.sparkSession.range(1, numPartitions=1).select(total_coverage)
    user_metrics = _compute_metrics_for_users_with_hits(ranked, relevant, k_values, by)
    metric_sums = user_metrics.groupBy(*by, "k").agg(
        *(F.sum(name).alias(name) for name in METRICS)
    )
    report = report.withColumn("k", _explode_k_values(k_values)).join(
        metric_sums, [*by, "k"], "left"
    )
    mean_cols = (safe_divide(name, "evaluated_users").alias(name) for name in METRICS)
    report = report.select("*", evaluated_users(relevant))
    return report.select(*by, "k", *mean_cols, "evaluated_users", "catalog_coverage")


def evaluate_scores(
    scored: DataFrame,
    relevant: DataFrame,
    k_values: Sequence[int] = K_VALUES,
    offered: DataFrame | None = None,
) -> DataFrame:
    """Rank scored candidates once, at the largest k, and evaluate them with ``compute_mean_metrics``.

    If ``offered`` is given, coverage is computed from it, which avoids a second scan of ``scored``.
    """
    ranked = top_k(scored, largest_k(k_values))
    return compute_mean_metrics(
        ranked, relevant, k_values, offered=scored if offered is None else offered
    )


def largest_k(k_values: Sequence[int]) -> int:
    """Return the largest cutoff. Raises if ``k_values`` is empty or contains a non-positive value."""
    require_positive(k=min(k_values, default=0))
    return max(k_values)


def _explode_k_values(k_values: Sequence[int]) -> Column:
    return explode(lit(sorted(set(k_values))))


def _compute_metrics_for_users_with_hits(
    ranked: DataFrame, relevant: DataFrame, k_values: Sequence[int], by: Sequence[str]
) -> DataFrame:
    user_hits = hits(ranked, relevant, largest_k(k_values)).withColumn(
        "k", _explode_k_values(k_values)
    )
    user_hits = (
        user_hits.filter("rank_no <= k")
        .groupBy(*by, "user_id", "k")
        .agg(
            count("*").alias("hits"),
            F.sum(discounted_gain(col("rank_no"))).alias("gain"),
        )
    )
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("wanted"))
    ideal_ranks = sequence(lit(1), least("wanted", "k"))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    metric_cols = (
        expr("hits / k"),
        expr("hits / wanted"),
        col("gain") / ideal_dcg,
        lit(1.0),
    )
    # Use a sort-merge join: the counts are already partitioned by user, and one row per user is too large to broadcast.
    return user_hits.join(relevant_counts.hint("merge"), "user_id").select(
        *by,
        "user_id",
        "k",
        *(column.alias(name) for name, column in zip(METRICS, metric_cols))
    )
