"""Process candidate feeds from external retrievers: rows of ``retriever``, user-movie pair and ``score``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    sort_array,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelsift.functions.scores import is_finite, min_max_scale
from reelsift.operators.cleaning import with_catalog_flag
from reelsift.operators.retrieval.hybrid import check_weights
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.ordering import repeat_for_each_value, top_k
from reelsift.schema import USER_MOVIE_KEY
from reelsift.storage.scratch import materialize

# HLL sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def filter_finite_scores(feed: DataFrame) -> DataFrame:
    """Keep rows with a finite score."""
    return feed.filter(is_finite(col("score")))


def deduplicate_entries(feed: DataFrame) -> DataFrame:
    """Deduplicate by retriever, user and movie, keeping the highest finite score."""
    return (
        filter_finite_scores(feed)
        .groupBy("retriever", *USER_MOVIE_KEY)
        .agg(F.max("score").alias("score"))
    )


def top_k_per_retriever(feed: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` candidates per retriever and user."""
    return top_k(deduplicate_entries(feed), count, by=["retriever"])


def get_first_scores(feed: DataFrame) -> DataFrame:
    """Return the first finite score for each user-movie pair across all retrievers, ordered by ``row_no``.

    Falls back to the highest score if the feed has no ``row_no`` column.
    """
    score = min_by("score", "row_no") if "row_no" in feed.columns else F.max("score")
    return filter_finite_scores(feed).groupBy(USER_MOVIE_KEY).agg(score.alias("score"))


def with_scaled_scores(entries: DataFrame) -> DataFrame:
    """Add ``scaled_score``: the score min-max scaled per retriever, across all users."""
    entries = materialize(entries)
    score_ranges = entries.groupBy("retriever").agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    scaled = min_max_scale(col("score"), col("low"), col("high"))
    return (
        join_lookup(entries, score_ranges, "retriever")
        .withColumn("scaled_score", scaled)
        .drop("low", "high")
    )


def merge_feed(
    feed: DataFrame, retrievers: Sequence[str], weights: Sequence[float], count: int
) -> DataFrame:
    """Return each user's top ``count`` candidates by the weighted sum of the given retrievers' scaled scores.

    Lists are truncated to ``count`` before scaling. Retrievers with weight 0 contribute no candidates.
    """
    check_weights(retrievers, weights)
    active_weights = {
        name: weight for name, weight in zip(retrievers, weights) if weight > 0
    }
    retriever = col("retriever")
    weight = coalesce(
        *(when(retriever == name, value) for name, value in active_weights.items()),
        lit(0.0),
    )
    top_candidates = top_k_per_retriever(
        feed.filter(retriever.isin(list(active_weights))), count
    ).drop("rank_no")
    pairs = (
        with_scaled_scores(top_candidates)
        .groupBy(USER_MOVIE_KEY)
        .agg(
            F.sum(weight * col("scaled_score")).alias("score"),
            F.count("*").cast("int").alias("retriever_count"),
        )
    )
    return top_k(pairs, count, rounded=True)


def compute_retriever_overlap(feed: DataFrame) -> DataFrame:
    """Compute the shared candidate count and Jaccard similarity for each pair of retrievers.

    Candidates are first counted by the set of retrievers that returned them, so only those few sets
    are exploded, rather than every candidate.
    """
    candidates = (
        filter_finite_scores(feed)
        .groupBy(USER_MOVIE_KEY)
        .agg(collect_set("retriever").alias("names"))
    )
    retriever_sets = materialize(
        candidates.groupBy(sort_array("names").alias("names")).count()
    )
    exploded = retriever_sets.withColumn("retriever_a", explode("names"))
    counts_a = exploded.groupBy("retriever_a").agg(F.sum("count").alias("pairs_a"))
    counts_b = counts_a.toDF("retriever_b", "pairs_b")

    pair_keys = ["retriever_a", "retriever_b"]
    pair_filter = "retriever_a < retriever_b"
    retriever_pairs = exploded.withColumn("retriever_b", explode("names")).filter(
        pair_filter
    )
    shared_counts = retriever_pairs.groupBy(pair_keys).agg(
        F.sum("count").alias("shared_pairs")
    )
    report = repeat_for_each_value(counts_a, counts_b.select("retriever_b")).filter(
        pair_filter
    )
    report = (
        report.join(counts_b, "retriever_b")
        .join(shared_counts, pair_keys, "left")
        .fillna(0)
    )
    return report.withColumn(
        "jaccard", expr("shared_pairs / (pairs_a + pairs_b - shared_pairs)")
    )


def count_rule_violations(
    feed: DataFrame, train: DataFrame, movies: DataFrame, max_list_length: int
) -> DataFrame:
    """Count each retriever's violations of the data quality rules that the built-in retrievers satisfy."""
    pairs = feed.groupBy("retriever", *USER_MOVIE_KEY).agg(
        F.count("*").alias("row_count"),
        count_if(~is_finite(col("score"))).alias("bad_score_rows"),
    )
    seen = train.select(USER_MOVIE_KEY).distinct().withColumn("seen", lit(True))
    agg_exprs = {
        "row_count": F.sum("row_count"),
        "bad_score_rows": F.sum("bad_score_rows"),
        "repeated_rows": F.sum(col("row_count") - 1),
        "seen_pairs": F.count("seen"),
        "unknown_movie_pairs": count_if(~col("known")),
        "overlong_lists": (F.count("*") > max_list_length).cast("bigint"),
    }
    flagged = with_catalog_flag(pairs, movies).join(seen, USER_MOVIE_KEY, "left")
    list_stats = flagged.groupBy("retriever", "user_id").agg(*_alias_columns(agg_exprs))
    return list_stats.groupBy("retriever").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )


def compute_catalog_coverage(feed: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Compute each retriever's distinct movie count, overall and in the top ``k``, and its share of the catalog."""
    retrieved = with_catalog_flag(
        filter_finite_scores(feed).select("retriever", "movie_id").distinct(), movies
    )
    total_coverage = retrieved.groupBy("retriever").agg(
        F.count("*").alias("catalog_coverage"), count_if("known").alias("known")
    )
    top_k_coverage = (
        top_k_per_retriever(feed, k)
        .groupBy("retriever")
        .agg(count_distinct("movie_id").alias(f"top{k}_coverage"))
    )
    catalog_size = movies.agg(count_distinct("movie_id")).scalar()
    report = total_coverage.join(top_k_coverage, "retriever")
    return report.withColumn("catalog_share", try_divide("known", catalog_size)).drop(
        "known"
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct movies, users and pairs per retriever and overall, in one pass using HLL sketches."""
    keys = {
        "movie_count": "movie_id",
        "user_count": "user_id",
        "pair_count": xxhash64(*USER_MOVIE_KEY),
    }
    sketches = (
        filter_finite_scores(feed)
        .groupBy("retriever")
        .agg(
            F.count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    total = sketches.agg(
        lit("all").alias("retriever"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    report = sketches.withColumn("is_total", lit(False)).union(
        total.withColumn("is_total", lit(True))
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in keys)
    return report.select("retriever", "is_total", "row_count", *estimates)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
