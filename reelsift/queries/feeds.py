"""Queries on candidate lists from external retrievers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators import feeds
from reelsift.queries.dataset import Dataset
from reelsift.queries.defaults import (
    FEED_WEIGHTS,
    NUM_SERVING_CANDIDATES,
    NUM_RECOMMENDATIONS,
)


def top_k_per_user(
    spark: SparkSession, data_dir: str, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``k`` movies per user and retriever."""
    return feeds.top_k_per_retriever(Dataset(spark, data_dir)["candidate_feed"], k)


def normalize_retriever_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidates per list, with scores min-max scaled to [0, 1] per retriever."""
    top_candidates = feeds.top_k_per_retriever(
        Dataset(spark, data_dir)["candidate_feed"], NUM_SERVING_CANDIDATES
    )
    return feeds.with_scaled_scores(top_candidates.drop("rank_no")).withColumnRenamed(
        "score", "raw_score"
    )


def merge_retriever_lists(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = FEED_WEIGHTS
) -> DataFrame:
    """Merge the external candidate lists into a top 100 per user by weighted score."""
    feed = Dataset(spark, data_dir)["candidate_feed"]
    return feeds.merge_feed(
        feed, list(weights), list(weights.values()), NUM_SERVING_CANDIDATES
    )


def retriever_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise candidate overlap between retrievers to show which add value to a hybrid."""
    report = feeds.compute_retriever_overlap(Dataset(spark, data_dir)["candidate_feed"])
    return report.select(
        "retriever_a", "retriever_b", "pairs_a", "pairs_b", "shared_pairs", "jaccard"
    )


def retriever_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid scores, duplicates, seen or unknown movies and oversized lists per retriever."""
    dataset = Dataset(spark, data_dir)
    return feeds.count_rule_violations(
        dataset["candidate_feed"],
        dataset.split.train,
        dataset["movies"],
        NUM_SERVING_CANDIDATES,
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retriever's catalog coverage over all candidates and over each user's top 10."""
    dataset = Dataset(spark, data_dir)
    return feeds.compute_catalog_coverage(
        dataset["candidate_feed"], dataset["movies"], NUM_RECOMMENDATIONS
    )


def approx_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of movies, users and pairs, per retriever and overall."""
    return feeds.estimate_coverage(Dataset(spark, data_dir)["candidate_feed"])
