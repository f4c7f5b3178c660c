"""Queries that clean, split and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelsift.operators.interactions import build_rating_matrix, build_user_histories
from reelsift.operators.profiling import audit_ratings, compute_history_quantiles
from reelsift.operators.splitting import (
    Split,
    require_no_leakage,
    build_split_table,
    find_temporal_leaks,
)
from reelsift.queries.dataset import Dataset
from reelsift.schema import EVENT_KEY, USER_MOVIE_KEY
from reelsift.storage.scratch import materialize


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings of known movies, deduplicated to the last ingested record per event."""
    return Dataset(spark, data_dir).clean().select(*EVENT_KEY, "rating", "row_no")


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalog record for each movie, with its genres parsed into an array."""
    return Dataset(spark, data_dir).catalog.select(
        "movie_id", "title", "genres", "genre_list"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all raw ratings by outcome: drop reason or train/test assignment."""
    data = Dataset(spark, data_dir)
    return audit_ratings(data["ratings"], data["movies"])


def temporal_split(
    spark: SparkSession, data_dir: str, test_count: int = 1, min_train: int = 2
) -> DataFrame:
    """Label each user's latest ``test_count`` ratings 'test' and the rest 'train', then check for leakage."""
    split_df = materialize(
        build_split_table(Dataset(spark, data_dir).clean(), test_count, min_train)
    )
    require_no_leakage(Split.from_rows(split_df))
    return split_df


def temporal_leakage_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return users whose new ratings would cause leakage as a test set. If ``strict``, raise on any leakage."""
    data = Dataset(spark, data_dir)
    proposed_split = Split(train=data.clean(), test=data.clean("new_ratings"))
    if strict:
        require_no_leakage(proposed_split)
    return find_temporal_leaks(proposed_split)


def seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each user rated in the training set, which retrieval must exclude."""
    histories = build_user_histories(Dataset(spark, data_dir).split.train)
    seen_count = size("movie_ids").cast("bigint").alias("seen_count")
    return histories.select("user_id", "movie_ids", seen_count)


def user_movie_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse matrix of mean training ratings used for similarity and factorization."""
    matrix = build_rating_matrix(Dataset(spark, data_dir).split.train)
    return matrix.select(*USER_MOVIE_KEY, "mean_rating", "rating_count")


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and movie, for tuning limits and list sizes."""
    return compute_history_quantiles(Dataset(spark, data_dir).clean())
