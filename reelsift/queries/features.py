"""Queries that compute features from the training ratings and join them to candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, map_keys, sort_array

from reelsift.operators import features
from reelsift.operators.feeds import filter_finite_scores
from reelsift.queries.dataset import Dataset
from reelsift.scaling.sizes import repartition_if_one_row_group
from reelsift.schema import USER_MOVIE_KEY


def global_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global training statistics used as fallbacks for unknown users and movies."""
    train = Dataset(spark, data_dir).stored_split.train
    user_count = train.agg(count_distinct("user_id")).scalar().alias("user_count")
    return features.compute_global_stats(train).select(
        "train_rows", user_count, "movie_count", "mean_rating", "mean_movie_count"
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating and genres for each user in the training set."""
    dataset = Dataset(spark, data_dir)
    profiles = features.build_user_profiles(dataset.split.train, dataset.catalog)
    return profiles.withColumn("genre_set", sort_array(map_keys("affinities"))).drop(
        "affinities"
    )


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating, popularity and genres for each catalog movie."""
    dataset = Dataset(spark, data_dir)
    return features.build_movie_profiles(dataset.split.train, dataset.catalog)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating per user and genre."""
    dataset = Dataset(spark, data_dir)
    return features.compute_genre_affinities(dataset.split.train, dataset.catalog)


def candidate_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user and movie statistics to external candidates, using fallbacks for unknown IDs."""
    feature_cols = (
        "candidate_score",
        *features.USER_FEATURES,
        *features.MOVIE_FEATURES,
    )
    return _feed_with_features(spark, data_dir).select(
        "row_no", *USER_MOVIE_KEY, *feature_cols
    )


def candidate_genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each external candidate's genres match the user's rating history."""
    return _feed_with_features(spark, data_dir).select(
        "row_no", *USER_MOVIE_KEY, *features.GENRE_FEATURES
    )


def _feed_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return dataset.features.transform(
        repartition_if_one_row_group(
            filter_finite_scores(dataset["candidate_feed"]), "row_no"
        )
    )
