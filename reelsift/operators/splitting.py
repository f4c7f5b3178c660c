"""Temporal train/test splitting that holds out each user's latest ratings to avoid leakage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from reelsift.scaling.joins import join_lookup
from reelsift.scaling.ordering import top_k_per_group
from reelsift.schema import EVENT_KEY, InvalidDataError, require_positive

TRAIN = "train"
TEST = "test"
SHORT_HISTORY = "short_history"

_MAX_USERS_IN_ERROR = 20


@dataclass(frozen=True)
class Split:
    """Training events and the later events held out for evaluation."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def from_rows(cls, labeled: DataFrame) -> "Split":
        """Build a split from a DataFrame with a ``side`` column, such as saved ``build_split_table`` output."""
        return cls(
            *(
                labeled.filter(col("side") == label).drop("side")
                for label in (TRAIN, TEST)
            )
        )


def get_held_out_ratings(
    ratings: DataFrame, test_count: int = 1, min_train: int = 2
) -> DataFrame:
    """Return the clean ratings excluded from training, with ``side`` set to 'test' or 'short_history'.

    A user's latest ``test_count + min_train`` rows determine both eligibility and the holdout,
    so only those rows need to be gathered per user.
    """
    require_positive(test_count=test_count, min_train=min_train)
    min_ratings = test_count + min_train
    latest_first = [desc("rated_at"), desc("movie_id"), desc("rating")]
    latest_ratings = top_k_per_group(
        ratings, ["user_id"], latest_first, min_ratings, "recency"
    )
    has_short_history = count("*").over(Window.partitionBy("user_id")) < min_ratings
    split_label = when(has_short_history, SHORT_HISTORY).when(
        col("recency") <= test_count, TEST
    )
    return (
        latest_ratings.withColumn("side", split_label)
        .filter("side IS NOT NULL")
        .drop("recency")
    )


def with_split_labels(
    ratings: DataFrame, test_count: int = 1, min_train: int = 2
) -> DataFrame:
    """Add a ``side`` column labeling each clean rating as 'train', 'test' or 'short_history'.

    Each user's last ``test_count`` ratings, ordered by time and then movie id, form the test set.
    Users left with fewer than ``min_train`` training ratings are labeled 'short_history'. Labels are
    joined on the full event key, which is unique and therefore avoids join skew.
    """
    held_out = get_held_out_ratings(ratings, test_count, min_train).select(
        *EVENT_KEY, "side"
    )
    return ratings.join(held_out, EVENT_KEY, "left").fillna({"side": TRAIN})


def build_split_table(
    ratings: DataFrame, test_count: int = 1, min_train: int = 2
) -> DataFrame:
    """Return the train and test events as a single labeled DataFrame for storage."""
    labeled = with_split_labels(
        ratings.select(*EVENT_KEY, "rating"), test_count, min_train
    )
    return labeled.filter(col("side") != SHORT_HISTORY)


def temporal_split(
    ratings: DataFrame, test_count: int = 1, min_train: int = 2
) -> Split:
    """Split ratings into lazy train and test DataFrames. The test plan requires no join."""
    events = ratings.select(*EVENT_KEY, "rating")
    held_out = get_held_out_ratings(events, test_count, min_train)
    # A left join reuses the shuffle from cleaning the ratings; an anti join would be pushed below it.
    labeled = events.join(held_out.drop("rating"), EVENT_KEY, "left")
    test = held_out.filter(col("side") == TEST)
    return Split(
        train=labeled.filter("side IS NULL").drop("side"), test=test.drop("side")
    )


def find_temporal_leaks(split: Split) -> DataFrame:
    """Return users with test rows strictly before their last train row, with a count of those rows."""
    train_cutoffs = split.train.groupBy("user_id").agg(
        F.max("rated_at").alias("last_train_at")
    )
    leaking_rows = join_lookup(split.test, train_cutoffs, "user_id").filter(
        "rated_at < last_train_at"
    )
    return leaking_rows.groupBy("user_id", "last_train_at").agg(
        F.min("rated_at").alias("first_test_at"), count("*").alias("leaking_rows")
    )


def require_no_leakage(split: Split) -> None:
    """Raise ``InvalidDataError`` listing the first affected users if the split has temporal leakage."""
    leaks = find_temporal_leaks(split).orderBy("user_id").take(_MAX_USERS_IN_ERROR + 1)
    if leaks:
        user_ids = ", ".join(str(row.user_id) for row in leaks[:_MAX_USERS_IN_ERROR])
        suffix = " and others" if len(leaks) > _MAX_USERS_IN_ERROR else ""
        raise InvalidDataError(
            f"temporal leakage: test precedes train for users {user_ids}{suffix}"
        )
