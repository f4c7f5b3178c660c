"""User-movie interaction views: the sparse rating matrix, per-user histories and liked pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    sort_array,
    struct,
)

from reelsift.functions.scores import meets_threshold
from reelsift.scaling.joins import prefilter_by_keys, guard_broadcast
from reelsift.schema import MIN_LIKED_RATING, USER_MOVIE_KEY
from reelsift.storage.models import TableModel
from reelsift.storage.scratch import materialize

# Maps each history array column to its source column in the rating matrix.
_HISTORY_ARRAYS = {
    "movie_ids": "movie_id",
    "rating_counts": "rating_count",
    "rating_sums": "rating_sum",
    "top_ratings": "top_rating",
}


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user-movie pair, with their count, sum, maximum and mean."""
    return ratings.groupBy(USER_MOVIE_KEY).agg(
        count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.max("rating").alias("top_rating"),
        avg("rating").alias("mean_rating"),
    )


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect the rating matrix into one row per user, with sorted ``movie_ids`` and parallel rating arrays.

    Events are aggregated per user-movie pair first, so each row holds at most one entry per catalog
    movie, regardless of how many events the user has.
    """
    entries = sort_array(collect_list(struct(*_HISTORY_ARRAYS.values())))
    histories = (
        build_rating_matrix(ratings).groupBy("user_id").agg(entries.alias("cells"))
    )
    array_cols = (
        col(f"cells.{field}").alias(name) for name, field in _HISTORY_ARRAYS.items()
    )
    return histories.select("user_id", *array_cols)


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.select("user_id").dropna().distinct()


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per user-movie pair, with ``rating_count`` and ``rating_sum``."""
    entries = inline(arrays_zip("movie_ids", "rating_counts", "rating_sums"))
    return histories.select(
        "user_id", entries.alias("movie_id", "rating_count", "rating_sum")
    )


def distinct_rated_movies(histories: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values across all histories."""
    return histories.select(explode("movie_ids").alias("movie_id")).distinct()


def get_liked_pairs(
    ratings: DataFrame, threshold: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return the distinct user-movie pairs with any rating of at least ``threshold``."""
    return (
        ratings.filter(meets_threshold(col("rating"), threshold))
        .select(USER_MOVIE_KEY)
        .distinct()
    )


@dataclass(frozen=True)
class TrainingData(TableModel):
    """Training data for retrievers: rating events and the per-user histories built from them."""

    ratings: DataFrame
    histories: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingData":
        """Build and materialize user histories from the given training ratings."""
        return cls(ratings, materialize(build_user_histories(ratings)))

    def audience(self, users: DataFrame) -> DataFrame:
        """Return one history per distinct user in ``users``. Unknown users get an empty history."""
        user_ids = distinct_users(users)
        array_exprs = (
            f"coalesce({name}, array()) AS {name}" for name in _HISTORY_ARRAYS
        )
        histories = guard_broadcast(prefilter_by_keys(self.histories, user_ids))
        return user_ids.join(histories, "user_id", "left").selectExpr(
            "user_id", *array_exprs
        )
