"""Data profiling reports for validating incoming ratings and choosing pipeline settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    stack,
    when,
)

from reelsift.functions.scores import meets_threshold, is_finite
from reelsift.operators.cleaning import cast_ratings, with_catalog_flag
from reelsift.operators.splitting import (
    SHORT_HISTORY,
    TEST,
    TRAIN,
    get_held_out_ratings,
)
from reelsift.schema import EVENT_KEY, MIN_RATING
from reelsift.storage.scratch import materialize

OUTCOMES = (
    "no_rating",
    "below_minimum",
    "superseded",
    "unknown_movie",
    SHORT_HISTORY,
    TEST,
    TRAIN,
)
PERCENTILES = (10, 25, 50, 75, 90, 99, 100)


def explode_entities(df: DataFrame) -> DataFrame:
    """Unpivot each row into two, with ``kind`` 'user' or 'movie' and the matching ID as ``entity_id``."""
    entities = stack(lit(2), lit("user"), "user_id", lit("movie"), "movie_id")
    return df.select("*", entities.alias("kind", "entity_id"))


def audit_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    min_rating: float = MIN_RATING,
    test_count: int = 1,
    min_train: int = 2,
) -> DataFrame:
    """Count the raw rows, distinct users and distinct movies for each cleaning and splitting outcome."""
    rating = col("rating")
    events = (
        cast_ratings(ratings)
        .groupBy(EVENT_KEY)
        .agg(
            count_if(~is_finite(rating)).alias("unrated"),
            count_if(is_finite(rating) & (rating < min_rating)).alias("too_low"),
            count_if(meets_threshold(rating, min_rating)).alias("valid"),
            F.max(rating).alias("rating"),
        )
    )
    events = materialize(with_catalog_flag(events, movies))
    held_out = get_held_out_ratings(
        events.filter("valid > 0 AND known"), test_count, min_train
    )

    deduplicated_outcome = when(~col("known"), "unknown_movie").otherwise(
        coalesce("side", lit(TRAIN))
    )
    unpivoted_counts = stack(
        lit(4),
        *(lit("no_rating"), "unrated"),
        *(lit("below_minimum"), "too_low"),
        *(lit("superseded"), col("valid") - 1),
        *(deduplicated_outcome, least("valid", lit(1))),
    )
    outcomes = events.join(held_out.select(*EVENT_KEY, "side"), EVENT_KEY, "left")
    outcomes = outcomes.select(
        "user_id", "movie_id", unpivoted_counts.alias("outcome", "rows")
    )
    counts = (
        outcomes.filter("rows > 0")
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("movie_id").alias("movie_count"),
        )
    )
    all_outcomes = ratings.sparkSession.tvf.explode(lit(list(OUTCOMES))).toDF("outcome")
    return all_outcomes.join(counts, "outcome", "left").fillna(0)


def compute_history_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the rating count per user and per movie. The maximum is exact."""
    counts = explode_entities(ratings).groupBy("kind", "entity_id").count()
    quantiles = counts.groupBy("kind").agg(
        percentile_approx(
            "count", [percentile / 100 for percentile in percentiles]
        ).alias("values"),
        count("*").alias("entity_count"),
    )
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "values"))
    return quantiles.select(
        "kind", percentile_rows.alias("percent_point", "rating_count"), "entity_count"
    )
