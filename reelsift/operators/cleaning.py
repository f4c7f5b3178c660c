"""Cast, validate and deduplicate raw rating events and movie catalog rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from reelsift.functions.scores import meets_threshold
from reelsift.functions.text import genre_list
from reelsift.scaling.joins import join_lookup
from reelsift.schema import EVENT_KEY, MIN_RATING, require_columns


def cast_ratings(ratings: DataFrame) -> DataFrame:
    """Cast the four rating columns to their schema types. A null or malformed id or timestamp fails the job."""
    require_columns(ratings, [*EVENT_KEY, "rating"], "ratings")
    key_cols = {name: _cast_required_integer(name, "ratings") for name in EVENT_KEY}
    return ratings.withColumns({**key_cols, "rating": col("rating").cast("double")})


def cast_movies(movies: DataFrame) -> DataFrame:
    """Cast the three catalog columns to their schema types. A null or malformed id fails the job."""
    require_columns(movies, ["movie_id", "title", "genres"], "movies")
    string_cols = {name: col(name).cast("string") for name in ("title", "genres")}
    return movies.withColumns(
        {"movie_id": _cast_required_integer("movie_id", "movies"), **string_cols}
    )


def filter_valid_ratings(
    ratings: DataFrame, min_rating: float = MIN_RATING
) -> DataFrame:
    """Keep rows with a finite rating of at least ``min_rating``."""
    return ratings.filter(meets_threshold(col("rating"), min_rating))


def filter_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep rows whose ``movie_id`` exists in the catalog."""
    require_columns(movies, ["movie_id"], "movies")
    return join_lookup(df, movies.select("movie_id"), "movie_id", "left_semi").select(
        df.columns
    )


def with_catalog_flag(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a boolean ``known`` column indicating whether ``movie_id`` exists in the catalog."""
    catalog_ids = movies.select("movie_id").distinct().withColumn("known", lit(True))
    return join_lookup(df, catalog_ids, "movie_id", "left").fillna({"known": False})


def deduplicate_keep_last(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the row with the highest ``row_no`` per key, or the greatest non-key values if that column is absent.

    Uses an aggregation so that any number of duplicates are combined map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    order_col = col("row_no") if "row_no" in value_cols else struct(*value_cols)
    return df.groupBy(*key_cols).agg(
        *(max_by(name, order_col).alias(name) for name in value_cols)
    )


def clean_ratings(
    ratings: DataFrame, movies: DataFrame | None = None, min_rating: float = MIN_RATING
) -> DataFrame:
    """Return the last valid record of each rating event, restricted to the catalog if one is given.

    Invalid rows are dropped before deduplication, so an invalid duplicate never replaces a valid event.
    Ratings of the same movie at different timestamps are distinct events and are all kept.
    """
    valid = filter_valid_ratings(cast_ratings(ratings), min_rating)
    return deduplicate_keep_last(
        valid if movies is None else filter_in_catalog(valid, movies), EVENT_KEY
    )


def clean_movies(movies: DataFrame) -> DataFrame:
    """Return the latest catalog row for each movie, with ``genres`` parsed into ``genre_list``."""
    latest = deduplicate_keep_last(cast_movies(movies), ["movie_id"]).drop("row_no")
    return latest.withColumn("genre_list", genre_list(col("genres")))


def _cast_required_integer(col_name: str, table_name: str) -> Column:
    error_expr = f"raise_error('{table_name} has a missing or malformed {col_name}')"
    # The 0 is unreachable. It makes the column non-nullable, which removes null checks from
    # downstream joins and lets branches of the same plan reuse a shuffle.
    return expr(f"coalesce(try_cast({col_name} AS bigint), {error_expr}, 0)")
