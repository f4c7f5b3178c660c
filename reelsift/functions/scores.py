"""Column expressions for ratings and scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    lit,
    log1p,
    log2,
    rint,
    try_divide,
    when,
)

from reelsift.schema import MAX_RATING

# Compare computed scores at this precision so floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above every number."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def meets_threshold(value: Column, threshold: float) -> Column:
    """Check ``value >= threshold``, returning false for null, NaN and infinite values."""
    return is_finite(value) & (value >= threshold)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def popularity(rating_count: Column, mean_rating: Column) -> Column:
    """Return the log-scaled rating count, weighted by the normalized mean rating."""
    return log1p(rating_count) * mean_rating / MAX_RATING


def min_max_scale(score: Column, low: Column, high: Column) -> Column:
    """Rescale the score from ``[low, high]`` to ``[0, 1]``, returning 1 if the bounds are equal."""
    # Halving is exact and prevents overflow when subtracting two finite numbers.
    half_range = high * 0.5 - low * 0.5
    return when(half_range > 0, (score * 0.5 - low * 0.5) / half_range).otherwise(1.0)


def discounted_gain(rank: Column) -> Column:
    """Return the discounted cumulative gain (DCG) contribution of a hit at the given 1-based rank."""
    return 1.0 / log2(rank + 1)


def round_score(score: Column) -> Column:
    """Round a score of moderate magnitude to the precision used for ranking. Much faster than ``round``."""
    return rint(score * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS


def ranking_order(rounded: bool = False) -> list[Column]:
    """Return the sort order for all ranked lists: score descending, then movie id ascending."""
    score = F.round("score", SCORE_DECIMALS) if rounded else col("score")
    return [score.desc(), asc("movie_id")]
