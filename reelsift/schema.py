"""Key columns, default thresholds and validation helpers shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

USER_MOVIE_KEY = ["user_id", "movie_id"]
EVENT_KEY = ["user_id", "movie_id", "rated_at"]

MIN_RATING = 0.5
MIN_LIKED_RATING = 4.0
MAX_RATING = 5.0
SEED = 42


class InvalidDataError(ValueError):
    """Raised when input data fails validation."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge to the required tolerance."""


class MissingModelError(FileNotFoundError):
    """Raised when a fitted model or one of its artifacts cannot be found."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``InvalidDataError`` listing any missing columns in sorted order. Extra columns are allowed."""
    missing = sorted(name for name in set(required) if name not in df.columns)
    if missing:
        raise InvalidDataError(
            f"{table_name} is missing required columns: {', '.join(missing)}"
        )


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names, backtick-quoted so that names with special characters can be selected."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring their case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` for the first setting that is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
