"""Joins between a large table and a lookup table, with the strategy chosen by the lookup's actual size.

Spark cannot tell that an aggregate of a large table is small until it has fully shuffled the other
side. Adaptive query execution also does not split a skewed key when the other side is already
partitioned by that key. These helpers measure the size first, then broadcast or salt.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, coalesce, col, lit

from reelsift.functions.hashing import explode_buckets, row_salt
from reelsift.scaling.sizes import fits_broadcast, is_small, ensure_size_stats
from reelsift.schema import unique_column_name
from reelsift.session import task_count
from reelsift.storage.scratch import materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per join key.

    ``how`` is 'inner' or one of the left joins. If ``lookup_df`` is too large to broadcast, ``df`` is
    read twice: once to find the hot keys, and again for a join that salts those keys.
    """
    lookup_df = ensure_size_stats(lookup_df)
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    salt_count_col = unique_column_name("salts", df, lookup_df)
    salt_col = unique_column_name("salt", df, lookup_df)
    key_counts = materialize(df.groupBy(join_keys).count())
    rows_per_task = key_counts.agg(
        F.sum("count") / task_count(df.sparkSession)
    ).scalar()
    hot_keys = key_counts.select(
        *join_keys, ceil(col("count") / rows_per_task).alias(salt_count_col)
    ).filter(col(salt_count_col) > 1)
    # Safe to broadcast: each hot key exceeds the average rows per task, so there are fewer hot keys than tasks.
    hot_keys = broadcast(hot_keys)
    salt_count = coalesce(salt_count_col, lit(1))

    left = df.join(hot_keys, join_keys, "left").withColumn(
        salt_col, row_salt(df, salt_count)
    )
    right = prefilter_by_keys(lookup_df, key_counts.select(join_keys)).join(
        hot_keys, join_keys, "left"
    )
    right = right.withColumn(salt_col, explode_buckets(salt_count))
    # Force a sort-merge join. With no hot keys, Spark would otherwise broadcast the lookup based on its file size.
    return (
        left.drop(salt_count_col)
        .join(right.drop(salt_count_col).hint("merge"), [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def join_wide(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    size_check: Callable[[DataFrame], bool] = is_small,
) -> DataFrame:
    """Join a wide ``df`` with no hot keys to a narrow lookup table without sorting ``df``.

    Also avoids shuffling ``df`` if ``lookup_df`` passes ``size_check`` (by default, the session's broadcast threshold).
    """
    lookup_df = ensure_size_stats(lookup_df)
    return df.join(
        (
            broadcast(lookup_df)
            if size_check(lookup_df)
            else lookup_df.hint("shuffle_hash")
        ),
        on,
        how,
    )


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Prevent a subsequent join from auto-broadcasting a table that is small only on disk."""
    return df.hint("merge") if is_small(df) and not fits_broadcast(df) else df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct keys in ``keys_df`` on all key columns.

    A large ``df`` is not shuffled if the keys can be broadcast, and its scan skips Parquet row
    groups outside the key range.
    """
    if not is_small(df):
        keys_df = ensure_size_stats(keys_df)
        df = _filter_by_key_range(df, keys_df)
        keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return df.join(keys_df, keys_df.columns, "left_semi")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune a large ``df`` without a shuffle before joining it to ``keys_df``. A small ``df`` is returned as is.

    If the keys can be broadcast, only matching rows remain. Otherwise only a key range filter is applied,
    and the subsequent join must drop the remaining unmatched rows.
    """
    if is_small(df):
        return df
    keys_df = ensure_size_stats(keys_df)
    df = _filter_by_key_range(df, keys_df)
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def _filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    ranges = keys_df.agg(
        *(array(F.min(name), F.max(name)) for name in keys_df.columns)
    ).first()
    return df.filter(
        reduce(
            and_,
            (
                col(name).between(*bounds)
                for name, bounds in zip(keys_df.columns, ranges)
            ),
        )
    )
