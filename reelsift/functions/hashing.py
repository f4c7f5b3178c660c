"""Deterministic pseudorandom numbers derived by hashing a row's values.

Unlike ``rand()``, the results are stable across task retries and do not depend on
row order.
"""

import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    cos,
    explode,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
)


def seeded_hash(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a uniform 64-bit hash. Hashes in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}/{seed}"), *columns)


def seeded_randint(
    upper_bound: Column | int, seed: int, namespace: str, *columns: Column | str
) -> Column:
    """Return a uniform integer in ``[0, upper_bound)``."""
    return pmod(seeded_hash(seed, namespace, *columns), lit(upper_bound))


def seeded_uniform(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1)."""
    return (seeded_randint(1 << 52, seed, namespace, *columns) + 0.5) / float(1 << 52)


def seeded_generator(seed: int, namespace: str, *values: int) -> np.random.Generator:
    """Create a NumPy random generator seeded only by these arguments, for use on executors."""
    entropy = (seed, zlib.crc32(namespace.encode()), *values)
    return np.random.default_rng(np.array(entropy, np.int64).view(np.uint32))


def seeded_uniform_array(seed: int, namespace: str, *columns: np.ndarray) -> np.ndarray:
    """Hash each row of the integer columns to a uniform value in the open interval (0, 1), for use on executors."""
    state = seeded_generator(seed, namespace).integers(1 << 64, dtype=np.uint64)
    for column in columns:
        state = state + column.astype(np.int64, copy=False).view(np.uint64)
        # The shifts and multipliers come from the SplitMix64 finalizer.
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return ((state >> 12) + 0.5) / float(1 << 52)


def with_normal_factors(
    rows: DataFrame, key: str, width: int, deviation: float, seed: int
) -> DataFrame:
    """Add a ``factors`` column of independent zero-mean normal samples, seeded by each row's ``key``."""

    def sample_normal(index: Column) -> Column:
        # Apply the Box-Muller transform to two uniform samples.
        u1, u2 = (
            seeded_uniform(seed, f"{key} {component}", key, index)
            for component in ("radius", "turn")
        )
        return deviation * sqrt(-2 * log(u1)) * cos(math.tau * u2)

    return rows.withColumn(
        "factors", transform(sequence(lit(1), lit(width)), sample_normal)
    )


def row_salt(df: DataFrame, num_salts: Column | int) -> Column:
    """Hash a row's scalar columns to a salt in ``[0, num_salts)``, to distribute the rows of a skewed key."""
    scalar_types = (NumericType, StringType, BinaryType, BooleanType, DatetimeType)
    columns = [
        df[i]
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, scalar_types)
    ]
    return seeded_randint(num_salts, 0, "salt", *columns)


def hash_bucket(column: str, num_buckets: Column | int) -> Column:
    """Return the zero-based hash bucket of each value."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket."""
    return explode(sequence(lit(0), lit(num_buckets - 1)))
