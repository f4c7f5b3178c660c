"""Shared helpers for embedding operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
)

from reelsift.functions.arrays import Rows, as_matrix
from reelsift.functions.hashing import seeded_hash


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or contains a null or non-finite component."""
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, lit(float("inf"))).isNotNull()
    return coalesce(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), lit(False))


def sample_vectors(rows: DataFrame, sample_size: int, seed: int) -> Rows:
    """Collect up to ``sample_size`` values of ``vector``, sampled by a seeded hash of ``id``."""
    return (
        rows.orderBy(seeded_hash(seed, "vectors", "id"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )


def by_length(rows: Rows) -> Iterator[tuple[Rows, np.ndarray]]:
    """Group rows by ``vector`` length and yield each group with its vectors as a float64 matrix."""
    lengths = pc.list_value_length(rows["vector"])
    for length in lengths.unique():
        group = rows.filter(pc.equal(lengths, length))
        yield group, as_matrix(group["vector"]).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms. Zero rows stay zero; prescaling avoids overflow."""
    scales = np.ldexp(1.0, np.frexp(np.abs(matrix).max(axis=1))[1] - 1)
    scaled = matrix / scales[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / np.where(norms > 0, norms, 1.0)[:, None], norms * scales
