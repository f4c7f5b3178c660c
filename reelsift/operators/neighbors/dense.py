"""Cosine similarity for catalogs small enough that the dense similarity matrix fits in a few bands of rows.

Each task streams one slice of users and accumulates the dot products for one band. Every extra slice shuffles
another full set of partial sums, so slices are added only while each contributes many products per sum.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, zeroifnull

from reelsift.functions.arrays import (
    SparseRows,
    slice_by_size,
    flatten_list_column,
    offsets_to_row_indices,
    stable_argsort,
)
from reelsift.operators.retrieval.lists import (
    MOVIE_LISTS_SCHEMA,
    top_k_per_list,
    lists_to_batches,
    merge_lists,
)
from reelsift.session import block_count, block_entries, task_count
from reelsift.storage.scratch import ScratchBroadcast

_MOST_SCANS = 16
# A partial sum uses about an eighth of the memory of a sparse block entry.
_SUMS_PER_ENTRY = 8
# Shuffling one partial sum costs about as much as computing this many products.
_PRODUCTS_PER_SUM = 16


def max_catalog_size(spark: SparkSession) -> int:
    """Return the largest catalog size whose dense similarity matrix fits; about 22,000 movies by default."""
    return math.isqrt(_MOST_SCANS * _SUMS_PER_ENTRY * block_entries(spark))


def top_k_cosines(histories: DataFrame, catalog: pa.Table, count: int) -> DataFrame:
    """Return the top ``count`` neighbors of each ``wanted`` movie in ``catalog``, whose ``length`` is the L2 norm."""
    spark = histories.sparkSession
    matrix_size = max(1, len(catalog) ** 2)
    num_tasks = task_count(spark)
    min_bands = block_count(spark, matrix_size // _SUMS_PER_ENTRY)
    # Once all cores are in use, extra slices would only shuffle more partial sums.
    num_slices = max(1, spark.sparkContext.defaultParallelism // min_bands)
    if num_slices > 1:
        (num_products,) = histories.agg(
            zeroifnull(F.sum(size("movie_ids") ** 2))
        ).first()
        num_slices = max(
            1, min(num_slices, int(num_products / (_PRODUCTS_PER_SUM * matrix_size)))
        )
    num_bands = max(min_bands, min(num_tasks // num_slices, _MOST_SCANS))
    catalog_broadcast = ScratchBroadcast(spark, catalog.sort_by("movie_id")).shared

    def compute_tile_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        band = slice(first_batch["band"][0].as_py(), None, num_bands)
        rows = _iter_band_rows(
            chain([first_batch], batches), catalog_broadcast.value, band
        )
        # With a single slice the sums are final, so top-k can be applied within the task.
        yield from lists_to_batches(
            top_k_per_list(rows, count) if num_slices == 1 else rows, "source_id"
        )

    lists = _build_tiles(histories, num_slices, num_bands).mapInArrow(
        compute_tile_similarities, MOVIE_LISTS_SCHEMA
    )
    return lists if num_slices == 1 else merge_lists(lists, count, "source_id")


def _build_tiles(histories: DataFrame, num_slices: int, num_bands: int) -> DataFrame:
    """Build one partition per user slice and ``band``, scanning the histories once per band to avoid a shuffle."""
    users = histories.select("user_id", "movie_ids", "rating_sums", "rating_counts")
    scans = [
        users.withColumn("band", lit(band)).coalesce(num_slices)
        for band in range(num_bands)
    ]
    # Spark would run a union of only single-partition inputs as one task. Adding an empty range prevents that.
    empty_df = users.sparkSession.range(0).to(scans[0].schema.toNullable())
    return reduce(DataFrame.union, [*scans, empty_df])


def _iter_band_rows(
    users: Iterator[pa.RecordBatch], catalog: pa.Table, band: slice
) -> Iterator[tuple]:
    """Yield each movie in the band with its co-rated movies and their cosine similarities, summed over ``users``."""
    ids = catalog["movie_id"].to_numpy()
    norms = catalog["length"].to_numpy()
    source_indices = np.flatnonzero(catalog["wanted"].to_numpy())[band]
    movie_to_row = np.full(len(ids), -1)
    movie_to_row[source_indices] = np.arange(len(source_indices))

    sums = np.zeros((len(source_indices), len(ids)))
    for batch in users:
        matrix = _build_normalized_matrix(batch, ids, norms)
        rows = movie_to_row[matrix.ids][matrix.columns]
        band_entries = np.flatnonzero(rows >= 0)
        # Sort by movie for memory locality, so each chunk updates only a few rows of the sums.
        band_entries = band_entries[stable_argsort(rows[band_entries])]
        user_indices = offsets_to_row_indices(matrix.offsets)[band_entries]
        for chunk in slice_by_size(np.diff(matrix.offsets)[user_indices]):
            sizes, cols, products = matrix.weighted(
                user_indices[chunk], matrix.values[band_entries[chunk]]
            )
            np.add.at(
                sums.ravel(),
                np.repeat(rows[band_entries[chunk]] * len(ids), sizes)
                + matrix.ids[cols],
                products,
            )

    sums[movie_to_row[source_indices], source_indices] = 0
    for source_id, row in zip(ids[source_indices].tolist(), sums):
        cols = np.flatnonzero(row != 0)
        yield source_id, ids[cols], row[cols]


def _build_normalized_matrix(
    users: pa.RecordBatch, ids: np.ndarray, norms: np.ndarray
) -> SparseRows:
    """Build a sparse matrix of mean ratings, L2-normalized per movie, with movies indexed by position in ``ids``."""
    movie_ids, offsets = flatten_list_column(users["movie_ids"])
    means = (
        flatten_list_column(users["rating_sums"])[0]
        / flatten_list_column(users["rating_counts"])[0]
    )
    positions = pd.Index(ids).get_indexer(movie_ids)
    # A movie whose ratings are all 0 has zero norm and is excluded from the catalog.
    valid_indices = np.flatnonzero(positions >= 0)
    positions = positions[valid_indices]
    return SparseRows(
        np.searchsorted(valid_indices, offsets),
        positions,
        means[valid_indices] / norms[positions],
    )
