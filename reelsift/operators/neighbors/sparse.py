"""Sparse cosine similarity that scales to any catalog size.

Users are partitioned into buckets of bounded size, and movies into bands. Each task holds one bucket and
emits a partial sparse row for each movie in its band. The reducers, one per band, sum those rows and keep
the top k.

The longest histories, as many as fit in one block, go directly to the reducers. This avoids shuffling the
pairwise products of users who have rated much of the catalog.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    expr,
    lit,
    size,
    struct,
)

from reelsift.functions.arrays import (
    SparseRows,
    iter_rows,
    flatten_list_column,
    split_head,
)
from reelsift.functions.hashing import hash_bucket, explode_buckets
from reelsift.operators.retrieval.lists import (
    MOVIE_LISTS_SCHEMA,
    sum_scores_by_key,
    top_k_per_list,
    lists_to_batches,
)
from reelsift.session import block_count, block_entries, task_count

# A task's multiplication budget, per entry of block capacity.
_PRODUCTS_PER_ENTRY = 256
# IDs are taken modulo this prime before band assignment, to avoid skew when they are evenly spaced.
_PRIME = 1_000_003


class _Workload(NamedTuple):
    """The number of matrix entries and pairwise products in a set of histories."""

    entries: float
    products: float

    def tasks(self, spark: SparkSession) -> int:
        return max(
            task_count(spark), block_count(spark, self.products / _PRODUCTS_PER_ENTRY)
        )


def top_k_dot_products(
    histories: DataFrame, entries: DataFrame, count: int
) -> DataFrame:
    """Return each movie's top ``count`` neighbors by the dot product of its ``lead`` and their ``weight``.

    ``entries`` has one row per (user, movie) pair in ``histories``. Products with a ``lead`` of 0 are skipped.
    """
    users = (
        entries.groupBy("user_id")
        .agg(
            collect_list(struct("movie_id", "weight", "lead")).alias("cells"),
            bool_or(col("lead") != 0).alias("leads_any"),
        )
        .filter("leads_any")
        .selectExpr(
            "user_id",
            "cells.movie_id AS movie_ids",
            "cells.weight AS scores",
            "cells.lead AS leads",
        )
    )
    length_threshold, long_workload, short_workload = _split_by_history_length(
        histories
    )
    is_long = size("movie_ids") >= length_threshold
    bands = long_workload.tasks(histories.sparkSession)

    reducer_input = (
        users.filter(is_long).drop("user_id").withColumn("band", explode_buckets(bands))
    )
    reducer_input = reducer_input.withColumn("source_id", lit(None).cast("bigint"))
    if short_workload.entries:
        band = expr(f"int(pmod(source_id, {_PRIME}) % {bands})")
        partial_rows = _compute_partial_rows(users.filter(~is_long), short_workload)
        reducer_input = reducer_input.unionByName(
            partial_rows.withColumns({"band": band, "leads": array()})
        )
    reducer_input = reducer_input.repartitionById(bands, "band").sortWithinPartitions(
        asc_nulls_first("source_id")
    )
    return reducer_input.mapInArrow(
        partial(_reduce_band, bands, count), MOVIE_LISTS_SCHEMA
    )


def _split_by_history_length(histories: DataFrame) -> tuple[int, _Workload, _Workload]:
    """Return a length threshold and the workloads of the long and the short histories.

    The threshold is the smallest power of two such that all histories at least that long fit in one block.
    """
    length = size("movie_ids")
    histogram = histories.groupBy(F.length(F.bin(length)) - 1).agg(
        F.sum(length), F.sum(length**2)
    )
    by_exponent = np.zeros((33, 2))
    for exponent, *workload in histogram.collect():
        by_exponent[exponent] = workload
    suffix_sums = by_exponent[::-1].cumsum(axis=0)[::-1]
    exponent = int(
        np.argmax(suffix_sums[:, 0] <= block_entries(histories.sparkSession))
    )
    return (
        2**exponent,
        _Workload(*suffix_sums[exponent]),
        _Workload(*by_exponent[:exponent].sum(axis=0)),
    )


def _compute_partial_rows(users: DataFrame, workload: _Workload) -> DataFrame:
    spark = users.sparkSession
    user_buckets = block_count(spark, workload.entries)
    bands = max(1, workload.tasks(spark) // user_buckets)

    def compute_tile_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return lists_to_batches(_iter_band_rows(list(batches), bands), "source_id")

    tile_id = hash_bucket("user_id", user_buckets) * bands + col("band")
    tiles = users.withColumn("band", explode_buckets(bands)).repartitionById(
        user_buckets * bands, tile_id
    )
    return tiles.mapInArrow(compute_tile_rows, MOVIE_LISTS_SCHEMA)


def _reduce_band(
    bands: int, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    long_histories, partials = split_head(
        batches, lambda batch: batch["source_id"].null_count
    )
    local_rows = _iter_band_rows(long_histories, bands)
    shuffled_rows = iter_rows(partials, "source_id", "movie_ids", "scores")
    sums = sum_scores_by_key(heapq.merge(local_rows, shuffled_rows, key=itemgetter(0)))
    return lists_to_batches(top_k_per_list(sums, count), "source_id")


def _iter_band_rows(user_batches: list[pa.RecordBatch], bands: int) -> Iterator[tuple]:
    """Yield (movie ID, co-rated movie IDs, dot products) for each movie in the band, in ascending ID order."""
    if not any(map(len, user_batches)):
        return
    tile = pa.Table.from_batches(user_batches)
    (movie_ids, offsets), (source_weights, _) = flatten_list_column(
        tile["movie_ids"]
    ), flatten_list_column(tile["leads"])
    matrix = SparseRows(offsets, movie_ids, flatten_list_column(tile["scores"])[0])
    source_idx = np.flatnonzero(
        (movie_ids % _PRIME % bands == tile["band"][0].as_py()) & (source_weights != 0)
    )
    for source_id, neighbor_ids, sums in matrix.column_products(
        source_idx, source_weights
    ):
        yield source_id, neighbor_ids[neighbor_ids != source_id], sums[
            neighbor_ids != source_id
        ]
