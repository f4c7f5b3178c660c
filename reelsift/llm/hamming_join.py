"""Exact Hamming-distance self-join of 64-bit fingerprints, using pivot filtering.

Each fingerprint has a vector of distances to 64 reference fingerprints (pivots). By the triangle inequality,
the vectors of two fingerprints within ``d`` bits differ by at most ``d`` in every coordinate, so all other
pairs are pruned. The remaining candidates are verified by their exact Hamming distance.

Pivot distances also determine the partitioning. Pivots come in pairs that differ in two bits, and the gap
between the distances to a pair's two pivots depends only on those bits. Fingerprints within ``d`` bits
therefore differ in at most ``d`` of their 32 gaps. If the gaps are split into more than ``d`` bands, at most
``d`` bands differ, so the fingerprints share a blocking key (cell) for at least one choice of excluded bands.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from reelsift.functions.hashing import hash_bucket, explode_buckets, seeded_generator
from reelsift.llm.batches import as_numpy, rebatch_by_key
from reelsift.llm.components import UnionFind
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.ordering import repartition_for_compute
from reelsift.schema import SEED, require_positive

_REFERENCE_PAIRS = 32
_EQUAL_GAP_PROBABILITY = 3 / 8
_BYTE_LSB_MASK = 0x0101010101010101
_ROWS_PER_BATCH = 20_000


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    cell_rows: int = 256,
    tile_rows: int = 4096,
    seed: int = SEED,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of ``node`` and distinct ``fingerprint``. Each task emits a spanning
    forest instead of every matching pair. Blocking keys get longer as cells exceed ``cell_rows``, and cells
    larger than ``tile_rows`` are split into tiles. Neither setting affects the connected components.
    """
    if not 0 <= max_distance < _REFERENCE_PAIRS:
        raise ValueError(
            f"max_distance must lie between 0 and {_REFERENCE_PAIRS - 1}, not {max_distance}"
        )
    require_positive(cell_rows=cell_rows, tile_rows=tile_rows)
    pivots = generate_reference_fingerprints(seed)
    masks = lit(build_cell_masks(fingerprints.count(), max_distance, cell_rows)).cast(
        "array<bigint>"
    )
    cell_members = fingerprints.withColumn(
        "gaps", _pack_distance_gaps(pivots)
    ).withColumn("mask", explode(masks))
    cell_members = cell_members.selectExpr(
        "node", "fingerprint", "xxhash64(mask, gaps & mask) AS cell"
    )

    block_counts = cell_members.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1)).cast("int")
    block_id = hash_bucket("fingerprint", num_blocks)
    tiled = join_lookup(cell_members, block_counts.filter("blocks > 1"), "cell", "left")
    tile = xxhash64(
        "cell", least(block_id, "other"), greatest(block_id, "other")
    ).alias("tile")
    tiled = tiled.withColumn("other", explode_buckets(num_blocks)).select(
        tile, "node", "fingerprint"
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            yield _join_tiles(*as_numpy(*table.columns), pivots, max_distance)

    return (
        repartition_for_compute(tiled, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join, "node bigint, root bigint")
    )


def generate_reference_fingerprints(seed: int) -> np.ndarray:
    """Generate 32 random pivots, followed by a copy of each with two bits flipped."""
    pivots = seeded_generator(seed, "references").integers(
        0, 1 << 64, _REFERENCE_PAIRS, np.uint64
    )
    return np.concatenate(
        [
            pivots,
            pivots ^ np.array([3 << 2 * i for i in range(_REFERENCE_PAIRS)], np.uint64),
        ]
    )


def build_cell_masks(count: int, max_distance: int, cell_rows: int) -> list[int]:
    """Build one bitmask per combination of excluded bands, selecting the packed gaps of the remaining bands.

    More bands mean more replicas of each fingerprint but smaller cells. The band count minimizes the estimated
    cost, assuming that shuffling one replica costs as much as ``cell_rows`` comparisons.
    """

    def estimate_cost(num_bands: int) -> float:
        expected_collisions = count * _EQUAL_GAP_PROBABILITY ** (
            _REFERENCE_PAIRS * (1 - max_distance / num_bands)
        )
        return comb(num_bands, max_distance) * (cell_rows + expected_collisions)

    num_bands = min(range(max_distance + 1, _REFERENCE_PAIRS + 1), key=estimate_cost)
    choices = combinations(range(num_bands), max_distance)
    masks = [
        sum(
            3 << 2 * i for i in range(_REFERENCE_PAIRS) if i % num_bands not in excluded
        )
        for excluded in choices
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _pack_distance_gaps(pivots: np.ndarray) -> Column:
    """Pack each pivot pair's distance gap (-2, 0 or 2) into two bits of a bigint."""
    distances = [
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in pivots.view(np.int64)
    ]
    gaps = (
        f"({first} - {second} + 2) DIV 2"
        for first, second in zip(distances, distances[_REFERENCE_PAIRS:])
    )
    return expr(" | ".join(f"shiftleft({gap}, {2 * i})" for i, gap in enumerate(gaps)))


def _join_tiles(
    tiles: np.ndarray,
    nodes: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    pivot_distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots)
    # Sort by tile and one pivot distance so each row's candidate matches immediately follow it.
    sort_keys = np.unique(tiles, return_inverse=True)[1] * 128 + pivot_distances[:, -1]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    nodes = nodes[order]
    fingerprints = fingerprints.view(np.uint64)[order]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    packed_distances = np.ascontiguousarray(pivot_distances[order].view(np.uint64).T)

    forest = UnionFind(len(nodes))
    active_rows = np.arange(len(nodes))
    for offset in range(1, candidate_counts.max() + 1):
        left = active_rows = active_rows[candidate_counts[active_rows] >= offset]
        for words in packed_distances:
            left = left[
                _all_bytes_within_limit(words[left], words[left + offset], max_distance)
            ]
            if not len(left):
                break
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        forest.link(left, left + offset)
    return forest.edges(nodes)


def _all_bytes_within_limit(
    left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Check that all eight distances packed in each uint64, one per byte, differ by at most ``limit``."""
    # In each byte, the high bit of 128 + limit + a - b stays set unless b exceeds a by more than the limit.
    high_bits = np.uint64(128 * _BYTE_LSB_MASK)
    bias = np.uint64((128 + limit) * _BYTE_LSB_MASK)
    return (bias + left - right) & (bias + right - left) & high_bits == high_bits
