"""Aggregation of per-task matrices, such as gradients and partial products.

Each task emits its partial sum as a single binary row, with an id for each matrix row. If their
combined size is small, the partial sums are collected and merged on the driver. Otherwise they are
pre-aggregated per task, hash-partitioned by id and merged on the executors, so only the total is collected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.functions.arrays import EMPTY_IDS, build_vector_batch
from reelsift.session import shard_count, task_count

PARTIAL_SUM_SCHEMA = "report_ids binary, report_sums binary"

_PART_BYTES = 1 << 18
_MAX_ACCUMULATOR_BYTES = 1 << 27
# Well below the broadcast limit, since training collects partial sums on every iteration.
_MAX_COLLECT_BYTES = 24 << 20
# Odd multiplier for multiplicative hashing; spreads evenly spaced ids across partitions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RunningSum:
    """Task-local accumulator that sums matrix rows by id. Ids must be unique within each matrix."""

    def __init__(self, width: int):
        self._ids = EMPTY_IDS
        self._sums = np.zeros((0, width))

    @property
    def is_full(self) -> bool:
        return self._sums.nbytes > _MAX_ACCUMULATOR_BYTES

    def add(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        all_ids = np.union1d(self._ids, ids)
        if len(all_ids) > len(self._ids):
            resized = np.zeros((len(all_ids), self._sums.shape[1]))
            resized[np.searchsorted(all_ids, self._ids)] = self._sums
            self._ids, self._sums = all_ids, resized
        self._sums[np.searchsorted(self._ids, ids)] += matrix

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids and their sums, and reset the accumulator."""
        result = self._ids, self._sums
        self._ids, self._sums = EMPTY_IDS, np.zeros((0, self._sums.shape[1]))
        return result


def report(matrix: np.ndarray, ids: np.ndarray | None = None) -> dict[str, list[bytes]]:
    """Serialize a task's matrix into the columns of one partial-sum row. ``ids`` defaults to the row indices."""
    ids = np.arange(len(matrix)) if ids is None else ids
    return {
        "report_ids": [ids.astype(np.int64).tobytes()],
        "report_sums": [matrix.tobytes()],
    }


def emit_partial_sum(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield one partial sum for a task's same-shaped matrices, or nothing if there are none."""
    total = sum(matrices)
    if isinstance(total, np.ndarray):
        yield pa.record_batch(report(total))


def collect_sums(
    partial_sums: DataFrame, max_partial_sums: int, max_ids: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and their sums to the driver. The caller must ensure the result is small."""
    partial_sums = partial_sums.select("report_ids", "report_sums")
    max_bytes = max_partial_sums * max_ids * width * 8
    if (
        max_bytes > _MAX_COLLECT_BYTES
        or shard_count(partial_sums.sparkSession, max_bytes) > 1
    ):
        partial_sums = _sum_by_partition(partial_sums, max_ids, width)
    return _merge_partial_sums(
        _decode_partial_sums(partial_sums.toArrow().to_batches(), width), width
    )


def build_sums_table(
    partial_sums: DataFrame, key: str, max_ids: int, width: int
) -> DataFrame:
    """Return one row per id with its sum in ``factors``. Scales to results of any size."""

    def to_vector_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_vector_batch(key, ids, sums)
            for ids, sums in _decode_partial_sums(batches, width)
        )

    partition_sums = _sum_by_partition(
        partial_sums.select("report_ids", "report_sums"), max_ids, width
    )
    return partition_sums.mapInArrow(
        to_vector_batches, f"{key} bigint, factors array<double>"
    )


def _sum_by_partition(partial_sums: DataFrame, max_ids: int, width: int) -> DataFrame:
    num_parts = 1 + max_ids * width * 8 // _PART_BYTES
    num_tasks = task_count(partial_sums.sparkSession)

    def combine_and_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = _decode_partial_sums(batches, width)
        while len((merged := _merge_partial_sums(pending, width, until_full=True))[0]):
            ids, sums = merged
            part_ids = (ids.view(np.uint64) * _HASH_MULTIPLIER >> 32) % num_parts
            order = np.argsort(part_ids, kind="stable")
            for indices in np.split(
                order, np.flatnonzero(np.diff(part_ids[order])) + 1
            ):
                part_column = {"part": [int(part_ids[indices[0]])]}
                yield pa.record_batch(part_column | report(sums[indices], ids[indices]))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = _merge_partial_sums(_decode_partial_sums(batches, width), width)
        yield pa.record_batch(report(sums, ids))

    combined = partial_sums.coalesce(num_tasks).mapInArrow(
        combine_and_partition, f"part bigint, {PARTIAL_SUM_SCHEMA}"
    )
    return (
        combined.repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(sum_partition, PARTIAL_SUM_SCHEMA)
    )


def _decode_partial_sums(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    for batch in batches:
        for ids, sums in zip(batch["report_ids"], batch["report_sums"]):
            matrix = np.frombuffer(sums.as_buffer()).reshape(-1, width)
            yield np.frombuffer(ids.as_buffer(), np.int64), matrix


def _merge_partial_sums(
    partial_sums: Iterator[tuple], width: int, until_full: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Consume and merge partial sums. With ``until_full``, stop once the per-task memory limit is exceeded."""
    accumulator = RunningSum(width)
    for ids, sums in partial_sums:
        accumulator.add(ids, sums)
        if until_full and accumulator.is_full:
            break
    return accumulator.take()
