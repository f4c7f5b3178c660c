"""Candidate lists: one row per user, with ``movie_ids`` in rank order and their ``scores``.

Candidates outnumber ratings by 10x or more. One bounded row per user is much cheaper to shuffle,
store and merge than one row per candidate.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    struct,
)

from reelsift.functions.arrays import (
    EMPTY_IDS,
    sum_by_key,
    as_matrix,
    top_k_indices_per_row,
    top_k_indices,
    slice_by_size,
    flatten_list_column,
    ragged_column,
)
from reelsift.scaling.joins import join_wide
from reelsift.scaling.ordering import repartition_for_compute
from reelsift.scaling.sizes import fits_broadcast

LIST_COLUMNS = "movie_ids array<bigint>, scores array<double>"
USER_LISTS_SCHEMA = f"user_id bigint, {LIST_COLUMNS}"
MOVIE_LISTS_SCHEMA = f"source_id bigint, {LIST_COLUMNS}"

# Optional array columns parallel to ``movie_ids``, mapped to their column names once exploded.
_ENTRY_NAMES = {"scores": "score", "list_counts": "list_count"}
_ENTRIES_PER_BATCH = 1 << 18


def aggregate_to_lists(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate already ranked and truncated rows, such as the output of ``top_k``, into candidate lists."""
    entries = sort_array(collect_list(struct("rank_no", "movie_id", "score")))
    return (
        ranked.groupBy(*by, "user_id")
        .agg(entries.alias("entries"))
        .withColumns(
            {"movie_ids": col("entries.movie_id"), "scores": col("entries.score")}
        )
        .drop("entries")
    )


def explode_lists(lists: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each list, or only its first ``limit`` entries, into one row per entry with a ``rank_no``."""
    array_columns = [name for name in lists.columns if name in _ENTRY_NAMES]
    key_columns = [
        name for name in lists.columns if name not in ("movie_ids", *array_columns)
    ]
    movie_ids = col("movie_ids") if limit is None else F.slice("movie_ids", 1, limit)
    return lists.select("*", posexplode(movie_ids).alias("slot", "movie_id")).select(
        *key_columns,
        (col("slot") + 1).alias("rank_no"),
        "movie_id",
        *(get(name, "slot").alias(_ENTRY_NAMES[name]) for name in array_columns),
    )


def with_user_movies(lists: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Add an array column ``name`` of each user's movies in ``pairs``, for lookups. ``pairs`` must be distinct."""
    user_movies = pairs.groupBy("user_id").agg(collect_list("movie_id").alias(name))
    return join_wide(lists, user_movies, "user_id", "left", fits_broadcast).withColumn(
        name, coalesce(name, array())
    )


def merge_lists(
    lists: DataFrame, count: int, owner: str = "user_id", scale: Column | None = None
) -> DataFrame:
    """Merge lists that share the ``owner`` key by summing scores per movie, and keep the top ``count``.

    ``list_counts`` holds the number of input lists that contained each movie. If ``scale`` is given as
    ``array(low, high, weight)``, each list's scores are first min-max scaled from that range to [0, weight].
    """
    scale = array().cast("array<double>") if scale is None else scale
    partitioned = repartition_for_compute(
        lists.select(owner, "movie_ids", "scores", scale.alias("scale")), owner
    )
    # Also sort by scale to make the summation order deterministic, so reruns produce identical sums.
    return partitioned.sortWithinPartitions(owner, "scale").mapInArrow(
        partial(_merge_consecutive_lists, owner, count),
        f"{owner} bigint, {LIST_COLUMNS}, list_counts array<int>",
    )


def merge_adjacent(lists: Iterable[tuple], count: int) -> Iterator[pa.RecordBatch]:
    """Merge each user's consecutive ``(user, movie ids, scores, scale)`` tuples, as a task-local ``merge_lists``."""
    names = ["user_id", "movie_ids", "scores", "scale"]
    return _merge_consecutive_lists(
        "user_id",
        count,
        (batch.rename_columns(names) for batch in lists_to_batches(lists)),
    )


def sum_scores_by_key(lists: Iterable[tuple]) -> Iterator[tuple]:
    """Sum scores per movie over consecutive ``(key, movie ids, scores)`` tuples with the same key, within a task."""
    for key, group in groupby(lists, itemgetter(0)):
        yield key, *_sum_by_id(entries for _, *entries in group)


def top_k_per_list(lists: Iterable[tuple], count: int) -> Iterator[tuple]:
    """Keep the top ``count`` entries of each ``(key, movie ids, scores, ...)`` tuple, within a task."""
    for key, ids, scores, *extra_arrays in lists:
        top_indices = top_k_indices(ids, scores, count)
        yield key, *(values[top_indices] for values in (ids, scores, *extra_arrays))


def lists_to_batches(
    lists: Iterable[tuple], owner: str = "user_id"
) -> Iterator[pa.RecordBatch]:
    """Convert ``(key, movie ids, scores, ...)`` tuples to Arrow batches of bounded size, within a task."""

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        keys, *arrays = zip(*rows)
        columns = [pa.array(keys, pa.int64()), *map(ragged_column, arrays)]
        return pa.record_batch(dict(zip([owner, "movie_ids", *_ENTRY_NAMES], columns)))

    buffer, entry_count = [], 0
    for row in lists:
        if len(row[1]):
            buffer.append(row)
            entry_count += len(row[1])
        if entry_count >= _ENTRIES_PER_BATCH:
            yield build_batch(buffer)
            buffer, entry_count = [], 0
    if buffer:
        yield build_batch(buffer)


def entries_to_list_batch(
    owner: str, keys: np.ndarray, row_indices: np.ndarray, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Group flat arrays (movie ids, scores, ...) into a batch of lists, within a task.

    ``row_indices`` maps each entry to its position in ``keys`` and must be sorted in ascending order.
    """
    sizes = np.bincount(row_indices)
    offsets = pa.array(np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32))
    columns = keys[np.flatnonzero(sizes)], *(
        pa.ListArray.from_arrays(offsets, values) for values in arrays
    )
    return pa.record_batch(dict(zip([owner, "movie_ids", *_ENTRY_NAMES], columns)))


def _merge_consecutive_lists(
    owner: str, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge lists in chunks, carrying over the last key's sums because its lists may continue in the next chunk."""

    def build_top_k_batch(
        keys: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        sums: np.ndarray,
        counts: np.ndarray,
    ):
        top_indices = top_k_indices_per_row(rows, sums, count)
        return entries_to_list_batch(
            owner,
            keys,
            rows[top_indices],
            ids[top_indices],
            sums[top_indices],
            counts[top_indices].astype(np.int32),
        )

    last_key = EMPTY_IDS
    carryover = (EMPTY_IDS, EMPTY_IDS, np.empty(0), np.empty(0))
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(np.diff(flatten_list_column(batch["scores"])[1]))
    ):
        ids, offsets = flatten_list_column(chunk["movie_ids"])
        if not len(ids):
            continue
        key_codes, keys = pd.factorize(np.append(last_key, chunk[owner]))
        new_entries = (
            np.repeat(key_codes[len(last_key) :], np.diff(offsets)),
            ids,
            _min_max_scale(chunk),
            np.ones(len(ids)),
        )
        rows, ids, *measures = map(np.concatenate, zip(carryover, new_entries))
        columns, ids = pd.factorize(ids, sort=True)
        flat_indices, *measures = sum_by_key(rows * len(ids) + columns, *measures)
        rows, columns = np.divmod(flat_indices, len(ids))

        complete_count, entries = np.searchsorted(rows, rows[-1]), (
            ids[columns],
            *measures,
        )
        if complete_count:
            yield build_top_k_batch(
                keys,
                rows[:complete_count],
                *(values[:complete_count] for values in entries),
            )
        last_key = keys[rows[-1:]]
        carryover = (
            0 * rows[complete_count:],
            *(values[complete_count:] for values in entries),
        )
    if len(last_key):
        yield build_top_k_batch(last_key, *carryover)


def _min_max_scale(lists: pa.RecordBatch) -> np.ndarray:
    """Scale scores from [low, high] to [0, weight].

    If low equals high, every score gets the full weight. Values are halved so that ``high - low`` cannot overflow.
    """
    (scores, offsets), scales = flatten_list_column(lists["scores"]), as_matrix(
        lists["scale"]
    )
    if not scales.size:
        return scores
    low, high, weight = np.repeat((scales / (2, 2, 1)).T, np.diff(offsets), axis=1)
    # Clip because floating-point rounding can put a recomputed score just outside a range from an earlier pass.
    return weight * np.divide(
        scores / 2 - low, high - low, out=np.ones(len(scores)), where=high > low
    ).clip(0, 1)


def _sum_by_id(lists: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Sum scores by id in small chunks, keeping memory roughly proportional to the number of distinct ids."""
    acc = []
    for chunk in batched(lists, 64):
        acc += chunk
        if len(acc) > 1:
            ids, scores = map(np.concatenate, zip(*acc))
            id_codes, ids = pd.factorize(ids)
            acc = [(ids, np.bincount(id_codes, scores))]
    return acc[0]
