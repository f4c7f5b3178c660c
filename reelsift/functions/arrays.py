"""Conversions between Arrow and NumPy, and shared sparse-vector operations that run on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from reelsift.functions.scores import SCORE_DECIMALS

Rows = pa.Table | pa.RecordBatch
ArrowColumn = pa.Array | pa.ChunkedArray

EMPTY_IDS = np.empty(0, np.int64)

_SCALE = 10.0**SCORE_DECIMALS
# Below this limit, a fixed-point score can be packed into an int64 together with a row index.
_MODERATE_SCORE_LIMIT = 1e4
# Number of values per chunk, small enough to fit in the CPU cache.
_CACHED_VALUES = 1 << 15


def flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    end_offsets = np.cumsum(
        list_array.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
    )
    return list_array.flatten().to_numpy(zero_copy_only=False), np.concatenate(
        [[0], end_offsets]
    )


def as_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a read-only matrix."""
    values, _ = flatten_list_column(column)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def iter_rows(
    batches: Iterable[Rows], key_column: str, *list_columns: str
) -> Iterator[tuple]:
    """Yield each row's key, followed by its list columns as NumPy views."""
    for batch in batches:
        columns = [flatten_list_column(batch[name]) for name in list_columns]
        for i, key in enumerate(batch[key_column].to_pylist()):
            yield key, *(
                values[offsets[i] : offsets[i + 1]] for values, offsets in columns
            )


def slice_by_size(sizes: np.ndarray, max_size: int = _CACHED_VALUES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = np.append(0, np.cumsum(sizes)), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Expand row offsets into the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_head(
    batches: Iterator[pa.RecordBatch], count_head_rows: Callable[[pa.RecordBatch], int]
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Return a partition's leading rows, counted per batch by ``count_head_rows``, and an iterator over the rest."""
    head = []
    for batch in batches:
        count = count_head_rows(batch)
        head.append(batch.slice(0, count))
        if count < len(batch):
            return head, chain([batch.slice(count)], batches)
    return head, iter(())


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def build_vector_batch(
    key_column: str, ids: np.ndarray | pa.Array, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with the ids in ``key_column`` and the vectors in ``factors``."""
    return pa.record_batch({key_column: ids, "factors": to_list_column(vectors)})


def ragged_column(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert variable-length arrays to a list column."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))


def find_sorted_positions(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching positions in ``sorted_ids`` and a mask of which ``lookup_ids`` were found."""
    positions = np.searchsorted(sorted_ids, lookup_ids)
    found = positions < len(sorted_ids)
    found[found] = sorted_ids[positions[found]] == lookup_ids[found]
    return positions[found], found


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers. Sorting keys and positions as one word is far quicker."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    return np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    ) & ((1 << index_bits) - 1)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to the precision used for comparison, rounding half away from zero."""
    fractional_part, integer_part = np.modf(scores)
    return (
        integer_part
        + np.trunc(fractional_part * _SCALE + np.copysign(0.5, scores)) / _SCALE
    )


def top_k_indices(
    ids: np.ndarray,
    scores: np.ndarray,
    count: int,
    excluded_ids: np.ndarray = EMPTY_IDS,
) -> np.ndarray:
    """Return the indices of the top ``count`` scores, breaking ties by lowest id.

    ``excluded_ids`` are skipped and must be sorted in ascending order.
    """
    depth = count + len(excluded_ids)
    threshold = np.partition(scores, -depth)[-depth] if len(scores) > depth else -np.inf
    candidates = np.flatnonzero(scores >= threshold - 2 / _SCALE)
    candidates = candidates[~find_sorted_positions(excluded_ids, ids[candidates])[1]]
    return candidates[
        np.lexsort((ids[candidates], -round_scores(scores[candidates])))[:count]
    ]


def is_top_k_in_range(scores: np.ndarray, k: int, low: float, high: float) -> bool:
    """Check, without sorting, that every top-``k`` score ``top_k_indices`` could select is in ``[low, high]``."""
    if not scores.max(initial=high) <= high:
        return False
    return (
        np.count_nonzero(scores > low + 4 / _SCALE) >= k
        or scores.min(initial=low) >= low
    )


def top_k_indices_per_row(
    rows: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Compute ``top_k_indices`` for a batch of rows at once. Entries must be sorted by row, then by id."""
    sort_keys = -round_scores(scores)
    if np.abs(sort_keys).max(initial=0) < _MODERATE_SCORE_LIMIT:
        sort_keys = np.rint((sort_keys - sort_keys.min(initial=0)) * _SCALE).astype(
            np.int64
        )
    else:
        sort_keys = np.unique(sort_keys, return_inverse=True)[1]
    row_lengths = np.bincount(rows)
    return stable_argsort(rows * (sort_keys.max(initial=0) + 1) + sort_keys)[
        concat_ranges(0, row_lengths) < count
    ]


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct non-negative keys, ascending, and their sums of each amount, added in the order given."""
    order = stable_argsort(keys)
    keys = keys[order]
    is_first = np.diff(keys, prepend=-1) != 0
    group_ids = np.cumsum(is_first) - 1
    return keys[is_first], *(
        np.bincount(group_ids, values[order]) for values in value_arrays
    )


def sparse_dense_matmul(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a compressed sparse row (CSR) matrix by a dense matrix.

    Rows of equal length are batched together and multiplied in chunks of bounded size.
    """
    lengths = np.diff(offsets)
    product = np.zeros((len(offsets) - 1, dense.shape[1]))
    for length in np.unique(lengths[lengths > 0]).tolist():
        group_rows = np.flatnonzero(lengths == length)
        chunk_size = max(1, _CACHED_VALUES // (length * dense.shape[1]))
        for start in range(0, len(group_rows), chunk_size):
            rows = group_rows[start : start + chunk_size]
            entries = offsets[rows, None] + np.arange(length)
            product[rows] = (
                values[entries][:, None] @ dense.take(columns[entries], axis=0)
            )[:, 0]
    return product


class SparseRows:
    """A compressed sparse row (CSR) matrix whose columns are labelled by id."""

    def __init__(self, offsets: np.ndarray, column_ids: np.ndarray, values: np.ndarray):
        self.offsets, self.values = offsets, values
        self.columns, self.ids = pd.factorize(column_ids, sort=True)

    def weighted(
        self, rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scale the selected rows by ``weights`` and return their lengths, column indices and values."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return (
            lengths,
            self.columns[entries],
            self.values[entries] * np.repeat(weights, lengths),
        )

    def combine(
        self, rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sum of the selected rows as sorted column ids and their non-zero sums."""
        _, columns, weighted_values = self.weighted(rows, weights)
        ids = self.ids
        if 16 * len(columns) < len(ids):
            # With few entries, sorting is cheaper than scanning a dense accumulator over all columns.
            active_columns, columns = np.unique(columns, return_inverse=True)
            ids = ids[active_columns]
        sums = np.bincount(columns, weighted_values).astype(np.float64, copy=False)
        nonzero = np.flatnonzero(sums != 0)
        return ids[nonzero], sums[nonzero]

    def column_products(
        self, entries: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Group ``entries`` by column and yield each column id with the ``combine`` result for those entries' rows.

        ``weights`` must be aligned with ``self.values``.
        """
        entries = entries[np.argsort(self.columns[entries], kind="stable")]
        rows = np.searchsorted(self.offsets, entries, side="right") - 1
        columns, starts = np.unique(self.columns[entries], return_index=True)
        for column_id, start, end in zip(
            self.ids[columns].tolist(), starts, [*starts[1:], len(entries)]
        ):
            yield column_id, *self.combine(rows[start:end], weights[entries[start:end]])
