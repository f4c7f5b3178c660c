"""Maximum inner product search using one-bit quantization with a random rotation.

Implements Gao and Long, "RaBitQ" (2024). Each vector's residual from a center is randomly rotated and stored
as one sign bit per dimension, plus two scalars that make the inner product estimate unbiased and bound its
error. Only vectors whose upper bound reaches the current top-k exact scores are reranked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, size

from reelsift.functions.arrays import Rows, concat_ranges
from reelsift.functions.hashing import hash_bucket, seeded_generator
from reelsift.llm.batches import as_numpy, build_binary_column, flatten_binary_column
from reelsift.llm.vectors import (
    by_length,
    normalize_rows,
    is_valid_vector,
    sample_vectors,
)
from reelsift.scaling.ordering import top_k_per_group, repartition_for_compute
from reelsift.schema import SEED, require_positive
from reelsift.session import block_count, task_count
from reelsift.storage.scratch import materialize, scratch_folder

_RESULT_SCHEMA = "query_id bigint, id bigint, score double"
_ROUNDING_TOLERANCE = 1e-12
_CODES_PER_BATCH = 2048
_VALUES_PER_BATCH = 1 << 19


@dataclass
class Quantizer:
    """One-bit quantizer with a separate center and random rotation for each vector dimensionality."""

    centers: dict[int, np.ndarray]
    min_bits: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def center(self, dim: int) -> np.ndarray:
        return self.centers.get(dim, np.zeros(dim))

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Zero-pad the vectors to the code width and rotate them by a random orthogonal matrix."""
        dim = unit_vectors.shape[1]
        if dim not in self._rotations:
            num_bits = 64 * math.ceil(max(dim, self.min_bits) / 64)
            gaussian = seeded_generator(self.seed, "rotation", dim).normal(
                size=(num_bits, dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dim]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, residual norms, and the cosine similarity of each residual to its code."""
        unit_residuals, norms = normalize_rows(vectors - self.center(vectors.shape[1]))
        rotated = self.rotate(unit_residuals)
        alignments = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return (
            np.packbits(rotated > 0, axis=1),
            norms,
            np.where(norms > 0, alignments, 1.0),
        )


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized DataFrame of ``id``, ``vector``, ``code``, ``norm`` and ``alignment``, with its quantizer."""

    entries: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_bits: int = 256,
        center_sample: int = 4096,
        seed: int = SEED,
    ) -> "OneBitIndex":
        """Encode every vector. Only the center (a median) is estimated from a sample of ``center_sample`` rows.

        Codes have one bit per dimension and at least ``min_bits``; more bits mean less reranking. Rows are
        dropped if the id is null or the vector is null, zero, or has null or non-finite components.
        Rows are deduplicated by id.
        """
        require_positive(min_bits=min_bits, center_sample=center_sample)
        valid_df = _clean_vectors(vectors, id_column, vector_column)
        sample = by_length(sample_vectors(valid_df, center_sample, seed))
        quantizer = Quantizer(
            {matrix.shape[1]: np.median(matrix, axis=0) for _, matrix in sample},
            min_bits,
            seed,
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group, matrix in by_length(batch):
                    codes, norms, alignments = quantizer.encode(matrix)
                    code_column = build_binary_column(
                        codes, np.arange(len(codes) + 1) * codes.shape[1]
                    )
                    names = [*group.column_names, "code", "norm", "alignment"]
                    yield pa.record_batch(
                        [*group.columns, code_column, norms, alignments], names
                    )

        schema = f"{valid_df.schema.toNullable().toDDL()}, code binary, norm double, alignment double"
        return cls(materialize(valid_df.mapInArrow(encode_batches, schema)), quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        deviations: float = 2.5,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``id_column`` and exact ``score``.

        Ties are broken by the smaller id. The error bound is ``deviations`` standard errors: at 2.5, a true
        neighbor is missed at most about 0.6% of the time.

        The index is never shuffled. Queries are broadcast in blocks bounded by the session's block size. For
        each block, every task scans its partition of the index and returns ``k`` rows per query.

        Queries are validated and deduplicated as in ``build``, and compared only with vectors of the same
        dimensionality. An empty index or query DataFrame returns no rows. Extra columns are ignored.
        """
        require_positive(k=k, deviations=deviations)
        spark = queries.sparkSession
        query_df = materialize(_clean_vectors(queries, id_column, vector_column))
        # For each query, a task stores the original and rotated vectors plus the top-k ids and scores.
        values_per_query = (
            size("vector")
            + greatest(size("vector"), lit(self.quantizer.min_bits))
            + 2 * k
        )
        num_blocks = block_count(
            spark, query_df.agg(F.sum(values_per_query)).first()[0] or 0
        )
        path = scratch_folder(spark, "nearest")
        for block in range(num_blocks):
            queries_bc = spark.sparkContext.broadcast(
                query_df.filter(hash_bucket("id", num_blocks) == block).toArrow()
            )
            scan = partial(
                _scan_index, queries_bc, self.quantizer, k, deviations, skip_own_id
            )
            candidates = self.entries.coalesce(task_count(spark)).mapInArrow(
                scan, _RESULT_SCHEMA
            )
            top_k = top_k_per_group(
                candidates, ["query_id"], [desc("score"), "id"], k, "rank"
            )
            top_k.write.parquet(path, mode="append")
            queries_bc.destroy()
        neighbors = spark.read.schema(f"{_RESULT_SCHEMA}, rank int").parquet(path)
        return neighbors.select("query_id", "rank", col("id").alias(id_column), "score")


class _TopKAccumulator:
    """Per-task running top ``k`` results, sorted best first, for queries of the same dimensionality."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, quantizer: Quantizer, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.rows_met = 0
        normalized, self.norms = normalize_rows(queries)
        self.rotated = quantizer.rotate(normalized).astype(np.float32)
        self.shifts = normalized @ quantizer.center(normalized.shape[1])
        self.ids = np.zeros((len(normalized), k), np.int64)
        self.scores = np.full((len(normalized), k), -np.inf)

    def meet(
        self, entries: Rows, vectors: np.ndarray, deviations: float, skip_own_id: bool
    ) -> None:
        start = 0
        while start < len(entries):
            # Start with small batches, since every row is reranked until there is a top-k threshold to prune with.
            batch_size = min(
                max(self.rows_met, self.ids.shape[1] + 1), _CODES_PER_BATCH
            )
            batch = entries.slice(start, batch_size)
            for query_idx, entry_idx in self._contenders(batch, deviations):
                ids = batch["id"].to_numpy()[entry_idx]
                mask = ids != self.query_ids[query_idx] if skip_own_id else slice(None)
                query_idx = query_idx[mask]
                ids = ids[mask]
                entry_idx = entry_idx[mask] + start
                self._admit(
                    query_idx, ids, self._exact_scores(query_idx, vectors, entry_idx)
                )
            start, self.rows_met = start + len(batch), self.rows_met + len(batch)

    def found(self) -> pa.RecordBatch:
        filled = self.scores > -np.inf
        query_ids = self.query_ids[filled.nonzero()[0]]
        return pa.record_batch(
            {
                "query_id": query_ids,
                "id": self.ids[filled],
                "score": self.scores[filled],
            }
        )

    def _contenders(
        self, entries: Rows, deviations: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, entry) indices whose estimate plus error bound reaches the query's k-th best score."""
        norms, alignments = as_numpy(entries["norm"], entries["alignment"])
        bits = np.unpackbits(
            flatten_binary_column(entries["code"])[0].reshape(len(entries), -1), axis=1
        )
        # Scale by the largest residual norm so that vectors of any magnitude fit in float32.
        max_norm = norms.max() or 1.0
        num_bits = bits.shape[1]
        scales = (norms / max_norm / (alignments * math.sqrt(num_bits))).astype(
            np.float32
        )
        std_errors = (
            norms
            / max_norm
            * np.sqrt(np.maximum(alignments**-2 - 1, 0) / (num_bits - 1))
        )
        signs = (bits.T * np.float32(2) - 1) * scales
        margins = (deviations * std_errors).astype(np.float32)
        thresholds = (
            self.scores[:, -1] / self.norms
            - self.shifts
            - _ROUNDING_TOLERANCE * np.abs(self.shifts)
        )
        scaled_thresholds = np.clip(thresholds / max_norm, -1e30, 1e30).astype(
            np.float32
        )

        batch_size = _VALUES_PER_BATCH // len(entries)
        for start in range(0, len(scaled_thresholds), batch_size):
            upper_bounds = self.rotated[start : start + batch_size] @ signs + margins
            is_candidate = (
                upper_bounds >= scaled_thresholds[start : start + batch_size, None]
            )
            query_idx, entry_idx = np.divmod(np.flatnonzero(is_candidate), len(entries))
            yield query_idx + start, entry_idx

    def _exact_scores(
        self, query_idx: np.ndarray, vectors: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives identical vectors identical scores regardless of position.
        chunks = np.array_split(
            np.arange(len(query_idx)),
            1 + 16 * len(query_idx) * vectors.shape[1] // _VALUES_PER_BATCH,
        )
        return np.concatenate(
            [
                (self.queries[query_idx[chunk]] * vectors[entry_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_ids = self.ids[query_idx, -1]
        kth_scores = self.scores[query_idx, -1]
        k = self.ids.shape[1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        changed, new_counts = np.unique(query_idx[is_better], return_counts=True)
        query_idx = np.append(query_idx[is_better], np.repeat(changed, k))
        ids = np.append(ids[is_better], self.ids[changed])
        scores = np.append(scores[is_better], self.scores[changed])
        top_k_idx = np.lexsort((ids, -scores, query_idx))[
            concat_ranges(0, new_counts + k) < k
        ].reshape(-1, k)
        self.ids[changed], self.scores[changed] = ids[top_k_idx], scores[top_k_idx]


def _scan_index(
    block: Broadcast,
    quantizer: Quantizer,
    k: int,
    deviations: float,
    skip_own_id: bool,
    batches: Iterator[Rows],
) -> Iterator[pa.RecordBatch]:
    top_k_by_dim = {
        queries.shape[1]: _TopKAccumulator(rows["id"].to_numpy(), queries, quantizer, k)
        for rows, queries in by_length(block.value)
    }
    for entries, vectors in chain.from_iterable(map(by_length, batches)):
        if vectors.shape[1] in top_k_by_dim:
            top_k_by_dim[vectors.shape[1]].meet(
                entries, vectors, deviations, skip_own_id
            )
    yield from (top_k.found() for top_k in top_k_by_dim.values())


def _clean_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    df = df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
    return (
        repartition_for_compute(df, "id")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
