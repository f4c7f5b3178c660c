"""Distribution of movie vectors to the tasks that process users during iterative training.

Vectors that are small enough are broadcast on each pass. Otherwise they stay in a DataFrame, and each
user block is joined with only the vectors it needs. Both strategies expose the same interface.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsift.functions.arrays import as_matrix, build_vector_batch
from reelsift.scaling.matrix_sums import (
    PARTIAL_SUM_SCHEMA,
    collect_sums,
    emit_partial_sum,
    build_sums_table,
)
from reelsift.session import release_memory, shard_count, task_count
from reelsift.storage.scratch import ScratchBroadcast, materialize

# Processes user batches, given sorted movie ids (a superset of those it needs) and their vectors.
BlockFunction = Callable[
    [Iterable[pa.RecordBatch], np.ndarray, np.ndarray], Iterable[pa.RecordBatch]
]
# Computes new vectors row by row from the current vectors and the blocks' aggregated partial sums.
UpdateRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class UserBlocks:
    """User ``rows`` split into ``count`` blocks of bounded size. ``needs`` returns the (block, movie) pairs."""

    rows: DataFrame
    needs: Callable[[], DataFrame]
    count: int


@dataclass(frozen=True)
class BroadcastVectors:
    """Movie vectors small enough to broadcast, stored as a matrix aligned with the sorted ``ids``."""

    spark: SparkSession
    ids: np.ndarray
    vectors: np.ndarray
    _sent: list[ScratchBroadcast] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def table(self) -> DataFrame:
        arrow_table = pa.Table.from_batches(
            [build_vector_batch("movie_id", self.ids, self.vectors)]
        )
        return self.spark.createDataFrame(arrow_table)

    def map_blocks(
        self, users: UserBlocks, block_fn: BlockFunction, schema: str
    ) -> DataFrame:
        """Broadcast the vectors and call ``block_fn`` once per partition, without shuffling the user rows."""
        self._sent.append(ScratchBroadcast(self.spark, (self.ids, self.vectors)))
        broadcast_vectors = self._sent[-1].shared
        return users.rows.mapInArrow(
            lambda batches: block_fn(batches, *broadcast_vectors.value), schema
        )

    def updated(
        self,
        partial_sums: DataFrame,
        max_partial_sums: int,
        width: int,
        update_rule: UpdateRule,
    ) -> "BroadcastVectors":
        """Aggregate the partial sums (``width`` values per movie) and return the vectors after ``update_rule``.

        This ends the pass and releases its broadcast, so earlier ``map_blocks`` results cannot be recomputed.
        """
        ids, sums = collect_sums(partial_sums, max_partial_sums, len(self.ids), width)
        while self._sent:
            self._sent.pop().discard()
        release_memory(self.spark)
        vectors = self.vectors.copy()
        rows = np.searchsorted(self.ids, ids)
        vectors[rows] = update_rule(vectors[rows], sums)
        return replace(self, vectors=vectors)

    def times(self, matrix: np.ndarray) -> "BroadcastVectors":
        """Right-multiply each vector by a small matrix."""
        return replace(self, vectors=self.vectors @ matrix)

    def gram(self) -> np.ndarray:
        """Return the Gram matrix, which holds the dot product of every pair of columns."""
        return self.vectors.T @ self.vectors


@dataclass(frozen=True)
class JoinedVectors:
    """``count`` movie vectors stored as a DataFrame of ``movie_id`` and ``factors``, with no size limit."""

    rows: DataFrame
    count: int
    width: int

    def table(self) -> DataFrame:
        return self.rows

    def map_blocks(
        self, users: UserBlocks, block_fn: BlockFunction, schema: str
    ) -> DataFrame:
        """Cogroup each user block with the vectors it needs and call ``block_fn`` once per block."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(user_rows: pa.Table, movie_rows: pa.Table) -> pa.Table:
            batches = (
                block_fn(user_rows.to_batches(), *_to_sorted_arrays(movie_rows))
                if len(user_rows)
                else []
            )
            return pa.Table.from_batches(
                (batch.cast(arrow_schema) for batch in batches), arrow_schema
            )

        block_vectors = users.needs().distinct().join(self.rows, "movie_id")
        num_tasks = task_count(self.rows.sparkSession)
        inputs = (users.rows, block_vectors.toDF(*block_vectors.columns))
        grouped_users, grouped_vectors = (
            df.repartition(num_tasks, "block").groupBy("block") for df in inputs
        )
        return grouped_users.cogroup(grouped_vectors).applyInArrow(
            process_block, schema
        )

    def updated(
        self,
        partial_sums: DataFrame,
        max_partial_sums: int,
        width: int,
        update_rule: UpdateRule,
    ) -> "JoinedVectors":
        """Aggregate the partial sums by movie on the cluster, then materialize the updated vectors."""
        sums = build_sums_table(partial_sums, "movie_id", self.count, width).toDF(
            "movie_id", "sums"
        )

        def apply_update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_matrix(batch["factors"]).copy()
                rows = np.flatnonzero(batch["sums"].value_lengths())
                if len(rows):
                    vectors[rows] = update_rule(
                        vectors[rows], as_matrix(batch["sums"].take(rows))
                    )
                yield build_vector_batch("movie_id", batch["movie_id"], vectors)

        joined = self.rows.join(sums, "movie_id", "left")
        joined = joined.selectExpr(
            "movie_id", "factors", "coalesce(sums, array()) AS sums"
        )
        return replace(
            self, rows=materialize(joined.mapInArrow(apply_update, self.rows.schema))
        )

    def times(self, matrix: np.ndarray) -> "JoinedVectors":
        def multiply_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                product = as_matrix(batch["factors"]) @ matrix
                yield build_vector_batch("movie_id", batch["movie_id"], product)

        rows = self.rows.mapInArrow(multiply_batches, self.rows.schema)
        return JoinedVectors(rows, self.count, matrix.shape[1])

    def gram(self) -> np.ndarray:
        def compute_partial_gram(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (as_matrix(batch["factors"]) for batch in batches)
            return emit_partial_sum(matrix.T @ matrix for matrix in matrices)

        num_tasks = task_count(self.rows.sparkSession)
        partial_sums = self.rows.coalesce(num_tasks).mapInArrow(
            compute_partial_gram, PARTIAL_SUM_SCHEMA
        )
        return collect_sums(partial_sums, num_tasks, self.width, self.width)[1]


MovieSide = BroadcastVectors | JoinedVectors


def movie_side(vectors: DataFrame, movie_count: int, width: int) -> MovieSide:
    """Choose the broadcast or join strategy for ``vectors`` (``movie_id``, ``factors``) by estimated size."""
    spark = vectors.sparkSession
    if shard_count(spark, 8 * (width + 1) * movie_count) == 1:
        return BroadcastVectors(spark, *_to_sorted_arrays(vectors.toArrow()))
    return JoinedVectors(materialize(vectors), movie_count, width)


def _to_sorted_arrays(movies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = movies["movie_id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], as_matrix(movies["factors"])[order]
