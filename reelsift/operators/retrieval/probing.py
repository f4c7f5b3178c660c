"""Approximate vector retrieval with an inverted file (IVF) index.

Movie vectors are clustered into cells with k-means, and each user probes only the cells with the
highest-scoring centroids. The index is worthwhile for catalogs of about 100,000 movies or more.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit

from reelsift.functions.arrays import (
    EMPTY_IDS,
    Rows,
    as_matrix,
    flatten_list_column,
    stable_argsort,
    build_vector_batch,
)
from reelsift.functions.hashing import seeded_hash
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.operators.retrieval.search import retrieve_top_k_unseen
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.scaling.matrix_sums import (
    PARTIAL_SUM_SCHEMA,
    collect_sums,
    emit_partial_sum,
)
from reelsift.schema import SEED, require_positive
from reelsift.session import task_count
from reelsift.storage.models import TableModel

_MAX_SCORES_PER_CHUNK = 1 << 20
# A user's top cells are scanned without pruning until they yield this many candidates per list position.
_INITIAL_OVERFETCH_FACTOR = 4


@dataclass(frozen=True)
class CellIndex(TableModel):
    """IVF index of ``centroids`` keyed by ``cell``, and ``movies`` with their factors and cell. Bias is ignored."""

    centroids: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        num_cells: int | None = None,
        iterations: int = 4,
        seed: int = SEED,
    ) -> "CellIndex":
        """Run k-means over all vectors. ``num_cells`` defaults to the square root of the movie count."""
        spark = movies.sparkSession
        movies = movies.select("movie_id", "factors", lit(0.0).alias("bias"))
        num_cells = num_cells or math.isqrt(movies.count())
        num_tasks = task_count(spark)
        initial_centroids = movies.orderBy(
            seeded_hash(seed, "centroids", "movie_id")
        ).limit(num_cells)
        centroids = as_matrix(initial_centroids.toArrow()["factors"])
        for _ in range(iterations if len(centroids) else 0):
            partial_sums = (
                movies.select("factors")
                .coalesce(num_tasks)
                .mapInArrow(
                    partial(_sum_vectors_by_cell, centroids), PARTIAL_SUM_SCHEMA
                )
            )
            sums, sizes = np.hsplit(
                collect_sums(
                    partial_sums, num_tasks, len(centroids), centroids.shape[1] + 1
                )[1],
                [-1],
            )
            centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        assign_cell = arrow_udf(
            lambda factors: pa.array(
                _find_nearest_centroids(as_matrix(factors), centroids)
            ),
            "bigint",
        )
        centroid_table = pa.Table.from_batches(
            [build_vector_batch("cell", np.arange(len(centroids)), centroids)]
        )
        return cls(
            spark.createDataFrame(centroid_table),
            movies.withColumn("cell", assign_cell("factors")),
        )

    def lists(self, users: DataFrame, count: int, probes: int) -> DataFrame:
        """Return candidate lists from each user's top ``probes`` cells.

        ``users`` must have ``factors`` and seen ``movie_ids``. More cells are probed if needed to fill a list.
        """
        require_positive(probes=probes)
        make_scorer = partial(
            _CellScorer, centroids=self._centroids, probes=probes, count=count
        )
        return retrieve_top_k_unseen(
            users,
            self.movies,
            make_scorer,
            count,
            row_bytes=8 * (self._centroids.shape[1] + 3),
        )

    def probes_for(
        self,
        users: DataFrame,
        count: int,
        recall: float = 0.95,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> int:
        """Estimate the number of probes needed to reach ``recall`` against exact search, on a random user sample."""
        sample_table = (
            users.orderBy(seeded_hash(seed, "panel", "user_id"))
            .limit(sample_size)
            .toArrow()
            .sort_by("user_id")
        )
        sample_df = users.sparkSession.createDataFrame(sample_table)
        exact_results = explode_lists(
            FactorModel(sample_df.drop("movie_ids"), self.movies).lists(
                sample_df, count
            )
        )
        target_cells = (
            self.movies.join(broadcast(exact_results), "movie_id")
            .select("user_id", "cell")
            .toArrow()
        )
        if not len(target_cells):
            return 1
        probe_ranks = (
            _probe_order(as_matrix(sample_table["factors"]), self._centroids).argsort(
                axis=1
            )
            + 1
        )
        required_probes = probe_ranks[
            np.searchsorted(sample_table["user_id"], target_cells["user_id"]),
            target_cells["cell"].to_numpy(),
        ]
        return int(np.quantile(required_probes, recall, method="higher"))

    @cached_property
    def _centroids(self) -> np.ndarray:
        return as_matrix(self.centroids.toArrow().sort_by("cell")["factors"])


class _CellScorer:
    """Scores a block of users cell by cell, pruning candidates with a threshold taken from each user's top cells."""

    def __init__(
        self, movies: pa.Table, centroids: np.ndarray, probes: int, count: int
    ):
        movies = movies.sort_by("cell")
        self.centroids = centroids
        self.probes = probes
        self.count = count
        self.ids = movies["movie_id"].to_numpy()
        self.factors = as_matrix(movies["factors"])
        self.edges = np.searchsorted(movies["cell"], np.arange(len(centroids) + 1))

    def __call__(self, users: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        block_size = max(
            16,
            _MAX_SCORES_PER_CHUNK
            // max(len(self.centroids), _INITIAL_OVERFETCH_FACTOR * self.count),
        )
        for start in range(0, len(users), block_size):
            block = users.slice(start, block_size)
            yield from self._score(
                as_matrix(block["factors"]),
                self.count + np.diff(flatten_list_column(block["movie_ids"])[1]),
            )

    def _score(
        self, vectors: np.ndarray, fetch_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate ids and scores for each user.

        ``fetch_counts`` holds the number of candidates needed to fill each list even if they include all seen movies.
        """
        cell_order = _probe_order(vectors, self.centroids)
        cell_sizes = np.diff(self.edges)[cell_order]
        initial_mask = (
            cell_sizes.cumsum(axis=1) - cell_sizes
            < _INITIAL_OVERFETCH_FACTOR * fetch_counts[:, None]
        )
        initial_results = self._scan(
            vectors, cell_order, initial_mask, np.full(len(vectors), -np.inf)
        )
        thresholds = [
            np.sort(scores)[-k] if len(scores) >= k else -np.inf
            for (_, scores), k in zip(initial_results, fetch_counts)
        ]
        remaining_mask = ~initial_mask & (np.arange(cell_order.shape[1]) < self.probes)
        for user_results in zip(
            initial_results,
            self._scan(vectors, cell_order, remaining_mask, np.array(thresholds)),
        ):
            yield tuple(map(np.concatenate, zip(*user_results)))

    def _scan(
        self,
        vectors: np.ndarray,
        cell_order: np.ndarray,
        probe_mask: np.ndarray,
        thresholds: np.ndarray,
    ) -> list[tuple]:
        """Return, per user, the ids and scores of movies in the probed cells that score above the user's threshold."""
        cell_mask = np.zeros_like(probe_mask)
        np.put_along_axis(cell_mask, cell_order, probe_mask, axis=1)
        matches = [(EMPTY_IDS, EMPTY_IDS, np.empty(0))]
        for cell in np.flatnonzero(cell_mask.any(axis=0) & (np.diff(self.edges) > 0)):
            cell_users, (start, end) = (
                np.flatnonzero(cell_mask[:, cell]),
                self.edges[cell : cell + 2],
            )
            scores = vectors[cell_users] @ self.factors[start:end].T
            match_indices = np.flatnonzero(scores > thresholds[cell_users, None])
            rows, columns = np.divmod(match_indices, end - start)
            matches.append(
                (
                    cell_users[rows],
                    self.ids[start + columns],
                    scores.ravel()[match_indices],
                )
            )
        users, ids, scores = map(np.concatenate, zip(*matches))
        user_order = stable_argsort(users)
        split_points = np.bincount(users, minlength=len(vectors)).cumsum()[:-1]
        return list(
            zip(
                np.split(ids[user_order], split_points),
                np.split(scores[user_order], split_points),
            )
        )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _MAX_SCORES_PER_CHUNK
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _sum_vectors_by_cell(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the partial sum of the vectors in each cell, with the vector count as an extra column."""

    def sum_batch(vectors: np.ndarray) -> np.ndarray:
        cells = _find_nearest_centroids(vectors, centroids)
        return np.column_stack(
            [
                np.bincount(cells, weights, len(centroids))
                for weights in (*vectors.T, None)
            ]
        )

    return emit_partial_sum(sum_batch(as_matrix(batch["factors"])) for batch in batches)


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ centroids.T), axis=1, kind="stable")
