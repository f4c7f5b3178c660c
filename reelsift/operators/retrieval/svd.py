"""Truncated SVD of the sparse rating matrix by subspace iteration (Halko et al., 2011).

Missing ratings are treated as zeros and the matrix is not centred. Each iteration multiplies a
tall-skinny basis of movie vectors by the matrix and its transpose in a single scan of the user
histories. A few iterations are usually enough to converge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    explode,
    lit,
    nullifzero,
    size,
    transform,
    zip_with,
)

from reelsift.functions.arrays import (
    slice_by_size,
    flatten_list_column,
    offsets_to_row_indices,
    sparse_dense_matmul,
    stable_argsort,
    build_vector_batch,
)
from reelsift.functions.hashing import hash_bucket, with_normal_factors
from reelsift.operators.interactions import TrainingData, distinct_rated_movies
from reelsift.operators.retrieval.movie_side import MovieSide, UserBlocks, movie_side
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.scaling.matrix_sums import (
    PARTIAL_SUM_SCHEMA,
    collect_sums,
    report,
    emit_partial_sum,
)
from reelsift.schema import SEED, ConvergenceError, InvalidDataError, require_positive
from reelsift.session import block_count, run_concurrently, task_count

# Fraction of the smallest nonzero squared rating added to every eigenvalue. The shift preserves the
# eigenvectors and keeps the basis full rank when the matrix rank is lower than the basis width.
_CHOLESKY_SHIFT = 1e-3
# One QR iteration separates columns whose linearly independent component is at least sqrt(_RESOLUTION).
_RESOLUTION = 1e-12
_MAX_QR_ITERATIONS = 10
# A joined block also holds a vector for each movie it references, so it fits fewer ratings.
_BLOCK_SHRINK_FACTOR = 16
# Approximate number of values per chunk, counting a fixed cost per rating plus one vector per user.
_NUMBERS_AT_ONCE, _NUMBERS_PER_RATING = 1 << 21, 8


@dataclass(frozen=True)
class Decomposition:
    """The leading singular values and right singular vectors of a rating matrix."""

    matrix: UserBlocks
    movie_vectors: MovieSide
    singular_values: np.ndarray
    sum_of_squares: float

    def spectrum(self) -> DataFrame:
        """Return each singular value with its cumulative share of the squared Frobenius norm."""
        energy_shares = np.minimum(
            1.0, np.cumsum(self.singular_values**2) / self.sum_of_squares
        )
        columns = {
            "component_no": np.arange(1, len(energy_shares) + 1, dtype=np.int32),
            "singular_value": self.singular_values,
            "energy_share": energy_shares,
        }
        return self.matrix.rows.sparkSession.createDataFrame(pa.table(columns))

    def model(self) -> FactorModel:
        """Build a lazy model with singular vectors as movie factors and projected ratings as user factors."""
        schema = "user_id bigint, factors array<double>"
        user_factors = self.movie_vectors.map_blocks(
            self.matrix, _compute_user_factors, schema
        )
        return FactorModel(user_factors, self.movie_vectors.table()).without_bias()


@dataclass(frozen=True)
class SvdRetriever:
    """Candidate retriever based on a truncated SVD.

    Iteration stops once the relative change in every requested singular value is within ``tolerance``.
    Fitting raises ``ConvergenceError`` if that does not happen within ``max_passes``.
    """

    factors: int = 64
    seed: int = SEED
    tolerance: float = 0.03
    max_passes: int = 20

    def fit(self, data: TrainingData) -> FactorModel:
        return self.plan(data).materialized()

    def plan(self, data: TrainingData) -> FactorModel:
        return self.decompose(data.histories).model()

    def decompose(self, histories: DataFrame) -> Decomposition:
        """Compute up to ``factors`` components, capped below the smaller matrix dimension (minimum 1)."""
        require_positive(factors=self.factors, max_passes=self.max_passes)
        spark = histories.sparkSession
        means = zip_with(
            "rating_sums", "rating_counts", lambda total, count: total / count
        )
        rows = histories.select("user_id", "movie_ids", means.alias("means"))
        squared_norm = aggregate("means", lit(0.0), lambda acc, mean: acc + mean * mean)
        row_min_square = array_min(
            transform("means", lambda mean: nullifzero(mean * mean))
        )
        stats = rows.agg(
            F.count("*"),
            F.sum(size("movie_ids")),
            F.sum(squared_norm),
            F.min(row_min_square),
        )
        movies = distinct_rated_movies(histories)
        (user_count, nnz, energy, min_square), movie_count = run_concurrently(
            spark, stats.first, movies.count
        )
        if not energy:
            raise InvalidDataError("there are no ratings to factorize")

        rank = min(self.factors, max(1, min(user_count, movie_count) - 1))
        width = min(movie_count, rank + max(rank, 16))
        num_blocks = max(
            task_count(spark), block_count(spark, _BLOCK_SHRINK_FACTOR * nnz)
        )
        rows = rows.coalesce(num_blocks).withColumn(
            "block", hash_bucket("user_id", num_blocks)
        )
        matrix = UserBlocks(
            rows,
            lambda: rows.select("block", explode("movie_ids").alias("movie_id")),
            num_blocks,
        )
        initial = with_normal_factors(movies, "movie_id", width, 1.0, self.seed)
        basis = self._converged(
            matrix,
            movie_side(initial, movie_count, width),
            rank,
            _CHOLESKY_SHIFT * min_square,
        )

        partial_sums = basis.map_blocks(matrix, _compute_user_gram, PARTIAL_SUM_SCHEMA)
        eigenvalues, rotation = _leading_eigenpairs(
            collect_sums(partial_sums, num_blocks, width, width)[1], rank
        )
        return Decomposition(
            matrix, basis.times(rotation), np.sqrt(eigenvalues), energy
        )

    def _converged(
        self, matrix: UserBlocks, basis: MovieSide, rank: int, shift: float
    ) -> MovieSide:
        """Iterate to an orthonormal basis whose span contains the top ``rank`` singular vectors."""
        (basis, r_factor), prev_estimates = _orthonormalize(basis), np.zeros(rank)
        for _ in range(self.max_passes):
            products = basis.map_blocks(
                matrix, _compute_gram_products, PARTIAL_SUM_SCHEMA
            )
            basis, r_factor = _orthonormalize(
                basis.updated(
                    products, matrix.count, len(r_factor), partial(_apply_shift, shift)
                )
            )
            eigenvalues = np.linalg.svd(r_factor, compute_uv=False)[:rank] - shift
            # Clamp eigenvalues below the shift so that rounding noise cannot prevent convergence.
            estimates = np.sqrt(np.maximum(eigenvalues, shift))
            if np.all(np.abs(estimates - prev_estimates) <= self.tolerance * estimates):
                return basis
            prev_estimates = estimates
        raise ConvergenceError(
            f"the singular values have not settled after {self.max_passes} passes"
        )


def _orthonormalize(basis: MovieSide) -> tuple[MovieSide, np.ndarray]:
    """Return the QR factors of a basis using iterated shifted Cholesky QR (Fukaya et al., 2020).

    The shift is applied to the Gram matrix and preserves the span, so even columns made nearly
    collinear by one very large rating can be orthogonalized.
    """
    gram = basis.gram()
    identity = r_factor = np.eye(len(gram))
    for _ in range(_MAX_QR_ITERATIONS):
        if np.allclose(gram, identity, rtol=0, atol=1e-10):
            return basis, r_factor
        norms = np.sqrt(np.diag(gram))
        r_step = (
            np.linalg.cholesky(gram / np.outer(norms, norms) + _RESOLUTION * identity).T
            * norms
        )
        basis = basis.times(_invert_upper_triangular(r_step))
        r_factor = r_step @ r_factor
        gram = basis.gram()
    raise ConvergenceError(
        "the ratings differ too much in size to be factorized in double precision"
    )


def _invert_upper_triangular(upper: np.ndarray) -> np.ndarray:
    # Avoid np.linalg.inv: its parallel LU can hang after a fork, and PySpark forks to start the JVM.
    inverse = np.eye(len(upper))
    for row in reversed(range(len(upper))):
        inverse[row] = (
            inverse[row] - upper[row, row + 1 :] @ inverse[row + 1 :]
        ) / upper[row, row]
    return inverse


def _apply_shift(shift: float, basis: np.ndarray, products: np.ndarray) -> np.ndarray:
    return products + shift * basis


def _leading_eigenpairs(gram: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenpairs in descending order.

    Each eigenvector's largest-magnitude entry is made positive so that signs are deterministic.
    """
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :count] for array in np.linalg.eigh(gram)
    )
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(count)])
    return np.maximum(eigenvalues, 0.0), eigenvectors * signs


def _iter_user_chunks(
    batches: Iterable[pa.RecordBatch], basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of users whose working memory is independent of batch and partition size."""
    for batch in batches:
        row_sizes = (
            _NUMBERS_PER_RATING * batch["movie_ids"].value_lengths().to_numpy()
            + basis.shape[1]
        )
        yield from (
            batch[row_slice] for row_slice in slice_by_size(row_sizes, _NUMBERS_AT_ONCE)
        )


def _to_csr(
    batch: pa.RecordBatch, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of users to CSR arrays: row offsets, column indices and mean ratings."""
    movie_ids, offsets = flatten_list_column(batch["movie_ids"])
    return (
        offsets,
        pd.Index(ids).get_indexer(movie_ids),
        flatten_list_column(batch["means"])[0],
    )


def _project_onto_basis(
    batch: pa.RecordBatch, ids: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return sparse_dense_matmul(*_to_csr(batch, ids), basis)


def _compute_gram_products(
    batches, ids: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    products = np.zeros_like(basis)
    for offsets, col_indices, means in (
        _to_csr(batch, ids) for batch in _iter_user_chunks(batches, basis)
    ):
        col_order = stable_argsort(col_indices)
        col_counts = np.bincount(col_indices)
        row_indices = offsets_to_row_indices(offsets)
        rated_cols = np.flatnonzero(col_counts)
        transposed = (
            np.append(0, np.cumsum(col_counts[rated_cols])),
            row_indices[col_order],
            means[col_order],
        )
        products[rated_cols] += sparse_dense_matmul(
            *transposed, sparse_dense_matmul(offsets, col_indices, means, basis)
        )
    nonzero_mask = products.any(axis=1)
    yield pa.record_batch(report(products[nonzero_mask], ids[nonzero_mask]))


def _compute_user_gram(
    batches, ids: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    projections = (
        _project_onto_basis(batch, ids, basis)
        for batch in _iter_user_chunks(batches, basis)
    )
    return emit_partial_sum(projection.T @ projection for projection in projections)


def _compute_user_factors(
    batches, ids: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_user_chunks(batches, basis):
        yield build_vector_batch(
            "user_id", batch["user_id"], _project_onto_basis(batch, ids, basis)
        )
