"""Candidate retrieval using fitted or imported latent vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, forall, lit, size, when

from reelsift.functions.arrays import Rows, as_matrix
from reelsift.functions.scores import is_finite
from reelsift.operators.interactions import build_rating_matrix, build_user_histories
from reelsift.operators.retrieval.search import Scorer, SearchSpec
from reelsift.scaling.joins import join_lookup
from reelsift.storage.models import TableModel

_MAX_SCORES_PER_CHUNK = 1 << 20


def filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Keep rows whose ``factors`` are exactly ``width`` finite values, and set any non-finite bias to 0."""
    valid_vectors = vectors.filter(
        (size("factors") == width) & forall("factors", is_finite)
    )
    if "bias" not in vectors.columns:
        return valid_vectors
    return valid_vectors.withColumn(
        "bias", when(is_finite(col("bias")), col("bias")).otherwise(0.0)
    )


def get_vector_dim(vectors: DataFrame) -> int:
    """Return the length of ``factors``, assumed equal across rows, or 0 for an empty DataFrame."""
    first_row = vectors.select(size("factors")).first()
    return first_row[0] if first_row else 0


@dataclass(frozen=True)
class FactorModel(TableModel):
    """Scores a user-movie pair as the movie's ``bias`` plus the dot product of their ``factors``."""

    users: DataFrame
    movies: DataFrame

    def without_bias(self) -> "FactorModel":
        return FactorModel(self.users, self.movies.withColumn("bias", lit(0.0)))

    def entities(self) -> DataFrame:
        """Union the user and movie vectors, with ``kind`` identifying the entity type."""
        users = self.users.select(lit("user"), "user_id", "factors", lit(0.0))
        movies = self.movies.select(lit("movie"), "movie_id", "factors", "bias")
        return users.union(movies).toDF("kind", "entity_id", "factors", "bias")

    def with_vectors(self, target_users: DataFrame) -> DataFrame:
        """Join target users and their seen movies to their vectors, dropping users without one."""
        return target_users.select("user_id", "movie_ids").join(self.users, "user_id")

    def lists(self, target_users: DataFrame, count: int) -> DataFrame:
        """Return the exact top ``count`` movies per user, omitting users without a vector."""
        return self.search(count).lists(target_users, count)

    def search(self, count: int) -> SearchSpec:
        row_bytes = 8 * (get_vector_dim(self.movies) + 2)
        return SearchSpec(
            self.movies, _make_dot_product_scorer, row_bytes, vectors=self.users
        )


def retrieve_fold_in_candidates(
    ratings: DataFrame, movie_vectors: DataFrame, count: int
) -> DataFrame:
    """Retrieve candidates for unseen users by folding them into the model without refitting.

    A user's vector is the sum of their rated movies' vectors, weighted by mean rating. This is the
    same projection that produces the user factors of a truncated SVD.
    """
    rated_vectors = join_lookup(build_rating_matrix(ratings), movie_vectors, "movie_id")
    sum_exprs = (
        f"sum(mean_rating * factors[{dim}])"
        for dim in range(get_vector_dim(movie_vectors))
    )
    projection = expr(f"array({', '.join(sum_exprs)})").cast("array<double>")
    user_vectors = rated_vectors.groupBy("user_id").agg(projection.alias("factors"))
    return (
        FactorModel(user_vectors, movie_vectors)
        .without_bias()
        .lists(build_user_histories(ratings), count)
    )


def _make_dot_product_scorer(movies: pa.Table) -> Scorer:
    movie_ids = movies["movie_id"].to_numpy()
    bias = movies["bias"].to_numpy()
    movie_factors = np.vstack([as_matrix(movies["factors"]).T, bias])
    chunk_size = max(16, _MAX_SCORES_PER_CHUNK // len(movie_ids))

    def score(users: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        user_factors = np.column_stack(
            [as_matrix(users["factors"]), np.ones(len(users))]
        )
        for start in range(0, len(user_factors), chunk_size):
            yield from (
                (movie_ids, scores)
                for scores in user_factors[start : start + chunk_size] @ movie_factors
            )

    return score
