"""Item-based collaborative filtering: retrieve movies that share raters with the movies a user has rated."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelsift.functions.arrays import Rows, SparseRows, iter_rows, find_sorted_positions
from reelsift.operators.interactions import TrainingData
from reelsift.operators.neighbors import find_nearest_neighbors
from reelsift.operators.retrieval.search import Scorer, SearchSpec
from reelsift.storage.models import TableModel
from reelsift.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityModel(TableModel):
    """Each movie's nearest ``neighbors``, with their rank and similarity."""

    neighbors: DataFrame

    def with_neighbors(self, neighbor_count: int) -> "SimilarityModel":
        """Return a model truncated to ``neighbor_count`` neighbors per movie, equivalent to refitting with fewer."""
        return SimilarityModel(self.neighbors.filter(col("rank_no") <= neighbor_count))

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        """Return candidate lists, scoring each neighbor by summing rating * similarity over the user's ratings."""
        return self.search(count).lists(audience, count)

    def search(self, count: int) -> SearchSpec:
        edges = self.neighbors.select("movie_id", "neighbor_id", "similarity")
        return SearchSpec(
            edges,
            _make_neighbor_scorer,
            row_bytes=24,
            offered="neighbor_id",
            reads=("rating_sums",),
        )


@dataclass(frozen=True)
class SimilarityRetriever:
    """Finds each movie's ``neighbor_count`` nearest neighbors by exact cosine similarity."""

    neighbor_count: int = 100

    def fit(self, data: TrainingData) -> SimilarityModel:
        return SimilarityModel(
            materialize(find_nearest_neighbors(data.histories, self.neighbor_count))
        )


def _make_neighbor_scorer(edges: pa.Table) -> Scorer:
    movie_ids, neighbor_ids, similarities = (
        edges[name].to_numpy() for name in ("movie_id", "neighbor_id", "similarity")
    )
    order = np.argsort(movie_ids, kind="stable")
    source_ids, row_offsets = np.unique(movie_ids[order], return_index=True)
    similarity_matrix = SparseRows(
        np.append(row_offsets, len(order)), neighbor_ids[order], similarities[order]
    )

    def score_candidates(users: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, rated_ids, rating_sums in iter_rows(
            [users], "user_id", "movie_ids", "rating_sums"
        ):
            rows, has_neighbors = find_sorted_positions(source_ids, rated_ids)
            yield similarity_matrix.combine(rows, rating_sums[has_neighbors])

    return score_candidates
