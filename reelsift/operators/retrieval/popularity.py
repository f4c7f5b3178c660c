"""Popularity-based retrieval: the baseline, and the only retriever that handles cold-start users."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode_outer,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from reelsift.functions.arrays import Rows, iter_rows
from reelsift.functions.scores import ranking_order, popularity
from reelsift.operators.interactions import TrainingData, explode_histories
from reelsift.operators.retrieval.search import Scorer, SearchSpec
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.ordering import with_global_row_number, repartition_for_compute
from reelsift.schema import require_positive
from reelsift.storage.models import TableModel


def rank_by_popularity(rating_stats: DataFrame) -> DataFrame:
    """Score and rank all movies by popularity, given rows with a ``rating_count`` and a ``rating_sum``."""
    movies = rating_stats.groupBy("movie_id").agg(
        F.sum("rating_count").alias("rating_count"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("mean_rating"),
    )
    scored = movies.withColumn(
        "score", popularity(col("rating_count"), col("mean_rating"))
    )
    ranked, _ = with_global_row_number(scored, ranking_order(rounded=True), "rank_no")
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


@dataclass(frozen=True)
class PopularityModel(TableModel):
    """Recommends each user's top unseen movies from a global popularity ranking (``chart``)."""

    chart: DataFrame

    def recommend(self, audience: DataFrame, count: int) -> DataFrame:
        """Return one row for each of a user's ``count`` most popular unseen movies.

        To avoid a cross join with the ranking, this looks up only the ranks of each user's seen
        movies and takes the first ``count`` remaining ranks.
        """
        require_positive(count=count)
        movie_ranks = self.chart.select(
            "movie_id", col("rank_no").alias("place"), "score"
        )
        seen_movies = repartition_for_compute(audience, "user_id").select(
            "user_id",
            size("movie_ids").alias("seen_count"),
            explode_outer("movie_ids").alias("movie_id"),
        )
        rank_within_cutoff = when(
            col("place") <= count + col("seen_count"), col("place")
        )
        users = (
            join_lookup(seen_movies, movie_ranks, "movie_id", "left")
            .groupBy("user_id", (col("seen_count") == 0).alias("cold_start"))
            .agg(collect_list(rank_within_cutoff).alias("taken"))
        )
        candidate_ranks = sequence(lit(1), count + size("taken"))
        unseen_ranks = posexplode(
            F.slice(array_except(candidate_ranks, "taken"), 1, count)
        )
        recommendations = users.select(
            "user_id", "cold_start", unseen_ranks.alias("slot", "place")
        )
        return join_lookup(recommendations, movie_ranks, "place").select(
            "user_id",
            (col("slot") + 1).alias("rank_no"),
            "movie_id",
            "score",
            "cold_start",
        )

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        """Return the same movies as ``recommend`` as candidate lists, without intermediate per-movie rows."""
        return self.search(count).lists(audience, count)

    def search(self, count: int) -> SearchSpec:
        chart = self.chart.select("rank_no", "movie_id", "score")
        return SearchSpec(chart, partial(_make_popularity_scorer, count), row_bytes=20)


@dataclass(frozen=True)
class PopularityRetriever:
    """Ranks movies by their rating count and mean rating in the training set."""

    def fit(self, data: TrainingData) -> PopularityModel:
        return PopularityModel(rank_by_popularity(explode_histories(data.histories)))


def _make_popularity_scorer(count: int, chart: pa.Table) -> Scorer:
    _, ids, scores = (column.to_numpy() for column in chart.sort_by("rank_no").columns)

    def score_candidates(users: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, seen_ids in iter_rows([users], "user_id", "movie_ids"):
            yield ids[: count + len(seen_ids)], scores[: count + len(seen_ids)]

    return score_candidates
