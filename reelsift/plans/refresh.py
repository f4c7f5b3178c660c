"""Incremental refresh job that upserts a batch of ratings and updates the derived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.cleaning import clean_ratings
from reelsift.plans.upserts import RatingLedger
from reelsift.plans.views import EntityStats, NeighborLists, PopularityScores
from reelsift.session import run_concurrently


class RatingStore:
    """Stores clean ratings and their derived statistics, popularity and neighbor lists under one directory.

    ``folder/ratings`` can be used as input to the training job. ``layout`` holds the partitioning
    options for a new ``RatingLedger``.
    """

    def __init__(self, spark: SparkSession, folder: str, **layout: int):
        self.ratings = RatingLedger(spark, f"{folder}/ratings", **layout)
        self.stats = EntityStats(spark, f"{folder}/stats")
        self.popularity = PopularityScores(spark, f"{folder}/popularity")
        self.neighbors = NeighborLists(spark, f"{folder}/neighbors")

    def refresh(
        self, raw_ratings: DataFrame, movies: DataFrame, delivery_no: int
    ) -> None:
        """Ingest a batch of raw ratings. Idempotent, so retries and duplicate batches are safe."""
        self.ratings.merge(clean_ratings(raw_ratings, movies), delivery_no)
        views = self.stats, self.popularity, self.neighbors
        run_concurrently(
            self.ratings.spark,
            *(partial(view.catch_up, self.ratings) for view in views),
        )
