"""Streaming sinks that rank candidates and serve recommendation requests using saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelsift.operators.feeds import top_k_per_retriever, filter_finite_scores
from reelsift.plans.reranking import Reranker
from reelsift.plans.serving import PopularityService
from reelsift.scaling.joins import join_lookup, prefilter_by_keys
from reelsift.schema import require_positive
from reelsift.sources.tables import StoredTable
from reelsift.storage.scratch import materialize
from reelsift.streaming.runner import build_foreach_batch_writer


class TopKCandidates(StoredTable):
    """Table of the top ``k`` movies per retriever and user."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "retriever string, user_id bigint, rank_no int, movie_id bigint, score double"
        super().__init__(spark, path, schema, ["retriever", "user_id"])

    def follow(self, feed: DataFrame, k: int = 10) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch into the stored top ``k``.

        Movies are ranked by their maximum score, so evicted candidates do not need to be retained.
        """
        require_positive(k=k)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = filter_finite_scores(batch_df).select(
                *self.key, "movie_id", "score"
            )
            existing_df = self.lookup(incoming_df.select(self.key).distinct()).drop(
                "rank_no"
            )
            self.add(
                top_k_per_retriever(incoming_df.unionByName(existing_df), k), batch_id
            )

        return build_foreach_batch_writer(feed, self.log.path, merge_batch)


class ScoredCandidates(StoredTable):
    """Table of all received candidates and their reranker scores."""

    def __init__(self, spark: SparkSession, path: str):
        score_fields = "candidate_score double, score double"
        super().__init__(
            spark,
            path,
            f"row_no bigint, user_id bigint, movie_id bigint, {score_fields}",
        )

    def follow(self, feed: DataFrame, reranker: Reranker) -> DataStreamWriter:
        """Return a stream writer that scores each micro-batch with a saved reranker and appends it exactly once."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add(reranker.score(batch_df), batch_id)

        return build_foreach_batch_writer(
            filter_finite_scores(feed), self.log.path, score_batch
        )


class RecommendationResponses(StoredTable):
    """Table of the recommendations served for each request."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "request_id bigint, rank_no int, user_id bigint, movie_id bigint, score double"
        super().__init__(spark, path, schema)

    def follow(
        self, requests: DataFrame, service: PopularityService, k: int = 10
    ) -> DataStreamWriter:
        """Return a stream writer that stores the top ``k`` recommendations for each new request.

        Requests are deduplicated against this table, which avoids unbounded streaming state.
        """

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = batch_df.select("request_id", "user_id").distinct()
            served_df = prefilter_by_keys(
                self.read().select("request_id"), incoming_df.select("request_id")
            )
            pending_df = materialize(
                incoming_df.join(served_df, "request_id", "left_anti")
            )
            self.add(
                join_lookup(pending_df, service.recommend(pending_df, k), "user_id"),
                batch_id,
            )

        return build_foreach_batch_writer(
            requests.filter("user_id IS NOT NULL"), self.log.path, serve_batch
        )
