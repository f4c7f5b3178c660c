"""Top-k retrieval of each user's unseen movies, without materializing a row per scored pair.

Scoring and top-k selection happen inside the task, which emits only the candidate lists. The movie-side
table is broadcast if it is small enough. Otherwise it is sharded: each task loads one shard and scores
a stream of users against it, and the per-shard top-k lists are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, size, struct

from reelsift.functions.arrays import Rows, top_k_indices, iter_rows, split_head
from reelsift.functions.hashing import hash_bucket, explode_buckets
from reelsift.operators.retrieval.lists import (
    USER_LISTS_SCHEMA,
    lists_to_batches,
    merge_lists,
)
from reelsift.scaling.ordering import repartition_for_compute
from reelsift.schema import require_positive
from reelsift.session import shard_count, task_count
from reelsift.storage.scratch import broadcast_table

# Given a batch of users, yields the candidate movie ids and scores for each user.
Scorer = Callable[[Rows], Iterator[tuple[np.ndarray, np.ndarray]]]
ScorerFactory = Callable[[pa.Table], Scorer]


@dataclass(frozen=True)
class SearchSpec:
    """The inputs needed to run a model through ``retrieve_top_k_unseen``.

    The scorer uses the extra audience columns in ``reads`` or, if the model has ``vectors``, the users' ``factors``.
    """

    movie_side: DataFrame
    make_scorer: ScorerFactory
    row_bytes: int
    offered: str = "movie_id"
    reads: tuple[str, ...] = ()
    vectors: DataFrame | None = None

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        users = audience.select("user_id", "movie_ids", *self.reads)
        if self.vectors is not None:
            users = users.join(self.vectors, "user_id")
        return retrieve_top_k_unseen(
            users,
            self.movie_side,
            self.make_scorer,
            count,
            self.row_bytes,
            self.offered,
        )


def retrieve_top_k_unseen(
    audience: DataFrame,
    movie_side: DataFrame,
    make_scorer: ScorerFactory,
    count: int,
    row_bytes: int,
    candidate_column: str = "movie_id",
) -> DataFrame:
    """Return a list of each user's top ``count`` movies, excluding their ``movie_ids`` (sorted ascending).

    ``candidate_column`` is the column of ``movie_side`` that identifies the movie being scored. It is
    also the shard key, so a movie's score is always computed entirely within one shard.
    """
    require_positive(count=count)
    spark = audience.sparkSession
    num_shards = shard_count(spark, movie_side.count() * row_bytes)
    if num_shards == 1:
        broadcast_movies = broadcast_table(movie_side)
        return repartition_for_compute(audience, "user_id").mapInArrow(
            lambda users: lists_to_batches(
                _search_user_batches(make_scorer, count, users, broadcast_movies.value)
            ),
            USER_LISTS_SCHEMA,
        )
    tiles = _build_tiles(audience, movie_side, candidate_column, num_shards)
    shard_lists = tiles.mapInArrow(
        partial(_search_tile, make_scorer, count), USER_LISTS_SCHEMA
    )
    return merge_lists(shard_lists, count).drop("list_counts")


def _search_user_batches(
    make_scorer: ScorerFactory,
    count: int,
    user_batches: Iterable[Rows],
    movies: pa.Table,
) -> Iterator[tuple]:
    if not len(movies):
        return
    scorer = make_scorer(movies)
    for batch in user_batches:
        rows = iter_rows([batch], "user_id", "movie_ids")
        for (user_id, seen_ids), (ids, scores) in zip(rows, scorer(batch)):
            top_indices = top_k_indices(ids, scores, count, seen_ids)
            yield user_id, ids[top_indices], scores[top_indices]


def _build_tiles(
    audience: DataFrame, movie_side: DataFrame, candidate_column: str, num_shards: int
) -> DataFrame:
    """Build one partition per (user group, shard) pair, with ``movie`` rows sorted before ``user`` rows.

    There are just enough groups to saturate the cluster, so each shard is replicated about as many
    times as a broadcast would be, regardless of the number of users.
    """
    num_groups = max(1, task_count(audience.sparkSession) // num_shards)
    # Wrap each row in an array and use an empty array instead of null for the other side, because Spark's
    # Arrow writer takes quadratic time on consecutive nulls of a type that contains lists.
    wrapped_row = array(struct("*"))
    empty_array = array()
    users = repartition_for_compute(audience, "user_id").select(
        hash_bucket("user_id", num_groups).alias("group"),
        explode_buckets(num_shards).alias("shard"),
        empty_array.alias("movie"),
        wrapped_row.alias("user"),
    )
    movies = movie_side.select(
        explode_buckets(num_groups).alias("group"),
        hash_bucket(candidate_column, num_shards).alias("shard"),
        wrapped_row.alias("movie"),
        empty_array.alias("user"),
    )
    return (
        users.union(movies)
        .repartitionById(
            num_groups * num_shards, col("group") * num_shards + col("shard")
        )
        .select("movie", "user")
        .sortWithinPartitions(size("user"))
    )


def _search_tile(
    make_scorer: ScorerFactory, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unnest(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch[name].flatten())

    movie_batches, user_batches = split_head(
        batches, lambda batch: len(unnest(batch, "movie"))
    )
    if movie_batches:
        shard = pa.Table.from_batches(unnest(batch, "movie") for batch in movie_batches)
        yield from lists_to_batches(
            _search_user_batches(
                make_scorer,
                count,
                (unnest(batch, "user") for batch in user_batches),
                shard,
            )
        )
