"""Sampling of (user, positive movie, negative movie) triples for pairwise ranking.

Triples far outnumber ratings, so they are never stored or shuffled. Users are partitioned once
into blocks of bounded size, and each block samples its own triples during training. Sampling
depends only on the data, the model settings and the epoch, not on the session or cluster, so
task retries are deterministic.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_if,
    size,
    sort_array,
    struct,
)

from reelsift.functions.arrays import flatten_list_column
from reelsift.functions.hashing import hash_bucket, seeded_generator
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.ordering import with_global_row_number, with_running_total
from reelsift.session import run_concurrently
from reelsift.storage.scratch import materialize

_MIN_BLOCKS = 4
# Approximate memory cost of one triple, measured in factors: its ids plus temporary sampling arrays.
_FACTORS_PER_TRIPLE = 24
_TRIPLES_SCHEMA = "block int, epoch_no int, sample_no bigint, user_id bigint, positive bigint, negative bigint"


@dataclass(frozen=True)
class TripleSampler:
    """Samples a block's triples within a task. Movies are identified by zero-based index."""

    trainable_users: int
    movie_count: int
    samples: int
    seed: int

    def samples_of_first(self, user_count: int, epoch: int) -> int:
        """Return the number of an epoch's triples allocated to the first ``user_count`` trainable users.

        The user range is bisected repeatedly, with a binomial draw splitting the triples between halves.
        Every block replays the same seeded draws down to its own boundaries, so the per-block counts
        are multinomial without any coordination between blocks.
        """
        low = 0
        high = self.trainable_users
        samples_before = 0
        samples_in_range = self.samples
        while low < user_count < high:
            mid = (low + high) // 2
            rng = seeded_generator(self.seed, "shares", epoch, low, high)
            left_samples = int(
                rng.binomial(samples_in_range, (mid - low) / (high - low))
            )
            if user_count <= mid:
                high, samples_in_range = mid, left_samples
            else:
                low = mid
                samples_before = samples_before + left_samples
                samples_in_range = samples_in_range - left_samples
        return samples_before + samples_in_range if user_count > low else samples_before

    def triples(
        self, epoch: int, user_offset: int, liked: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Uniformly sample block-local user indices, each with a (positive, negative) movie pair."""
        movies, offsets = flatten_list_column(liked)
        liked_counts = np.diff(offsets)
        rng = seeded_generator(self.seed, "triples", epoch, user_offset)
        trainable = np.flatnonzero(
            (liked_counts > 0) & (liked_counts < self.movie_count)
        )
        start, end = (
            self.samples_of_first(user_offset + n, epoch) for n in (0, len(trainable))
        )
        users = rng.choice(trainable, end - start)
        positives = movies[offsets[users] + rng.integers(liked_counts[users])]

        # The n-th negative's index is n plus the number of positives before it, which avoids rejection
        # sampling. Offsetting each user into a disjoint range lets one searchsorted call cover all users.
        row_indices = np.repeat(np.arange(len(liked_counts)), liked_counts)
        negatives_before = movies - (np.arange(len(movies)) - offsets[row_indices])
        negative_ranks = rng.integers(self.movie_count - liked_counts[users])
        insertion_points = np.searchsorted(
            row_indices * self.movie_count + negatives_before,
            users * self.movie_count + negative_ranks,
            side="right",
        )
        return users, np.column_stack(
            [positives, negative_ranks + insertion_points - offsets[users]]
        )

    def table(self, blocks: DataFrame, epochs: Iterable[int]) -> DataFrame:
        """Return one row per triple, with ``sample_no`` assigned so that blocks interleave evenly."""
        golden_section = min(int(0.618034 * self.samples), (1 << 62) // self.samples)
        stride = next(
            step for step in count(golden_section) if math.gcd(step, self.samples) == 1
        )

        def sample_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, user_offset, user_ids, liked in iter_blocks(
                batches, "user_ids", "liked"
            ):
                for epoch in epochs:
                    user_indices, pairs = self.triples(epoch, user_offset, liked)
                    sample_indices = self.samples_of_first(
                        user_offset, epoch
                    ) + np.arange(len(user_indices))
                    columns = {
                        "block": np.full(len(user_indices), block, np.int32),
                        "epoch_no": np.full(len(user_indices), epoch, np.int32),
                        "sample_no": sample_indices * stride % self.samples + 1,
                        "user_id": user_ids.take(user_indices),
                        "positive": pairs[:, 0],
                        "negative": pairs[:, 1],
                    }
                    yield pa.record_batch(columns)

        return blocks.select("block", "users_before", "user_ids", "liked").mapInArrow(
            sample_partition, _TRIPLES_SCHEMA
        )


@dataclass(frozen=True)
class TripleSource:
    """Users grouped into training blocks, and movies indexed by zero-based ``movie_no``.

    Each row of ``blocks`` holds sorted ``user_ids`` with parallel arrays of each user's ``factors``
    and sorted ``liked`` movie indices. ``users_before`` is the number of trainable users in all
    preceding blocks.
    """

    blocks: DataFrame
    block_count: int
    movies: DataFrame
    liked_count: int
    draw: TripleSampler

    @classmethod
    def of(
        cls,
        liked: DataFrame,
        users: DataFrame,
        movies: DataFrame,
        width: int,
        min_samples: int,
        triples_per_block: int,
        seed: int,
    ) -> "TripleSource":
        """Build a source from distinct liked pairs of the given users and movies.

        User vectors have ``width`` factors. Epoch size scales with the data: one triple per liked pair,
        and at least ``min_samples``. Users who like no movies or all movies are never sampled.
        """
        spark = liked.sparkSession
        (movies, movie_count), liked_count, user_count = run_concurrently(
            spark,
            lambda: with_global_row_number(movies, ["movie_id"], "movie_no", 0),
            liked.count,
            users.count,
        )
        sample_count = max(min_samples, liked_count)
        size_in_triples = sample_count + width * user_count / _FACTORS_PER_TRIPLE
        block_count = max(_MIN_BLOCKS, math.ceil(size_in_triples / triples_per_block))

        liked_by_user = join_lookup(
            liked, movies.select("movie_id", "movie_no"), "movie_id"
        ).groupBy("user_id")
        liked_by_user = liked_by_user.agg(
            sort_array(collect_list("movie_no")).alias("liked")
        )
        user_struct = struct(
            "user_id", coalesce("liked", array()).alias("liked"), "factors"
        )
        blocks = materialize(
            users.join(liked_by_user, "user_id", "left")
            .withColumn("block", hash_bucket("user_id", block_count))
            .repartitionById(block_count, "block")
            .groupBy("block")
            .agg(
                sort_array(collect_list(user_struct)).alias("users"),
                count_if(size("liked").between(1, movie_count - 1)).alias("trainable"),
            )
            .selectExpr(
                "block",
                "users.user_id AS user_ids",
                "users.liked",
                "users.factors",
                "trainable",
            )
        )
        totals, trainable_count = with_running_total(
            blocks.select("block", "trainable"), ["block"], "trainable", "so_far"
        )
        offsets = totals.selectExpr("block", "so_far - trainable AS users_before")
        sampler = TripleSampler(trainable_count, movie_count, sample_count, seed)
        return cls(
            join_lookup(blocks.drop("trainable"), offsets, "block"),
            block_count,
            movies,
            liked_count,
            sampler,
        )

    def triples(self, epochs: range) -> DataFrame:
        """Return exactly the triples that training samples in the given epochs."""
        triples_df = self.draw.table(self.blocks, epochs)
        for role in ("positive", "negative"):
            id_lookup = self.movies.selectExpr(
                f"movie_no AS {role}", f"movie_id AS {role}_id"
            )
            triples_df = join_lookup(triples_df, id_lookup, role, "left")
        return triples_df.select(
            "epoch_no", "sample_no", "user_id", "positive_id", "negative_id"
        )


def iter_blocks(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield the block number, ``users_before`` and the requested array columns for each block in a task."""
    for batch in batches:
        for row, block in enumerate(batch["block"].to_pylist()):
            yield block, batch["users_before"][row].as_py(), *(
                batch[name][row].values for name in columns
            )
