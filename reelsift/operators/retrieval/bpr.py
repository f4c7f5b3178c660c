"""Bayesian Personalized Ranking (Rendle et al., 2009), trained by local SGD.

Users are partitioned into blocks. In each epoch, every block runs SGD on its users' triples with a local
copy of the movie vectors, and the blocks' updates are then merged per movie. The partitioning depends only
on the data and the hyperparameters, so cluster size and memory limits do not affect the model.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    element_at,
    explode,
    inline,
    lit,
    size,
)

from reelsift.functions.arrays import EMPTY_IDS, as_matrix, to_list_column
from reelsift.functions.hashing import with_normal_factors
from reelsift.operators.interactions import TrainingData, distinct_rated_movies
from reelsift.operators.retrieval.movie_side import MovieSide, UserBlocks, movie_side
from reelsift.operators.retrieval.triples import (
    TripleSampler,
    TripleSource,
    iter_blocks,
)
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.scaling.matrix_sums import PARTIAL_SUM_SCHEMA, RunningSum, report
from reelsift.schema import MIN_LIKED_RATING, SEED, InvalidDataError, require_positive
from reelsift.storage.scratch import ScratchTable

# Standard deviation of the initial random factors.
_DEVIATION = 0.05
_LARGEST_STEP_BATCH = 256
_BLOCK = "block int, users_before bigint, user_ids array<bigint>, liked array<array<bigint>>, factors array<array<double>>"


@dataclass(frozen=True)
class Epoch:
    """Training state after an epoch, valid only until the next epoch is requested.

    Movie vectors are keyed by ``movie_no`` and store the bias as their last element.
    """

    number: int
    blocks: DataFrame
    vectors: MovieSide
    movies: DataFrame

    def model(self) -> FactorModel:
        """Convert the state to a FactorModel keyed by user ID and movie ID."""
        users = self.blocks.selectExpr(
            "inline(arrays_zip(user_ids, factors)) AS (user_id, factors)"
        )
        movies = (
            self.vectors.table()
            .toDF("movie_no", "vector")
            .join(self.movies, "movie_no")
        )
        factors = F.slice("vector", 1, size("vector") - 1).alias("factors")
        bias = element_at("vector", -1).alias("bias")
        return FactorModel(users, movies.select("movie_id", factors, bias))


@dataclass(frozen=True)
class BprRetriever:
    """BPR retriever. Each epoch samples as many triples as there are positive pairs, and at least ``min_samples``.

    Each user block trains on up to about ``block_triples`` triples before synchronizing with the others.
    """

    factors: int = 48
    epochs: int = 8
    min_samples: int = 40_000
    learning_rate: float = 0.05
    penalty: float = 0.01
    liked_rating: float = MIN_LIKED_RATING
    seed: int = SEED
    block_triples: int = 160_000

    def __post_init__(self):
        require_positive(factors=self.factors, epochs=self.epochs)
        require_positive(min_samples=self.min_samples, block_triples=self.block_triples)

    def fit(self, data: TrainingData) -> FactorModel:
        """Train from randomly initialized factors. Raise InvalidDataError if no rating reaches ``liked_rating``."""
        return self.plan(data).materialized()

    def plan(self, data: TrainingData) -> FactorModel:
        (last_epoch,) = deque(self.train(self._random_start(data.histories)), maxlen=1)
        return last_epoch.model()

    def triples(self, data: TrainingData) -> DataFrame:
        """Return the (user, positive, negative) triples that ``fit`` trains on."""
        return self._random_start(data.histories).triples(range(1, self.epochs + 1))

    def starting_from(self, model: FactorModel, liked: DataFrame) -> TripleSource:
        """Prepare a warm start from ``model``. ``liked`` must hold distinct positive pairs of its users and movies."""
        sizes = self.factors, self.min_samples, self.block_triples
        return TripleSource.of(liked, model.users, model.movies, *sizes, self.seed)

    def train(self, source: TripleSource, epochs_done: int = 0) -> Iterator[Epoch]:
        """Run the remaining epochs after ``epochs_done``, yielding the state after each."""
        sampler = source.draw
        blocks = source.blocks
        previous_output = None
        initial_vectors = source.movies.selectExpr(
            "movie_no AS movie_id", "array_append(factors, bias) factors"
        )
        vectors = movie_side(initial_vectors, sampler.movie_count, self.factors + 1)
        for epoch in range(epochs_done + 1, self.epochs + 1):
            get_required_movies = partial(_get_sampled_movies, sampler, blocks, epoch)
            user_blocks = UserBlocks(blocks, get_required_movies, source.block_count)
            train_fn = partial(
                _train_blocks, sampler, epoch, self.learning_rate, self.penalty
            )
            output = ScratchTable(
                vectors.map_blocks(
                    user_blocks, train_fn, f"{_BLOCK}, {PARTIAL_SUM_SCHEMA}"
                )
            )
            vectors = vectors.updated(
                output.frame, user_blocks.count, self.factors + 5, _merge_block_updates
            )
            if previous_output:
                previous_output.discard()
            blocks = output.frame.select(blocks.columns)
            previous_output = output
            yield Epoch(epoch, blocks, vectors, source.movies)

    def _random_start(self, histories: DataFrame) -> TripleSource:
        entries = inline(arrays_zip("movie_ids", "top_ratings")).alias(
            "movie_id", "rating"
        )
        liked = histories.select("user_id", entries).filter(
            col("rating") >= self.liked_rating
        )
        init_factors = partial(
            with_normal_factors,
            width=self.factors,
            deviation=_DEVIATION,
            seed=self.seed,
        )
        users = init_factors(histories.select("user_id"), "user_id")
        source = self.starting_from(
            FactorModel(users, distinct_rated_movies(histories)), liked
        )
        if not source.liked_count:
            raise InvalidDataError(
                f"no positive rating: none is {self.liked_rating} or more"
            )
        return replace(
            source,
            movies=init_factors(source.movies, "movie_id").withColumn("bias", lit(0.0)),
        )


def _get_sampled_movies(
    draw: TripleSampler, blocks: DataFrame, epoch: int
) -> DataFrame:
    triples = draw.table(blocks, [epoch])
    return triples.select(
        "block", explode(array("positive", "negative")).alias("movie_id")
    )


def _train_blocks(
    draw: TripleSampler,
    epoch: int,
    rate: float,
    penalty: float,
    batches: Iterable[pa.RecordBatch],
    movie_nos: np.ndarray,
    movies: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Train each block for one epoch and yield its new state.

    Movie updates are accumulated, then flushed when the accumulator is full and with the last block.
    """
    updates = RunningSum(movies.shape[1] + 4)
    pending_row = None

    def build_output_batch(row: dict, flush: bool) -> pa.RecordBatch:
        updated_movie_nos, sums = updates.take() if flush else (EMPTY_IDS, np.empty(0))
        return pa.record_batch(row | report(sums, updated_movie_nos))

    for block, user_offset, user_ids, liked, factors in iter_blocks(
        batches, "user_ids", "liked", "factors"
    ):
        if pending_row:
            yield build_output_batch(pending_row, updates.is_full)
        users = as_matrix(factors).copy()
        user_indices, pairs = draw.triples(epoch, user_offset, liked)
        if len(user_indices):
            updated_movie_nos, pairs = np.unique(pairs, return_inverse=True)
            before = movies[np.searchsorted(movie_nos, updated_movie_nos)]
            after = before.copy()
            scaled_curvature = _run_minibatch_sgd(
                users, after, user_indices, pairs.reshape(-1, 2), rate, penalty
            )
            updates.add(
                updated_movie_nos,
                np.hstack(
                    [after - before, scaled_curvature, -np.expm1(-scaled_curvature)]
                ),
            )

        arrays = {
            "user_ids": user_ids,
            "liked": liked,
            "factors": to_list_column(users),
        }
        state = {
            name: pa.ListArray.from_arrays([0, len(users)], v)
            for name, v in arrays.items()
        }
        pending_row = {
            "block": pa.array([block], pa.int32()),
            "users_before": [user_offset],
        } | state
    if pending_row:
        yield build_output_batch(pending_row, True)


def _run_minibatch_sgd(
    users: np.ndarray,
    movies: np.ndarray,
    user_indices: np.ndarray,
    pairs: np.ndarray,
    rate: float,
    penalty: float,
) -> np.ndarray:
    """Run mini-batch SGD over the triples, updating ``users`` and ``movies`` in place.

    Return the scaled curvature for each movie's factors and bias: the learning rate times the summed
    curvature of the loss. A value of p moves a parameter ``1 - exp(-p)`` of the way to its optimum.
    """
    scaled_curvature = np.zeros((len(movies), 2))
    # Updates within a batch use stale values, so keep it small enough that few of them hit the same vector.
    batch_size = (
        min(_LARGEST_STEP_BATCH, 4 * len(np.unique(user_indices)), 2 * len(movies)) or 1
    )
    for start in range(0, len(user_indices), batch_size):
        user_idx, (pos_idx, neg_idx) = (
            user_indices[start : start + batch_size],
            pairs[start : start + batch_size].T,
        )
        user_vectors = np.column_stack([users[user_idx], np.ones(len(user_idx))])
        pos_vectors = movies[pos_idx]
        neg_vectors = movies[neg_idx]
        movie_diff = pos_vectors - neg_vectors
        error_prob = 0.5 - 0.5 * np.tanh(
            np.vecdot(user_vectors, movie_diff)[:, None] / 2
        )

        _scatter_add(
            users,
            user_idx,
            rate * (error_prob * movie_diff - penalty * user_vectors)[:, :-1],
        )
        squared_norms = np.column_stack(
            [np.vecdot(user_vectors, user_vectors) - 1, user_vectors[:, -1]]
        )
        curvature = error_prob * (1 - error_prob) * squared_norms + penalty
        for rows, vectors, sign in (
            (pos_idx, pos_vectors, 1),
            (neg_idx, neg_vectors, -1),
        ):
            _scatter_add(
                movies,
                rows,
                rate * (sign * error_prob * user_vectors - penalty * vectors),
            )
            _scatter_add(scaled_curvature, rows, rate * curvature)
    return scaled_curvature


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Apply ``matrix[rows] += steps`` in place, accumulating over duplicate row indices."""
    flat_idx = rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    # np.add.at is fast only on flat arrays with NumPy's canonical float64 dtype, which unpickled arrays lack.
    np.add.at(
        matrix.reshape(-1).view(np.float64),
        flat_idx.ravel(),
        steps.ravel().view(np.float64),
    )


def _merge_block_updates(movies: np.ndarray, reports: np.ndarray) -> np.ndarray:
    """Apply the blocks' summed updates, rescaled to the progress implied by their combined curvature.

    A plain sum overshoots for popular movies, which converge within every block, while a mean
    undertrains rare ones. This scaling acts as a mean for popular movies and as a sum for rare ones.
    """
    deltas, scaled_curvature, progress = np.split(reports, [-4, -2], axis=1)
    scale = np.divide(
        -np.expm1(-scaled_curvature),
        progress,
        out=np.ones_like(scaled_curvature),
        where=progress > 0,
    )
    return movies + deltas * np.repeat(scale, [movies.shape[1] - 1, 1], axis=1)
