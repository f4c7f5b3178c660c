"""Test truncated SVD and Bayesian Personalized Ranking (BPR) against exact dense computations."""

import numpy as np
import pytest
from pyspark import TaskContext

from reelsift.operators.interactions import TrainingData
from reelsift.operators.retrieval import bpr
from reelsift.operators.retrieval.bpr import BprRetriever
from reelsift.operators.retrieval.svd import SvdRetriever
from reelsift.operators.retrieval.triples import TripleSampler
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.plans.continued_training import ContinuedTraining
from reelsift.queries import retrieval
from reelsift.queries.dataset import Dataset
from reelsift.schema import ConvergenceError, InvalidDataError
from reelsift.session import BLOCK_ENTRIES, BROADCAST_BYTES
from reelsift.storage.models import load_model
from tests.datasets import write_tables
from tests.support import (
    EVENTS_SCHEMA,
    SimulatedJobFailure,
    assert_same_rows,
    brute_force_recommendations,
    build_dense_matrix,
    collect_factor_matrices,
    frame,
    rows,
    run_sql,
    settings,
    stop_before_publishing,
)


def _assert_truncated_svd(entities_df, matrix: np.ndarray, rank: int) -> None:
    user_factors, movie_factors, _ = collect_factor_matrices(entities_df)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:rank]
    assert np.allclose(movie_factors.T @ movie_factors, np.eye(rank), atol=1e-8)
    assert np.allclose(user_factors, matrix @ movie_factors)
    assert np.allclose(
        np.linalg.norm(user_factors, axis=0), singular_values, rtol=0.03, atol=1e-5
    )
    assert (user_factors**2).sum() >= 0.995 * (singular_values**2).sum()


def _mean_over_triples(metric_fn, scores: np.ndarray, positives: np.ndarray) -> float:
    """Return the exact expectation of ``metric_fn(positive_score - negative_score)`` over sampled triples."""
    trainable = positives.any(axis=1) & ~positives.all(axis=1)
    user_rows = zip(
        np.broadcast_to(scores, positives.shape)[trainable], positives[trainable]
    )
    return np.mean(
        [
            metric_fn(row[is_positive, None] - row[~is_positive]).mean()
            for row, is_positive in user_rows
        ]
    )


def _auc(scores: np.ndarray, positives: np.ndarray) -> float:
    return _mean_over_triples(
        lambda margin: (np.sign(margin) + 1) / 2, scores, positives
    )


def test_svd_finds_the_leading_subspace(tastes_dir, taste_data, any_limits):
    _assert_truncated_svd(
        SvdRetriever(8).fit(taste_data).entities(),
        build_dense_matrix(tastes_dir).values,
        8,
    )


@pytest.mark.parametrize("users, movies, rank", [(6, 5, 4), (1, 4, 1), (3, 1, 1)])
def test_svd_handles_small_matrices_with_identical_rows(spark, users, movies, rank):
    events = (
        (user, movie, 1.0 + movie, 0)
        for user in range(users)
        for movie in range(movies)
    )
    model = SvdRetriever().fit(TrainingData.of(frame(spark, EVENTS_SCHEMA, *events)))
    _assert_truncated_svd(
        model.entities(), np.tile(1.0 + np.arange(movies), (users, 1)), rank
    )


def test_svd_raises_when_not_converged(taste_data):
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        SvdRetriever(8, tolerance=1e-9, max_passes=2).fit(taste_data)


@pytest.mark.parametrize("top_rating", [5.0, 1e5, 1e6])
def test_svd_queries_are_consistent_and_match_exact_decomposition(
    spark, tastes_dir, tmp_path, top_rating
):
    ratings, movies = (
        run_sql(
            tastes_dir, f"SELECT * EXCLUDE row_no FROM {name} ORDER BY row_no"
        ).fetchall()
        for name in ("ratings", "movies")
    )
    data_dir = write_tables(
        tmp_path, ratings=[*ratings, (8, 150, top_rating, -5)], movies=movies
    )
    matrix = build_dense_matrix(data_dir)
    factors_df = retrieval.svd_factors(spark, data_dir)
    _assert_truncated_svd(factors_df, matrix.values, 64)

    candidates = retrieval.svd_candidates(spark, data_dir, str(tmp_path)).collect()
    users, movies, _ = collect_factor_matrices(
        load_model(spark, FactorModel, str(tmp_path)).entities()
    )
    assert np.allclose(movies, collect_factor_matrices(factors_df)[1], atol=1e-9)
    assert_same_rows(
        candidates, brute_force_recommendations(users @ movies.T, matrix, 500), 2e-9
    )

    singular_values = np.linalg.svd(matrix, compute_uv=False)
    cumulative_energy = np.cumsum(singular_values**2) / (singular_values**2).sum()
    spectrum = retrieval.svd_spectrum(spark, data_dir).collect()
    assert_same_rows(
        spectrum, list(zip(range(1, 65), singular_values, cumulative_energy)), 0.005
    )


def test_triple_sampling_is_uniform_and_independent_of_row_order(
    spark, tastes_dir, taste_data
):
    positives = build_dense_matrix(tastes_dir, "max") >= 4
    key_columns = ["epoch_no", "sample_no"]
    triples = (
        retrieval.bpr_triples(spark, tastes_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert list(triples.index) == [
        (epoch, sample_no) for epoch in range(1, 9) for sample_no in range(1, 40_001)
    ]
    assert (triples.loc[1] == triples.loc[2]).all(axis=1).mean() < 0.01

    user_indices = positives.index.get_indexer(triples.user_id)
    assert positives.values[
        user_indices, positives.columns.get_indexer(triples.positive_id)
    ].all()
    assert not positives.values[
        user_indices, positives.columns.get_indexer(triples.negative_id)
    ].any()

    trainable = positives[positives.any(axis=1)]
    probabilities = {
        "user_id": trainable.any(axis=1) / len(trainable),
        "positive_id": trainable.div(trainable.sum(axis=1), axis=0).mean(),
        "negative_id": (~trainable).div((~trainable).sum(axis=1), axis=0).mean(),
    }
    for sample in triples, triples.query("sample_no <= 5000"):
        for column, probability in probabilities.items():
            expected = probability * len(sample)
            counts = sample[column].value_counts().reindex(expected.index, fill_value=0)
            assert (abs(counts - expected) <= 5 * expected**0.5 + 2).all()

    reordered = TrainingData.of(taste_data.ratings.repartition(3, "rating"))
    resampled = (
        BprRetriever(epochs=1)
        .triples(reordered)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert resampled.loc[1].equals(triples.loc[1])


def test_user_without_negatives_is_never_sampled(spark):
    events = (
        (1, 10, 5.0, 0),
        (1, 11, 4.0, 0),
        (2, 10, 4.0, 0),
        (2, 11, 1.0, 0),
        (3, 10, 1.0, 0),
    )
    triples_df = BprRetriever(epochs=1, min_samples=30).triples(
        TrainingData.of(frame(spark, EVENTS_SCHEMA, *events))
    )
    assert (
        rows(triples_df, "user_id", "positive_id", "negative_id") == [(2, 10, 11)] * 30
    )


def test_bpr_training_requires_a_positive_rating(spark):
    with pytest.raises(InvalidDataError, match="no positive rating"):
        BprRetriever().fit(
            TrainingData.of(
                frame(spark, EVENTS_SCHEMA, (1, 10, 3.5, 0), (1, 11, 1.0, 0))
            )
        )


def test_bpr_outperforms_baselines_and_candidates_match_brute_force(spark, tastes_dir):
    matrix = build_dense_matrix(tastes_dir)
    positives = build_dense_matrix(tastes_dir, "max").values >= 4
    user_factors, movie_factors, bias = collect_factor_matrices(
        retrieval.bpr_factors(spark, tastes_dir)
    )
    assert (user_factors.shape, movie_factors.shape) == (
        (len(matrix), 48),
        (matrix.shape[1], 48),
    )
    scores = user_factors @ movie_factors.T + bias
    assert (
        _auc(scores, positives)
        > max(_auc(bias, positives), _auc(positives.sum(axis=0), positives)) + 0.15
    )
    candidates = retrieval.bpr_candidates(spark, tastes_dir).collect()
    assert_same_rows(candidates, brute_force_recommendations(scores, matrix, 500), 2e-9)


def test_bpr_training_is_stable_when_many_blocks_update_the_same_movies(
    spark, tastes_dir, taste_data
):
    positives = build_dense_matrix(tastes_dir, "max").values >= 4
    retriever = BprRetriever(factors=8, epochs=5, block_triples=160)
    user_factors, movie_factors, bias = collect_factor_matrices(
        retriever.fit(taste_data).entities()
    )
    assert np.abs(bias).max() < 5
    assert (
        _auc(user_factors @ movie_factors.T + bias, positives)
        > _auc(positives.sum(axis=0), positives) + 0.15
    )


def test_memory_limits_do_not_affect_triples_or_model(spark, taste_data):
    retriever = BprRetriever(factors=4, epochs=2, min_samples=1, block_triples=200)
    triples = rows(retriever.triples(taste_data))
    expected_factors = collect_factor_matrices(retriever.fit(taste_data).entities())
    with settings(
        spark,
        {
            BROADCAST_BYTES: 1000,
            BLOCK_ENTRIES: 1500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert rows(retriever.triples(taste_data)) == triples
        assert all(
            map(
                np.allclose,
                expected_factors,
                collect_factor_matrices(retriever.fit(taste_data).entities()),
            )
        )


def test_epoch_samples_are_partitioned_across_blocks_without_coordination():
    sampler = TripleSampler(
        trainable_users=10**9, movie_count=5, samples=10**12, seed=1
    )
    boundaries = [
        sampler.samples_of_first(num_users, epoch=1)
        for num_users in range(0, 10**9 + 1, 5 * 10**6)
    ]
    assert (boundaries[0], boundaries[-1]) == (0, 10**12)
    assert np.diff(boundaries).std() == pytest.approx((5 * 10**9) ** 0.5, rel=0.2)


def test_bpr_training_is_deterministic_across_task_retries(
    taste_data, monkeypatch, tmp_path
):
    original_train_blocks = bpr._train_blocks

    def train_then_fail_first_attempt(*args):
        yield from original_train_blocks(*args)
        if (task := TaskContext.get()).partitionId() == task.attemptNumber() == 0:
            (tmp_path / f"lost in stage {task.stageId()}").touch()
            raise OSError("the executor is gone")

    retriever = BprRetriever(factors=4, epochs=2, min_samples=1)
    expected_factors = collect_factor_matrices(retriever.fit(taste_data).entities())
    monkeypatch.setattr(bpr, "_train_blocks", train_then_fail_first_attempt)
    assert all(
        map(
            np.allclose,
            expected_factors,
            collect_factor_matrices(retriever.fit(taste_data).entities()),
        )
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_continued_training_reduces_loss_and_only_updates_users_with_new_positives(
    spark, tastes_dir
):
    initial_model = Dataset(spark, tastes_dir).imported_vectors
    user_ids = rows(initial_model.users, "user_id")
    movie_ids = rows(initial_model.movies, "movie_id")
    positive_pairs = set(
        run_sql(
            tastes_dir, "SELECT user_id, movie_id FROM new_ratings WHERE rating >= 4"
        ).fetchall()
    )
    positives = np.array(
        [[user + movie in positive_pairs for movie in movie_ids] for user in user_ids]
    )

    def compute_loss(
        user_factors: np.ndarray, movie_factors: np.ndarray, bias: np.ndarray
    ) -> float:
        return _mean_over_triples(
            lambda margin: np.logaddexp(0, -margin),
            user_factors @ movie_factors.T + bias,
            positives,
        )

    result_df = retrieval.bpr_continue_training(spark, tastes_dir)
    before = collect_factor_matrices(initial_model.entities())
    after = collect_factor_matrices(result_df)
    assert rows(result_df.select("epochs_done").distinct()) == [(8,)]
    assert compute_loss(*after) < 0.3 * compute_loss(*before)
    assert np.array_equal((before[0] != after[0]).any(axis=1), positives.any(axis=1))


def test_resumed_training_matches_uninterrupted_run(spark, tastes_dir, tmp_path):
    dataset = Dataset(spark, tastes_dir)

    def build_training_run(
        name: str, ratings_df=dataset["new_ratings"]
    ) -> ContinuedTraining:
        retriever = BprRetriever(factors=32, epochs=2, min_samples=500)
        return ContinuedTraining(
            dataset.imported_vectors, ratings_df, retriever, f"{tmp_path}/{name}"
        )

    with stop_before_publishing("stopped", after=1), pytest.raises(SimulatedJobFailure):
        build_training_run("stopped").run()
    uninterrupted = build_training_run("straight")
    resumed = build_training_run("stopped")
    no_positives = build_training_run(
        "idle", dataset["new_ratings"].where("rating < 4")
    )
    assert resumed.epochs_done == 1
    for run in uninterrupted, resumed, no_positives:
        run.run()
    assert all(
        map(
            np.allclose,
            *(
                collect_factor_matrices(run.model().entities())
                for run in (uninterrupted, resumed)
            ),
        )
    )
    assert rows(no_positives.model().entities()) == rows(
        dataset.imported_vectors.entities()
    )
    with pytest.raises(ValueError, match="other ratings or settings"):
        build_training_run("idle")
