"""Compare retrievers with dense NumPy reference implementations on the default and large-catalog code paths."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from reelsift.functions.arrays import SparseRows, top_k_indices, build_vector_batch
from reelsift.functions.hashing import seeded_uniform_array
from reelsift.operators.interactions import TrainingData
from reelsift.operators.neighbors import (
    dense,
    find_nearest_neighbors,
    find_approximate_neighbors,
)
from reelsift.operators.retrieval.hybrid import HybridModel, HybridRetriever
from reelsift.operators.retrieval.lists import aggregate_to_lists, explode_lists
from reelsift.operators.retrieval.popularity import PopularityRetriever
from reelsift.operators.retrieval.probing import CellIndex
from reelsift.operators.retrieval.similarity import SimilarityRetriever
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.queries import retrieval, retrieval_sql
from reelsift.scaling.ordering import top_k
from reelsift.schema import USER_MOVIE_KEY, MissingModelError
from reelsift.session import BLOCK_ENTRIES
from reelsift.storage.models import TableModel
from reelsift.storage.scratch import materialize
from tests.support import (
    EVENTS_SCHEMA,
    SCORED_SCHEMA,
    assert_same_rows,
    brute_force_recommendations,
    build_dense_matrix,
    get_executed_plan,
    frame,
    rows,
    run_sql,
    settings,
    load_train_events,
)


def _cosine_similarity_matrix(folder: str) -> np.ndarray:
    vectors = build_dense_matrix(folder).to_numpy()
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    return (vectors.T @ vectors) * (1 - np.eye(vectors.shape[1]))


def test_top_k_indices_treats_near_equal_scores_as_ties_and_skips_excluded_ids():
    ids = np.array([9, 8, 7, 6, 5])
    scores = np.array([1 + 3e-10, 1.0, 2.0, 1 - 3e-10, 0.5])
    assert ids[top_k_indices(ids, scores, 2)].tolist() == [7, 6]
    assert ids[top_k_indices(ids, scores, 2, np.array([6, 7, 100]))].tolist() == [8, 9]


@pytest.mark.parametrize("row_count", [0, 2, 300])
def test_sparse_rows_combine_matches_dense_product(row_count):
    rng = np.random.default_rng(1)
    values = rng.random((300, 900)) * (rng.random((300, 900)) < 0.01)
    row_idx, col_idx = values.nonzero()
    matrix = SparseRows(
        np.searchsorted(row_idx, np.arange(301)), 7 * col_idx, values[row_idx, col_idx]
    )
    selected_rows = rng.permutation(300)[:row_count]
    weights = rng.random(row_count)
    ids, sums = matrix.combine(selected_rows, weights)
    expected = weights @ values[selected_rows]
    assert ids.tolist() == (7 * np.flatnonzero(expected)).tolist()
    assert np.allclose(sums, expected[expected > 0])


def test_popularity_and_similarity_match_dense_scoring(
    tastes_dir, taste_data, any_limits
):
    matrix, sums, counts = (
        build_dense_matrix(tastes_dir, agg) for agg in ("mean", "sum", "count")
    )
    popularity = np.log1p(counts.sum()) * sums.sum() / counts.sum() / 5
    expected = brute_force_recommendations(
        np.tile(popularity, (len(matrix), 1)), matrix, 12
    )
    model = PopularityRetriever().fit(taste_data)
    assert_same_rows(
        explode_lists(model.lists(taste_data.histories, 12)).collect(), expected
    )
    assert_same_rows(
        model.recommend(taste_data.histories, 12).drop("cold_start").collect(), expected
    )

    neighbors = _cosine_similarity_matrix(tastes_dir)
    np.put_along_axis(
        neighbors, np.argsort(-neighbors.round(9), kind="stable")[:, 5:], 0, axis=1
    )
    expected = [
        row
        for row in brute_force_recommendations(sums.to_numpy() @ neighbors, matrix, 12)
        if row[3] > 0
    ]
    lists = SimilarityRetriever(5).fit(taste_data).lists(taste_data.histories, 12)
    assert_same_rows(explode_lists(lists).collect(), expected)


# Block sizes (in entries) that trigger each tiling strategy for about 160 movies, nearly all rated by one user.
TILINGS = {
    "dense": 5000,
    "dense in slices": 2000,
    "sparse": 150,
    "sparse with a long history": 190,
}


@pytest.fixture(params=TILINGS)
def any_tiling(request, spark, monkeypatch):
    if request.param == "dense in slices":
        monkeypatch.setattr(dense, "_PRODUCTS_PER_SUM", 1)
    conf = {
        BLOCK_ENTRIES: TILINGS[request.param],
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, conf):
        yield


def test_neighbors_match_across_tiling_strategies(
    spark, tastes_dir, taste_data, any_tiling
):
    histories = taste_data.histories.repartition(3, "user_id")
    expected = run_sql(tastes_dir, retrieval_sql.ITEM_NEIGHBORS).fetchall()
    assert_same_rows(find_nearest_neighbors(histories, 100).collect(), expected)
    subset = find_nearest_neighbors(
        histories, 100, of=frame(spark, "movie_id bigint", (3,), (90,), (999,))
    )
    assert_same_rows(subset.collect(), [row for row in expected if row[0] in (3, 90)])


def test_movie_with_only_zero_ratings_has_no_neighbors(spark):
    events = (
        (1, 10, 0.0, 0),
        (1, 11, 3.0, 0),
        (1, 12, 4.0, 0),
        (2, 10, 0.0, 0),
        (3, 11, 4.0, 0),
    )
    neighbors = find_nearest_neighbors(
        TrainingData.of(frame(spark, EVENTS_SCHEMA, *events)).histories, 5
    )
    assert_same_rows(neighbors.collect(), [(11, 1, 12, 0.6), (12, 1, 11, 0.6)])


def test_seeded_draws_for_id_pairs_are_uniform_and_uncorrelated():
    users, movies = np.divmod(np.arange(-100_000, 100_000), 10)
    draws = seeded_uniform_array(1, "test", users, movies)
    assert np.array_equal(
        seeded_uniform_array(1, "test", users[::-1], movies[::-1]), draws[::-1]
    )
    assert np.abs(np.sort(draws) - np.linspace(0, 1, len(draws))).max() < 0.005
    by_movie = np.hstack(
        [
            draws.reshape(-1, 10),
            seeded_uniform_array(2, "test", users, movies).reshape(-1, 10),
        ]
    )
    assert np.abs(np.corrcoef(by_movie.T) - np.eye(20)).max() < 0.03


@pytest.mark.parametrize("any_tiling", ["dense", "sparse"], indirect=True)
def test_approximate_neighbors_are_within_tolerance(tastes_dir, taste_data, any_tiling):
    ids = build_dense_matrix(tastes_dir).columns
    cosines = _cosine_similarity_matrix(tastes_dir)
    approx = find_approximate_neighbors(
        taste_data.histories, 20, tolerance=0.35
    ).toPandas()
    exact = cosines[
        ids.get_indexer(approx.movie_id), ids.get_indexer(approx.neighbor_id)
    ]
    errors = np.abs(approx.similarity - exact)
    assert errors.max() > 1e-3 and np.mean(errors < 0.35) >= 0.99
    assert exact.min() > 0 and exact.sum() >= 0.95 * np.sort(cosines)[:, -20:].sum()


def test_approximate_neighbors_match_on_dense_and_sparse_paths(spark, taste_data):
    expected = find_approximate_neighbors(
        taste_data.histories, 20, tolerance=0.35
    ).collect()
    with settings(spark, {BLOCK_ENTRIES: TILINGS["sparse"]}):
        assert_same_rows(
            find_approximate_neighbors(
                taste_data.histories, 20, tolerance=0.35
            ).collect(),
            expected,
        )


def test_default_tolerance_holds_at_low_sampling_rates(spark):
    rng, num_users = np.random.default_rng(3), 200_000
    ratings = rng.integers(1, 6, (num_users, 16)) * (
        rng.random((num_users, 16)) < np.geomspace(0.002, 0.9, 16)
    )
    offsets = pa.array(np.cumsum([0, *(ratings > 0).sum(axis=1)]), pa.int32())
    flat_columns = {
        "movie_ids": ratings.nonzero()[1],
        "rating_sums": 1.0 * ratings[ratings > 0],
    }
    flat_columns["rating_counts"] = np.ones_like(flat_columns["movie_ids"])
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    histories = materialize(
        spark.createDataFrame(pa.table({"user_id": np.arange(num_users)} | arrays))
    )

    approx = find_approximate_neighbors(histories, 8).toPandas()
    normalized = ratings / np.linalg.norm(ratings, axis=0)
    errors = np.abs(
        approx.similarity
        - (normalized.T @ normalized)[approx.movie_id, approx.neighbor_id]
    )
    assert len(approx) == 16 * 8 and 1e-3 < errors.max() < 0.02


def test_approximate_neighbors_are_exact_for_movies_with_few_raters(spark, tastes_dir):
    approx = retrieval.approx_item_neighbors(spark, tastes_dir)
    exact = run_sql(tastes_dir, retrieval_sql.ITEM_NEIGHBORS).fetchall()
    assert_same_rows(
        rows(approx, "movie_id", "rank_no", "neighbor_id", "similarity"), exact
    )


def test_probing_returns_full_lists_with_high_recall(spark, sample_dir):
    approx = retrieval.approx_vector_candidates(spark, sample_dir).toPandas()
    exact = run_sql(sample_dir, retrieval_sql.VECTOR_CANDIDATES).df()
    assert approx.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        exact.user_id, 100
    )
    matched = approx.merge(exact, on=["user_id", "movie_id"], suffixes=("", "_exact"))
    assert np.allclose(matched.score, matched.score_exact)
    assert 0.9 <= (matched.rank_no_exact <= 100).sum() / len(approx) < 1


def test_probing_expands_search_when_user_has_seen_nearly_all_movies(spark, any_limits):
    rng = np.random.default_rng(2)
    users, movies = (
        pa.Table.from_batches(
            [build_vector_batch(key, np.arange(count), rng.normal(size=(count, 4)))]
        )
        for key, count in (("user_id", 100), ("movie_id", 400))
    )
    model = FactorModel(spark.createDataFrame(users), spark.createDataFrame(movies))
    audience = model.users.selectExpr(
        "user_id", "if(user_id = 0, sequence(3L, 399L), array()) movie_ids"
    )
    index = CellIndex.fit(model.movies).materialized()
    users = model.with_vectors(audience)
    exact = explode_lists(model.without_bias().lists(audience, 5))
    assert_same_rows(
        explode_lists(index.lists(users, 5, probes=20)).collect(), exact.collect()
    )
    lists = explode_lists(index.lists(users, 5, probes=1)).toPandas()
    assert len(lists) == 99 * 5 + 3
    assert sorted(lists[lists.user_id == 0].movie_id) == [0, 1, 2]


@pytest.mark.parametrize(
    "count, weights, message",
    [
        (1, [0.5, 0.5], "as many weights"),
        (0, [], "at least one"),
        (1, [-0.1], "non-negative"),
    ],
)
def test_hybrid_rejects_invalid_weights(count, weights, message):
    with pytest.raises(ValueError, match=message):
        HybridRetriever([PopularityRetriever()] * count, weights)


@dataclass(frozen=True)
class StaffPicks(TableModel):
    picks: DataFrame

    def fit(self, data: TrainingData) -> "StaffPicks":
        return self

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        return aggregate_to_lists(
            top_k(self.picks.join(audience, "user_id", "left_semi"), count)
        )


def test_hybrid_fits_saves_and_loads_custom_retriever(spark, taste_data, tmp_path):
    picks = StaffPicks(frame(spark, SCORED_SCHEMA, (999, 501, 7.0), (999, 500, 7.0)))
    HybridRetriever([PopularityRetriever(), picks], [0.25, 0.5]).fit(taste_data).save(
        spark, str(tmp_path)
    )
    with pytest.raises(MissingModelError, match="StaffPicks"):
        HybridModel.load(spark, str(tmp_path))

    model = HybridModel.load(spark, str(tmp_path), [StaffPicks])
    most_popular_id = model.models[0].chart.where("rank_no = 1").first().movie_id
    lists = model.lists(
        taste_data.audience(frame(spark, "user_id bigint", (999,), (999,), (None,))), 3
    )
    expected = [(1, 500, 0.5), (2, 501, 0.5), (3, most_popular_id, 0.25)]
    assert rows(explode_lists(lists), "rank_no", "movie_id", "score") == expected


def test_default_hybrid_factor_model_contribution_is_bounded_by_weights(
    spark, sample_dir
):
    def load_normalized_scores(sql: str):
        scores = run_sql(sample_dir, sql).df().set_index(USER_MOVIE_KEY).score
        return (scores - scores.min()) / (scores.max() - scores.min())

    popularity = load_normalized_scores(retrieval_sql.POPULARITY_CANDIDATES)
    similarity = load_normalized_scores(retrieval_sql.ITEM_SIMILARITY_CANDIDATES)
    base_scores = (0.20 * popularity).add(0.55 * similarity, fill_value=0)
    candidates = retrieval.hybrid_candidates(spark, sample_dir).toPandas()
    assert (
        candidates.user_id.value_counts().to_dict()
        == popularity.groupby("user_id").size().to_dict()
    )
    assert candidates.merge(load_train_events(sample_dir), on=USER_MOVIE_KEY).empty

    scores = candidates.set_index(USER_MOVIE_KEY, verify_integrity=True).score
    factor_contribution = scores - base_scores.reindex(scores.index, fill_value=0)
    assert (
        -1e-9 <= factor_contribution.min()
        and 0.1 < factor_contribution.max() <= 0.25 + 1e-9
    )
    max_omitted_scores = (
        base_scores.drop(scores.index, errors="ignore").groupby("user_id").max()
    )
    assert (max_omitted_scores - scores.groupby("user_id").min()).max() <= 1e-9


def test_hybrid_with_zero_weights_returns_no_candidates(taste_data):
    model = HybridRetriever([PopularityRetriever()], [0.0]).fit(taste_data)
    assert model.lists(taste_data.histories, 3).isEmpty()


def test_hybrid_computes_candidate_lists_once(taste_data):
    model = HybridRetriever(
        [PopularityRetriever(), SimilarityRetriever(3)], [0.5, 0.5]
    ).fit(taste_data)
    plan = get_executed_plan(
        model.lists(taste_data.histories, 3).select(size("scores"))
    )
    assert any(
        "ReusedExchange" in line and "movie_ids" in line for line in plan.splitlines()
    )
    assert not any(
        "ReusedExchange" in line and "scores" in line for line in plan.splitlines()
    )
