"""Tests for the broadcast, shuffle and disk usage of jobs. All ratings and lists are synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from reelsift.functions.arrays import to_list_column
from reelsift.functions.hashing import with_normal_factors
from reelsift.operators.features import (
    FeatureModel,
    compute_genre_affinities,
    build_user_profiles,
)
from reelsift.operators.interactions import TrainingData, get_liked_pairs
from reelsift.operators.labels import (
    label_all,
    label_lists,
    label_sample,
    filter_unseen_examples,
)
from reelsift.operators.neighbors import find_nearest_neighbors
from reelsift.operators.retrieval import svd
from reelsift.operators.retrieval.hybrid import (
    HybridModel,
    blend,
    union_candidate_lists,
)
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.operators.retrieval.popularity import PopularityRetriever
from reelsift.operators.retrieval.similarity import SimilarityRetriever
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.operators.splitting import Split
from reelsift.scaling.sizes import fits_broadcast
from reelsift.schema import USER_MOVIE_KEY
from reelsift.session import BROADCAST_BYTES
from reelsift.storage.models import publish_model
from reelsift.storage.scratch import materialize, scratch_root
from tests.support import assert_same_rows, get_executed_plan, rows, settings, shuffled

USERS, MOVIES, RATED, GENRES = 400, 600, 30, 12
NO_BROADCAST_JOINS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def ratings(spark) -> DataFrame:
    """Generate ratings with each user's rows spread across all files."""
    column_exprs = (
        f"pmod(xxhash64(id), {MOVIES}) AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
        "id AS rated_at",
    )
    return materialize(
        spark.range(USERS * RATED).selectExpr(f"id % {USERS} AS user_id", *column_exprs)
    )


@pytest.fixture(scope="module")
def catalog(spark) -> DataFrame:
    genres_expr = f"transform(sequence(1, {GENRES} - id % 3), no -> 'one of several genres, number ' || no) AS genre_list"
    return materialize(spark.range(MOVIES).selectExpr("id AS movie_id", genres_expr))


@pytest.fixture(scope="module")
def data(ratings) -> TrainingData:
    return TrainingData.of(ratings)


@pytest.fixture(scope="module")
def hybrid(spark, data) -> HybridModel:
    """Build a hybrid model in which some user vectors are missing and others are duplicated."""
    ids = {
        "user_id": spark.range(20, USERS).union(spark.range(30, 35)),
        "movie_id": spark.range(MOVIES),
    }
    factor_model = FactorModel(
        *(with_normal_factors(df.toDF(key), key, 4, 1.0, 1) for key, df in ids.items())
    )
    models = (
        PopularityRetriever().fit(data),
        SimilarityRetriever(20).fit(data),
        factor_model.without_bias().materialized(),
    )
    return HybridModel(models, (0.2, 0.5, 0.3))


def test_profiles_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, ratings, catalog, tmp_path
):
    fitted = FeatureModel.fit(ratings, catalog)
    movie_subset = fitted.movies.filter("movie_id < 5")
    model = publish_model(
        spark, FeatureModel(fitted.users, movie_subset, fitted.overall), str(tmp_path)
    )
    lists = spark.range(USERS).selectExpr(
        "id AS user_id", "array(1L, 9L) AS movie_ids", "array(2D, 1D) AS scores"
    )
    expected = rows(model.transform_lists(lists))
    with settings(
        spark,
        {BROADCAST_BYTES: 200_000, "spark.sql.autoBroadcastJoinThreshold": 50_000},
    ):
        assert fits_broadcast(model.movies) and fits_broadcast(
            model.users.drop("affinities")
        )
        assert not fits_broadcast(model.users)
        for features in (
            model.transform_lists(lists),
            model.transform(explode_lists(lists).drop("rank_no")),
        ):
            assert re.search(
                r"(SortMerge|ShuffledHash)Join \[user_id", get_executed_plan(features)
            )
            assert rows(features) == expected


@pytest.mark.parametrize(
    ("weights", "count"), [((0.2, 0.5, 0.3), 7), ((0.0, 1.0, 2.0), 40)]
)
def test_hybrid_retrieval_matches_blend_of_individual_lists(
    spark, data, hybrid, weights, count
):
    target_users = data.audience(spark.range(-3, USERS).toDF("user_id"))
    target_users = materialize(
        target_users.union(target_users.filter("user_id % 50 = 0"))
    )
    expected = rows(
        explode_lists(
            blend(
                union_candidate_lists(hybrid.models, target_users, count),
                weights,
                count,
            )
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(
            rows(
                explode_lists(
                    HybridModel(hybrid.models, weights).lists(target_users, count)
                )
            ),
            expected,
            1e-12,
        )


def test_hybrid_shuffles_users_once_without_shuffling_lists(spark, data, hybrid):
    with shuffled(spark) as shuffle_metrics:
        assert len(hybrid.lists(data.histories, 500).collect()) == USERS
    assert 0 < shuffle_metrics["rows"] < 2.5 * USERS
    assert shuffle_metrics["bytes"] < 1000 * USERS


def test_label_lists_matches_label_sample_on_exploded_lists(spark, data, hybrid):
    lists = materialize(hybrid.models[0].lists(data.histories, 100))
    positives = spark.range(900).selectExpr(
        "id % 300 AS user_id", f"id % {MOVIES - 1} AS movie_id"
    )
    expected = rows(
        label_sample(
            explode_lists(lists),
            positives.join(explode_lists(lists), USER_MOVIE_KEY, "left_semi"),
        )
    )
    assert 0 < len(expected) < 100 * USERS
    assert rows(label_lists(lists, positives)) == expected


def test_negative_sampling_joins_candidates_to_positives_once(spark, ratings):
    candidates = materialize(
        spark.range(40_000).selectExpr(
            "id % 400 user_id", "id DIV 400 movie_id", "0.5D score"
        )
    )
    positives = materialize(get_liked_pairs(ratings))
    with settings(spark, NO_BROADCAST_JOINS), shuffled(spark) as shuffle_metrics:
        assert (
            len(label_sample(candidates, positives).collect()) == 5 * positives.count()
        )
    assert 0 < shuffle_metrics["rows"] < 1.5 * 40_000


def test_candidates_are_shuffled_by_user_before_joining_movie_profiles(
    spark, ratings, catalog
):
    fitted = FeatureModel.fit(ratings, catalog)
    model = FeatureModel(
        fitted.users, fitted.movies.filter("movie_id < 5"), fitted.overall
    ).materialized()
    with settings(
        spark, {BROADCAST_BYTES: 100_000, "spark.sql.autoBroadcastJoinThreshold": 1}
    ):
        plan = get_executed_plan(
            model.transform(ratings.selectExpr(*USER_MOVIE_KEY, "rating AS score"))
        )
    assert plan.index("BroadcastHashJoin [movie_id") < plan.index(
        "SortMergeJoin [user_id"
    )


def test_profile_genre_sums_are_aggregated_in_one_task_per_user(
    spark, ratings, catalog
):
    with shuffled(spark) as shuffle_metrics:
        assert len(build_user_profiles(ratings, catalog).collect()) == USERS
    assert 0 < shuffle_metrics["rows"] <= USERS * (RATED + GENRES + 2)


def test_skewed_user_ratings_are_aggregated_across_multiple_tasks(
    spark, ratings, catalog
):
    skewed_ratings = materialize(
        ratings.selectExpr("7L AS user_id", "movie_id", "rating")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000}):
        assert "skewed" in get_executed_plan(
            build_user_profiles(skewed_ratings, catalog)
        )


def test_each_genre_affinity_is_aggregated_in_one_task(spark, ratings, catalog):
    with shuffled(spark) as shuffle_metrics:
        assert (
            len(compute_genre_affinities(ratings, catalog).collect()) == USERS * GENRES
        )
    assert 0 < shuffle_metrics["rows"] <= USERS * (RATED + GENRES)


def test_neighbor_search_does_not_shuffle_histories_to_bands(spark):
    pairs = spark.range(20_000).selectExpr(
        "id DIV 2 AS user_id", "pmod(xxhash64(id), 100) AS movie_id", "1D AS rating"
    )
    histories = TrainingData.of(pairs).histories
    with shuffled(spark) as shuffle_metrics:
        assert len(find_nearest_neighbors(histories, 5).collect()) == 5 * 100
    assert 0 < shuffle_metrics["rows"] < 10_000


def test_filter_unseen_examples_does_not_shuffle_positives(spark, ratings):
    candidates = spark.range(1000).selectExpr(
        "id % 10 AS user_id", "id DIV 10 AS movie_id", "0.5D AS score"
    )
    examples = materialize(label_all(candidates, get_liked_pairs(ratings)))
    with settings(spark, NO_BROADCAST_JOINS), shuffled(spark) as shuffle_metrics:
        unseen = rows(filter_unseen_examples(examples, ratings))
    assert unseen == rows(examples.join(ratings, USER_MOVIE_KEY, "left_anti"))
    assert 0 < shuffle_metrics["rows"] <= 1000 + USERS * RATED


def test_factorization_peak_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(num_users: int) -> int:
        movie_ids = np.arange(num_users * 50).reshape(num_users, 50) % MOVIES
        batch = pa.record_batch(
            {
                "movie_ids": to_list_column(movie_ids),
                "means": to_list_column(np.ones(movie_ids.shape)),
            }
        )
        tracemalloc.start()
        try:
            (products,) = svd._compute_gram_products(
                [batch], np.arange(MOVIES), np.ones((MOVIES, 128))
            )
            assert (
                np.frombuffer(products["report_sums"][0].as_buffer()).sum()
                == num_users * 50 * 50 * 128
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(40_000) < 1.2 * measure_peak_memory(10_000)
