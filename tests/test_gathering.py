"""Driver memory usage and broadcast lifetimes. All test data is synthetic."""

import gc
import re
import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from reelsift.operators.evaluation import hits, compute_mean_metrics
from reelsift.operators.features import FEATURES
from reelsift.operators.interactions import TrainingData
from reelsift.operators.ranking import BoostedRanker
from reelsift.operators.retrieval.bpr import BprRetriever
from reelsift.operators.retrieval.hybrid import HybridModel
from reelsift.operators.retrieval.popularity import PopularityRetriever
from reelsift.scaling.joins import join_lookup
from reelsift.scaling.matrix_sums import (
    PARTIAL_SUM_SCHEMA,
    collect_sums,
    emit_partial_sum,
)
from reelsift.scaling.sizes import fits_broadcast
from reelsift.session import BROADCAST_BYTES, task_count
from reelsift.storage.scratch import broadcast_table, materialize, scratch_scope
from tests.support import get_executed_plan, rows, settings, shuffled

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NUM_USERS = 2000


@pytest.fixture(scope="module")
def users(spark) -> DataFrame:
    return materialize(spark.range(NUM_USERS).toDF("user_id"))


@pytest.fixture(scope="module")
def profiles(spark) -> DataFrame:
    return materialize(
        spark.range(NUM_USERS).selectExpr("id AS user_id", "id % 7 AS taste")
    )


@pytest.fixture
def small_heap(monkeypatch) -> None:
    monkeypatch.setattr(
        "reelsift.session._heap_bytes", lambda spark: 1 << 20, raising=False
    )


def test_lookup_table_is_broadcast_only_if_it_fits_in_heap(
    spark, users, profiles, small_heap
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 1}):
        assert not fits_broadcast(users)
        joined = join_lookup(users, profiles, "user_id")
        assert "SortMergeJoin [user_id" in get_executed_plan(joined)
        assert rows(joined) == rows(profiles)
        with settings(spark, {BROADCAST_BYTES: 1 << 20}):
            assert fits_broadcast(users)


def test_lookup_table_is_shuffled_once_when_keys_exceed_broadcast_limit(
    spark, users, profiles, tight_limits
):
    with shuffled(spark) as shuffle_metrics:
        joined = join_lookup(users, profiles, "user_id")
        assert "LeftSemi" not in get_executed_plan(joined)
    assert shuffle_metrics["rows"] < 3.1 * NUM_USERS
    assert rows(joined) == rows(profiles)


@pytest.fixture(scope="module")
def data(spark) -> TrainingData:
    exprs = (
        "id % 200 AS user_id",
        "pmod(xxhash64(id), 90) AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )
    return TrainingData.of(
        materialize(spark.range(3000).selectExpr(*exprs, "id AS rated_at"))
    )


def test_histories_small_on_disk_but_large_in_memory_are_not_broadcast(
    users, data, small_heap
):
    audience = data.audience(users)
    assert "BroadcastExchange" not in get_executed_plan(audience)
    assert audience.count() == NUM_USERS
    assert rows(audience.filter("size(movie_ids) > 0")) == rows(data.histories)


def test_gbt_partition_count_does_not_grow_with_training_data(spark, monkeypatch):
    partition_counts = []
    original_fit = GBTClassifier.fit

    def spy_fit(classifier: GBTClassifier, examples: DataFrame):
        partition_counts.append(examples.rdd.getNumPartitions())
        assert examples.count() == 400
        return original_fit(classifier, examples)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    features = (f"double(id % 4) AS {name}" for name in FEATURES)
    BoostedRanker.fit(
        spark.range(400, numPartitions=40).selectExpr(
            "int(id % 2) AS label", *features
        ),
        max_iter=1,
    )
    assert partition_counts == [task_count(spark)]


@pytest.fixture
def broadcasts(spark, monkeypatch) -> list[Broadcast]:
    """Record every broadcast variable created during the test."""
    created = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value: object) -> Broadcast:
        created.append(broadcast_var := original_broadcast(value))
        return broadcast_var

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    return created


def count_valid_broadcasts(broadcasts: list[Broadcast]) -> int:
    return sum(broadcast_var._jbroadcast.isValid() for broadcast_var in broadcasts)


def test_hybrid_releases_model_broadcasts_on_scope_exit(data, broadcasts):
    hybrid = HybridModel([PopularityRetriever().fit(data)] * 2, (0.4, 0.6))
    with scratch_scope():
        assert hybrid.lists(data.histories, 3).count() == data.histories.count()
        assert count_valid_broadcasts(broadcasts) == 2
    assert count_valid_broadcasts(broadcasts) == 0


def test_bpr_fit_releases_vector_broadcast_of_each_epoch(data, broadcasts):
    model = BprRetriever(factors=2, epochs=2, min_samples=100).fit(data)
    assert (len(broadcasts), count_valid_broadcasts(broadcasts)) == (2, 0)
    assert model.users.count() == data.histories.count()


def test_relevant_pairs_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, small_heap
):
    relevant = materialize(
        spark.range(NUM_USERS).selectExpr("id AS user_id", "id % 2 AS movie_id")
    )
    hits_df = hits(
        spark.range(4).selectExpr("id AS user_id", "1L AS movie_id", "1 AS rank_no"),
        relevant,
        1,
    )
    assert "BroadcastExchange" not in get_executed_plan(hits_df)
    assert rows(hits_df, "user_id") == [(1,), (3,)]


def test_large_partial_sums_are_aggregated_before_collect(spark, monkeypatch):
    num_tasks, shape = 8, (10_000, 50)
    partial_sums = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        lambda _: emit_partial_sum([np.ones(shape)]), PARTIAL_SUM_SCHEMA
    )
    collected = []
    original_to_arrow = type(partial_sums).toArrow

    def spy_to_arrow(df: DataFrame):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(partial_sums), "toArrow", spy_to_arrow)
    ids, sums = collect_sums(partial_sums, num_tasks, *shape)
    assert np.array_equal(ids, np.arange(shape[0])) and np.array_equal(
        sums, np.full(shape, num_tasks)
    )
    assert sum(table.nbytes for table in collected) < 1.1 * sums.nbytes


def test_oversized_lookup_table_is_not_broadcast_when_keys_are_not_skewed(
    spark, users, small_heap
):
    # About 16 MB in memory, which exceeds Spark's auto-broadcast threshold, but far below it on disk.
    wide_df = materialize(
        spark.range(NUM_USERS).selectExpr(
            "id AS user_id", "array_repeat(id % 7, 1000) AS tastes"
        )
    )
    joined = join_lookup(users, wide_df, "user_id", "left").selectExpr(
        "user_id", "array_max(tastes)"
    )
    assert set(
        re.findall(r"(\w+Join) \[user_id#\w+, salt#", get_executed_plan(joined))
    ) == {"SortMergeJoin"}
    assert rows(joined) == [(user, user % 7) for user in range(NUM_USERS)]


def test_metrics_do_not_broadcast_per_user_tables_too_large_for_heap(spark, small_heap):
    relevant = materialize(
        spark.range(NUM_USERS).selectExpr("id AS user_id", "id % 2 AS movie_id")
    )
    ranked = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "1L AS movie_id", "1 AS rank_no"
    )
    metrics = compute_mean_metrics(ranked, relevant, [1])
    assert "BroadcastHashJoin [user_id" not in get_executed_plan(metrics)
    assert rows(metrics, "recall_at_k", "evaluated_users") == [(0.5, NUM_USERS)]


class CyclicGarbage:
    """A self-referencing object that only the cyclic garbage collector can free."""

    def __init__(self):
        self.itself = self


@pytest.fixture
def released(spark, monkeypatch) -> Iterator[Callable[[], bool]]:
    """Simulate a cluster session and yield a check that Python and the JVM released memory during the test."""
    trim_calls = []
    monkeypatch.setattr("reelsift.session.is_local", lambda spark: False)
    monkeypatch.setattr(
        "reelsift.session._trim_native_heap", trim_calls.append, raising=False
    )
    gc.disable()
    garbage_ref = weakref.ref(CyclicGarbage())
    yield lambda: garbage_ref() is None and bool(trim_calls)
    gc.enable()


def test_bpr_epoch_releases_driver_memory(data, released):
    BprRetriever(factors=2, epochs=1, min_samples=100).fit(data)
    assert released()


def test_broadcast_table_remains_usable_after_driver_memory_is_released(
    spark, users, released
):
    with scratch_scope():
        broadcast_var = broadcast_table(users)
        assert released()
        assert spark.sparkContext.parallelize([0], 1).map(
            lambda _: len(broadcast_var.value)
        ).collect() == [NUM_USERS]
