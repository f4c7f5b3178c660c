"""Compare lookup joins with plain joins on skewed data, where one key holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from reelsift.scaling.joins import join_lookup, semi_join
from reelsift.scaling.sizes import fits_broadcast
from reelsift.session import BROADCAST_BYTES
from reelsift.storage.scratch import materialize
from tests.support import get_executed_plan, frame, rows, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id % 500 END AS key"
    return materialize(spark.range(6000).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def names(spark) -> DataFrame:
    """Return a lookup table with two rows per odd key, including keys with no matching event."""
    return materialize(
        spark.range(600).selectExpr("id | 1 AS key", "string(id) AS name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(events, names, any_limits, how):
    joined = join_lookup(events, names, "key", how)
    expected = events.join(names, "key", how)
    assert joined.columns == expected.columns
    assert rows(joined) == rows(expected)


def test_skewed_key_is_salted_when_lookup_table_cannot_be_broadcast(
    spark, events, names, tight_limits
):
    multi_partition_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, multi_partition_conf):
        partition_sizes = (
            join_lookup(events, names, "key", "left_semi")
            .groupBy(spark_partition_id())
            .count()
        )
        assert (
            max(size for _, size in partition_sizes.collect())
            < 0.6 * events.filter("key = 7").count()
        )


def test_small_aggregate_of_large_table_is_broadcast_without_shuffle(spark, events):
    counts = events.groupBy("key").count()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 100}):
        assert not fits_broadcast(counts)
        plan = get_executed_plan(join_lookup(events, counts, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_materialized_table_over_size_limit_is_not_broadcast(spark, names):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 100}):
        assert fits_broadcast(names.select("key"))
        with settings(spark, {BROADCAST_BYTES: 1000}):
            assert not fits_broadcast(names.select("key"))


@pytest.mark.parametrize("keys", [[], [20, 40]])
def test_semi_join_pushes_down_key_range_filter(spark, events, keys):
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: 100, "spark.sql.maxMetadataStringLength": 500}
    ):
        matched = semi_join(events, frame(spark, "key bigint", *zip(keys)))
        assert rows(matched, "id") == rows(events.filter(col("key").isin(keys)), "id")
        assert (
            not keys
            or "GreaterThanOrEqual(key,20), LessThanOrEqual(key,40)"
            in get_executed_plan(matched)
        )


def test_lookup_join_preserves_extra_columns_with_either_strategy(spark, any_limits):
    events = spark.range(3).selectExpr(
        "id", "map('a', id) AS tags", "7 AS salt", "8 AS salts"
    )
    joined = join_lookup(events, spark.range(1, 5), "id", "left_semi")
    assert sorted(map(tuple, joined.collect())) == [
        (1, {"a": 1}, 7, 8),
        (2, {"a": 2}, 7, 8),
    ]
