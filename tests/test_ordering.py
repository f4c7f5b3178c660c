import numpy as np
import pytest
from pyspark.sql.functions import desc

from reelsift.scaling import sampling
from reelsift.scaling.ordering import (
    repeat_for_each_value,
    with_global_row_number,
    top_k,
    with_running_total,
)
from tests.support import SCORED_SCHEMA, frame, rows, settings

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}


@pytest.mark.parametrize("largest_early_cut", [1000, 1])
def test_top_k_breaks_ties_by_lowest_movie_id(spark, largest_early_cut):
    scored = frame(
        spark,
        SCORED_SCHEMA,
        (1, 6, 0.7),
        (1, 5, 0.7),
        (1, 7, 0.8),
        (1, 4, -1.0),
        (2, 4, -3.0),
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_early_cut}
    ):
        assert rows(top_k(scored, 2)) == [
            (1, 1, 7, 0.8),
            (1, 2, 5, 0.7),
            (2, 1, 4, -3.0),
        ]
    with pytest.raises(ValueError, match="k must be positive"):
        top_k(scored, 0)


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        numbered, count = with_global_row_number(spark.range(500), [desc("id")], "no")
        assert (rows(numbered), count) == ([(n, 500 - n) for n in range(500)], 500)
        running_totals, total = with_running_total(
            spark.range(500), ["id"], "id", "total"
        )
        assert (rows(running_totals), total) == (
            [(n, n * (n + 1) // 2) for n in range(500)],
            124_750,
        )


@pytest.mark.parametrize("count", [0, 3, 300])
def test_repeat_for_each_value_handles_low_and_high_cardinality(spark, count):
    values = spark.range(2 * count).selectExpr("string(id DIV 2) AS name")
    expected = sorted((row, str(value)) for row in range(2) for value in range(count))
    assert rows(repeat_for_each_value(spark.range(2), values)) == expected


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, monkeypatch):
    def sample_ids(population, size: int, seed: int = 1) -> np.ndarray:
        return np.sort(
            sampling.sample_exactly(population, ["id"], size, seed).toArrow()["id"]
        )

    population = spark.range(40_000)
    sampled = sample_ids(population, 10_001)
    assert len(np.unique(sampled)) == len(sampled) == 10_001
    for buckets in (sampled % 50, sampled // 800):
        assert np.abs(np.bincount(buckets) - 200).max() < 5 * 200**0.5
    assert len(np.intersect1d(sampled, sample_ids(population, 10_001, seed=2))) < 3000
    assert (
        len(sample_ids(population, 40_000))
        == len(sample_ids(population, 50_000))
        == 40_000
    )

    monkeypatch.setattr(sampling, "_LARGEST_SORTED_BIN", 1)
    assert np.array_equal(sample_ids(population.repartition(3), 10_001), sampled)


def test_salted_top_k_supports_unhashable_columns(spark):
    scored = frame(spark, SCORED_SCHEMA, (1, 2, 0.5), (1, 3, 0.7)).selectExpr(
        "*", "map('a', 1) AS tags"
    )
    assert rows(top_k(scored, 5000), "rank_no", "movie_id") == [(1, 3), (2, 2)]
