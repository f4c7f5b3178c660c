from math import log2

import pytest

from reelsift.operators.evaluation import evaluate_scores
from reelsift.operators.feeds import estimate_coverage
from reelsift.queries import evaluation, evaluation_sql, feeds
from tests.support import PAIRS_SCHEMA, SCORED_SCHEMA, assert_same_rows, frame, run_sql


def test_metrics_match_hand_computed_values(spark):
    scored_df = frame(
        spark,
        SCORED_SCHEMA,
        (1, 1, 0.9),
        (1, 2, 0.5),
        (1, 3, 0.1),
        (2, 4, 0.3),
        (4, 5, 0.3),
    )
    relevant_df = frame(spark, PAIRS_SCHEMA, (1, 1), (1, 3), (1, 9), (2, 1), (3, 1))
    ndcg = (1 + 1 / log2(4)) / (1 + 1 / log2(3) + 1 / log2(4))
    expected = [
        (1, 1 / 3, 1 / 9, 1 / 3, 1 / 3, 3, 5),
        (4, 1 / 6, 2 / 9, ndcg / 3, 1 / 3, 3, 5),
    ]
    assert_same_rows(
        evaluate_scores(scored_df, relevant_df, [4, 1]).collect(), expected
    )


def test_metrics_are_zero_without_candidates_or_without_relevant_movies(spark):
    scored_df = frame(spark, SCORED_SCHEMA, (1, 1, 0.9))
    relevant_df = frame(spark, PAIRS_SCHEMA, (1, 1))
    assert evaluate_scores(scored_df.limit(0), relevant_df, [3]).collect() == [
        (3, 0.0, 0.0, 0.0, 0.0, 1, 0)
    ]
    assert evaluate_scores(scored_df, relevant_df.limit(0), [3]).collect() == [
        (3, 0.0, 0.0, 0.0, 0.0, 0, 1)
    ]


@pytest.mark.parametrize("k_values", [[], [5, 0], [-1]])
def test_cutoffs_must_be_positive(spark, k_values):
    with pytest.raises(ValueError, match="k must be positive"):
        evaluate_scores(
            frame(spark, SCORED_SCHEMA), frame(spark, PAIRS_SCHEMA), k_values
        )


def test_merge_rejects_negative_weights_and_ignores_zero_weight_retrievers(
    spark, tastes_dir
):
    with pytest.raises(ValueError, match="non-negative"):
        feeds.merge_retriever_lists(spark, tastes_dir, {"trending": -1})
    assert feeds.merge_retriever_lists(spark, tastes_dir, {"trending": 0}).isEmpty()


def test_retriever_comparison_matches_reference_sql(spark, tastes_dir):
    report = evaluation.retriever_comparison(spark, tastes_dir).collect()
    baseline = run_sql(
        tastes_dir, evaluation_sql.POPULARITY_BASELINE_EVALUATION
    ).fetchall()
    sweep = run_sql(tastes_dir, evaluation_sql.NEIGHBOR_COUNT_SWEEP).fetchall()
    for name, expected in ("popularity", baseline), (
        "similarity",
        [row[1:] for row in sweep if row[0] == 100],
    ):
        assert_same_rows(
            [row[1:] for row in report if row.retriever == name and row.k <= 20],
            expected,
        )
    recall = {row.retriever: row.recall_at_k for row in report if row.k == 20}
    assert all(
        recall[name] > recall["popularity"] for name in ("similarity", "bpr", "hybrid")
    )
    # At k=500, these retrievers return every unseen movie in this small catalog, so their recall is equal.
    max_recalls = [
        row.recall_at_k
        for row in report
        if row.k == 500 and row.retriever != "similarity"
    ]
    assert max_recalls == pytest.approx(max_recalls[:1] * 4)


def test_estimated_coverage_of_empty_input_is_one_row_of_zeros(spark):
    empty_df = frame(spark, f"retriever string, {SCORED_SCHEMA}")
    assert estimate_coverage(empty_df).collect() == [("all", True, 0, 0, 0, 0)]


def test_estimated_coverage_is_close_to_exact_counts(spark, sample_dir):
    exact_counts_sql = """
        SELECT coalesce(retriever, 'all'), retriever IS NULL, count(*), count(DISTINCT movie_id)::DOUBLE,
               count(DISTINCT user_id)::DOUBLE, count(DISTINCT (user_id, movie_id))::DOUBLE
        FROM candidate_feed WHERE isfinite(score) GROUP BY ROLLUP (retriever)"""
    report = feeds.approx_catalog_coverage(spark, sample_dir).collect()
    estimates = [(*row[:3], *map(float, row[3:])) for row in report]
    assert_same_rows(estimates, run_sql(sample_dir, exact_counts_sql).fetchall(), 0.02)


def test_estimated_coverage_is_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    columns = (
        "string(id % 3) retriever",
        "id % 100000 user_id",
        "id % 500 + id DIV 200000 movie_id",
    )
    total = (
        estimate_coverage(spark.range(400_000).selectExpr(*columns, "1D score"))
        .filter("is_total")
        .first()
    )
    assert total[2:] == pytest.approx((400_000, 501, 100_000, 200_000), rel=0.03)
