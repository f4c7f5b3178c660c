"""Tests for report queries on a small dataset, with all expected values calculated by hand.

User 1 has movies 10 and 11 in the training set and 12 (liked) in the test set. User 2 has 10, 11, 12 and 13
in training and 14 (liked) in test. User 3 has 10 and 13 in training and 11 (not liked) in test.
"""

import math

import pytest

from reelsift.queries import evaluation, feeds, preparation, retrieval, streams
from tests.datasets import write_tables
from tests.support import assert_same_rows, rows

SECONDS_PER_DAY = 86_400
RANK_2_DISCOUNT = 1 / math.log2(3)


def _zero_pad_vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (32 - len(leading_values))]


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("world"),
        movies=[(movie_id, None, "War") for movie_id in range(10, 15)],
        ratings=[
            *[(1, 10, 2.0, 1), (1, 10, 4.0, 1), (1, 11, 3.0, 2), (1, 12, 5.0, 3)],
            *[
                (2, 10, 4.0, 1),
                (2, 11, 4.0, 2),
                (2, 12, 2.0, 3),
                (2, 13, 4.0, 4),
                (2, 14, 4.0, 5),
            ],
            *[(3, 10, 2.0, 1), (3, 13, 3.0, 2), (3, 11, 1.0, 3)],
            *[
                (4, 10, 5.0, 1),
                (4, 99, 5.0, 2),
                (4, 11, None, 3),
                (4, 12, 0.0, 4),
                (5, 12, -1.0, 4),
            ],
        ],
        new_ratings=[
            *[(1, 13, 5.0, 100), (1, 14, 4.0, 101), (3, 12, 5.0, 2)],
            *[
                (9, 10, 4.0, SECONDS_PER_DAY),
                (9, 11, 5.0, SECONDS_PER_DAY + 1),
                (9, 11, 1.0, SECONDS_PER_DAY + 1),
            ],
        ],
        candidate_feed=[
            *[
                ("trending", 1, 13, 0.9),
                ("trending", 1, 12, 0.5),
                ("trending", 1, 12, 0.1),
                ("trending", 2, 10, 0.3),
            ],
            *[
                ("covisit", 1, 12, 7.0),
                ("covisit", 2, 14, 3.0),
                ("covisit", 2, 99, math.nan),
            ],
        ],
        movie_vectors=[
            *[(10, _zero_pad_vector(1, 0), 0.0), (11, _zero_pad_vector(0, 1), 0.0)],
            *[
                (12, _zero_pad_vector(1, 2), -50.0),
                (13, _zero_pad_vector(2, -3), 50.0),
                (14, [1.0], 0.0),
            ],
        ],
    )


def test_cleaning_audit_accounts_for_every_raw_rating(spark, world):
    assert rows(preparation.cleaning_audit(spark, world)) == [
        ("below_minimum", 2, 2, 1),
        ("no_rating", 1, 1, 1),
        ("short_history", 1, 1, 1),
        ("superseded", 1, 1, 1),
        ("test", 3, 3, 3),
        ("train", 8, 3, 4),
        ("unknown_movie", 1, 1, 1),
    ]


def test_retriever_overlap_computes_jaccard_similarity(spark, world):
    assert rows(feeds.retriever_overlap(spark, world)) == [
        ("covisit", "trending", 2, 3, 1, 0.25)
    ]


def test_rule_violations_are_counted_per_retriever(spark, world):
    expected = [("covisit", 3, 1, 0, 0, 1, 0), ("trending", 4, 0, 1, 1, 0, 0)]
    assert rows(feeds.retriever_rule_check(spark, world)) == expected


def test_hybrid_weights_determine_hit_rank(spark, world):
    # After normalization, trending scores user 1's movies 13 and 12 as 1 and 1/3; covisit scores movie 12 as 1.
    sweep_results = evaluation.hybrid_weight_sweep(spark, world).filter(
        "trending_pct + covisit_pct = 100"
    )
    assert_same_rows(
        rows(sweep_results, "trending_pct", "recall_at_10", "ndcg_at_10"),
        [
            (0, 1.0, 1.0),
            (25, 1.0, (1 + RANK_2_DISCOUNT) / 2),
            (50, 1.0, (1 + RANK_2_DISCOUNT) / 2),
            (75, 1.0, RANK_2_DISCOUNT),
            (100, 0.5, RANK_2_DISCOUNT / 2),
        ],
    )


def test_metrics_are_grouped_by_history_length(spark, world):
    assert_same_rows(
        evaluation.metrics_by_history_length(spark, world).collect(),
        [
            ("covisit", 2, 1, 1.0, 1.0),
            ("covisit", 4, 1, 1.0, 1.0),
            ("trending", 2, 1, 1.0, RANK_2_DISCOUNT),
            ("trending", 4, 1, 0.0, 0.0),
        ],
    )


def test_movie_without_training_ratings_is_never_retrieved(spark, world):
    expected = [
        (name, size, 2, 1, 0.5)
        for name in ("either", "popularity", "similarity")
        for size in (100, 500)
    ]
    assert rows(evaluation.candidate_recall_ceiling(spark, world)) == expected


def test_evaluation_counts_post_export_likes_and_excludes_backdated_likes(spark, world):
    # User 1 is recommended movies 12 and 13, in that order, and likes 13 and 14. User 9 has no recommendations.
    ndcg = RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT)
    expected = [(k, 1 / k / 2, 0.25, ndcg / 2, 0.5, 2, 1) for k in (5, 10, 20)]
    assert_same_rows(
        evaluation.evaluate_on_new_ratings(spark, world).collect(), expected
    )


def test_fold_in_uses_rating_weighted_sum_of_movie_vectors_for_new_user(spark, world):
    # User 9's folded-in vector is (4, 1).
    assert rows(retrieval.fold_in_recommend(spark, world)) == [
        (9, 1, 12, 6.0),
        (9, 2, 13, 5.0),
    ]


def test_daily_hit_metrics_exclude_superseded_likes(spark, world):
    assert_same_rows(
        streams.stream_hit_monitor(spark, world).collect(),
        [
            ("covisit", 0, 3, 0, 0.0),
            ("covisit", SECONDS_PER_DAY, 1, 0, 0.0),
            ("trending", 0, 3, 1, 1 / 3),
            ("trending", SECONDS_PER_DAY, 1, 0, 0.0),
        ],
    )
