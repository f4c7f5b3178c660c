"""Tests for features, labels and rankers."""

import numpy as np
import pandas as pd
import pytest

from reelsift.operators.features import (
    FEATURES,
    GENRE_FEATURES,
    MOVIE_FEATURES,
    FeatureModel,
)
from reelsift.operators.labels import label_sample, sample_negatives
from reelsift.operators.ranking import (
    BoostedRanker,
    LogisticRanker,
    fit_ranker,
    load_ranker,
)
from reelsift.operators.retrieval.lists import USER_LISTS_SCHEMA, explode_lists
from reelsift.queries import ranking_sql
from reelsift.schema import USER_MOVIE_KEY, InvalidDataError
from tests.support import (
    EVENTS_SCHEMA,
    PAIRS_SCHEMA,
    SCORED_SCHEMA,
    assert_same_rows,
    get_executed_plan,
    frame,
    rows,
    run_sql,
    load_train_events,
)

MODEL_TYPES = [LogisticRanker.model_type, BoostedRanker.model_type]


def _fit_reference_logistic_regression(
    examples: pd.DataFrame, features=FEATURES
) -> tuple[pd.DataFrame, np.ndarray]:
    """Fit L2-regularized logistic regression with damped Newton steps. The last weight is the intercept."""
    inputs = np.column_stack([examples[list(features)], np.ones(len(examples))])
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag([1.0] * len(features) + [0.0])
    for _ in range(300):
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (probs - examples.label.values) + ridge @ weights
        weights -= 0.2 * np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + ridge, gradient
        )
    return examples.assign(score=probs), weights


def _log_loss(scored: pd.DataFrame) -> float:
    return -np.log(np.where(scored.label, scored.score, 1 - scored.score)).mean()


def _mean_rank_of_positives(scored: pd.DataFrame) -> float:
    """Return the mean score rank of the positive examples, which increases with ROC AUC."""
    return scored.score.rank()[scored.label == 1].mean()


def _top_unseen_movies(scored: pd.DataFrame, folder: str) -> pd.DataFrame:
    seen = pd.MultiIndex.from_frame(load_train_events(folder)[USER_MOVIE_KEY])
    unseen = scored[~pd.MultiIndex.from_frame(scored[USER_MOVIE_KEY]).isin(seen)]
    top_movies = (
        unseen.sort_values(["score", "movie_id"], ascending=[False, True])
        .groupby("user_id")
        .head(10)
    )
    return top_movies.assign(rank_no=top_movies.groupby("user_id").cumcount() + 1)


def _to_tuples(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return list(pdf[columns].itertuples(index=False))


@pytest.fixture(scope="module")
def examples(sample_dir) -> pd.DataFrame:
    return run_sql(sample_dir, ranking_sql.RANKER_TRAINING_FRAME).df()


def test_computes_features_for_known_pairs_and_defaults_for_unknown_pairs(spark):
    train = frame(
        spark,
        EVENTS_SCHEMA,
        (1, 1, 4.0, 1),
        (1, 1, 5.0, 2),
        (1, 2, 3.0, 3),
        (2, 1, 2.0, 1),
    )
    genres = (1, ["War", "War"]), (2, ["Noir", "Epic"]), (3, ["War", "Noir", "Farce"])
    model = FeatureModel.fit(
        train, frame(spark, "movie_id bigint, genre_list array<string>", *genres)
    )
    features_df = model.transform(
        frame(spark, SCORED_SCHEMA, (1, 3, 0.8), (2, 1, 0.5), (9, 9, -1.0))
    )
    assert features_df.columns == [*USER_MOVIE_KEY, *FEATURES]
    expected = [
        (1, 3, 0.8, 3.0, 4.0, 2.0, 3.5, 0.0, 2 / 3, 0.5, 3.75),
        (2, 1, 0.5, 1.0, 2.0, 3.0, 11 / 3, np.log(4), 1.0, 1.0, 2.0),
        (9, 9, -1.0, 0.0, 3.5, 2.0, 3.5, 0.0, 0.0, 0.0, 3.5),
    ]
    assert_same_rows(features_df.collect(), expected)


@pytest.fixture(scope="module")
def many_genres(spark) -> FeatureModel:
    train = frame(spark, EVENTS_SCHEMA, (1, 1, 5.0, 1), (1, 2, 2.0, 2), (2, 2, 2.0, 1))
    genres = (1, ["a", "k", "z"]), (2, ["d", "e"]), (3, list("abcdefghijkl"))
    movies = frame(spark, "movie_id bigint, genre_list array<string>", *genres)
    return FeatureModel.fit(train, movies).materialized()


def test_transform_lists_matches_transform_for_any_genre_count(
    spark, many_genres, any_limits
):
    lists = frame(
        spark,
        USER_LISTS_SCHEMA,
        (1, [3, 9], [0.9, 0.1]),
        (2, [1, 3], [0.5, 0.4]),
        (9, [3], [0.2]),
    )
    feature_rows = many_genres.transform_lists(lists, in_user_ranges=True).collect()
    assert_same_rows(
        feature_rows,
        many_genres.transform(explode_lists(lists).drop("rank_no")).collect(),
    )
    assert min(feature_rows)[-3:] == pytest.approx((4 / 12, 4 / 13, 3.5))


def test_sorting_list_features_needs_no_shuffle_after_explode(spark, many_genres):
    lists = frame(spark, USER_LISTS_SCHEMA, (1, [3, 9], [0.9, 0.1]), (2, [1], [0.5]))
    plan = get_executed_plan(
        many_genres.transform_lists(lists, in_user_ranges=True).orderBy(USER_MOVIE_KEY)
    )
    assert "Exchange" not in plan.partition("Generate posexplode")[0]


def test_positives_keep_candidate_score_and_are_never_sampled_as_negatives(spark):
    candidates = frame(
        spark, SCORED_SCHEMA, *((1, movie, movie / 10) for movie in range(6))
    )
    positives = frame(spark, PAIRS_SCHEMA, (1, 2), (2, 2))
    labeled = label_sample(candidates, positives, per_positive=2).collect()
    assert sorted(row[:3] for row in labeled if row.label) == [(1, 2, 0.2), (2, 2, 1.0)]
    assert (
        len({row.movie_id for row in labeled if not row.label} - {2})
        == len(labeled) - 2
        == 4
    )
    assert label_sample(candidates, positives, per_positive=9).count() == 7
    assert sample_negatives(candidates, 0).count() == 6
    with pytest.raises(ValueError, match="per_positive"):
        sample_negatives(candidates, 2, per_positive=0)


def test_logistic_fit_handles_separable_constant_and_large_scale_features(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=400)
    train_pdf = pd.DataFrame(
        {"label": labels, "leak": 5.0 * labels, "dead": 2.0, "count": rng.random(400)}
    )
    train_pdf.loc[:100, "count"] = 1e11
    expected, _ = _fit_reference_logistic_regression(
        train_pdf, ["leak", "dead", "count"]
    )
    ranker = LogisticRanker.fit(
        spark.createDataFrame(train_pdf), features=["leak", "dead", "count"]
    )
    assert np.allclose(
        ranker.score(spark.createDataFrame(train_pdf)).toPandas().score,
        expected.score,
        atol=1e-6,
    )


def test_logistic_fit_converges_with_correctly_classified_outlier(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=400)
    train_pdf = pd.DataFrame({"label": labels, "signal": labels + rng.normal(size=400)})
    _, weights = _fit_reference_logistic_regression(train_pdf, ["signal"])
    with_outlier = pd.concat(
        [train_pdf, pd.DataFrame({"label": [1], "signal": [1e15]})]
    )
    ranker = LogisticRanker.fit(
        spark.createDataFrame(with_outlier), features=["signal"]
    )
    assert [ranker.coefficients["signal"], ranker.intercept] == pytest.approx(
        weights, abs=1e-4
    )


def test_boosted_score_depends_only_on_tree_predictions(spark):
    features = "least(id / 100, 1) AS candidate_score", *(
        f"1D AS {name}" for name in FEATURES[1:]
    )
    train_df = spark.range(200).selectExpr("int(id >= 100) AS label", *features)
    assert (
        BoostedRanker.fit(train_df, max_iter=2)
        .score(train_df)
        .toPandas()
        .score.nunique()
        == 2
    )


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_ranker_fit_on_few_rows_preserves_scores_after_save_and_load(
    spark, examples, tmp_path, model_type
):
    train_df = spark.createDataFrame(
        examples.sort_values(USER_MOVIE_KEY).groupby("label").head(2)
    )
    ranker = fit_ranker(train_df, model_type, max_iter=5)
    ranker.save(spark, str(tmp_path))
    scores = rows(ranker.score(train_df), *USER_MOVIE_KEY, "score")
    assert all(0 < score < 1 for *_, score in scores)
    assert (
        rows(
            load_ranker(spark, str(tmp_path)).score(train_df), *USER_MOVIE_KEY, "score"
        )
        == scores
    )


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_ranker_requires_positive_and_negative_labels(spark, examples, model_type):
    positives = spark.createDataFrame(examples.query("label == 1").head(5))
    with pytest.raises(InvalidDataError, match="both labels"):
        fit_ranker(positives, model_type)
    with pytest.raises(InvalidDataError, match="missing required columns: label"):
        fit_ranker(positives.drop("label"), model_type)
