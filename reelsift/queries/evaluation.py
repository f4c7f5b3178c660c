"""Queries that evaluate and tune retrievers against held-out ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelsift.operators.evaluation import (
    K_VALUES,
    largest_k,
    compute_mean_metrics,
    compute_user_metrics,
)
from reelsift.operators.feeds import top_k_per_retriever, filter_finite_scores
from reelsift.operators.interactions import TrainingData, get_liked_pairs
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.operators.retrieval.popularity import PopularityRetriever
from reelsift.operators.retrieval.similarity import SimilarityRetriever
from reelsift.operators.splitting import Split, build_split_table
from reelsift.plans import experiments
from reelsift.queries.dataset import Dataset, resolve_output_dir
from reelsift.queries.defaults import (
    FEED_WEIGHTS,
    HYBRID_RETRIEVER,
    HYBRID_NAMES,
    NUM_SERVING_CANDIDATES,
    NUM_RECOMMENDATIONS,
    NUM_TRAINING_CANDIDATES,
)
from reelsift.session import run_concurrently
from reelsift.sources.sinks import write_metric_rows, write_metrics
from reelsift.storage.scratch import materialize


def user_ranking_metrics(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = K_VALUES
) -> DataFrame:
    """Compute precision, recall, nDCG and hit rate per evaluated user, external retriever and cutoff."""
    dataset = Dataset(spark, data_dir)
    feed = dataset["candidate_feed"]
    ranked = top_k_per_retriever(feed, largest_k(k_values))
    return compute_user_metrics(
        ranked, dataset.relevant, feed.select("retriever"), k_values
    )


def evaluate_retrievers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    k_values: Sequence[int] = K_VALUES,
) -> DataFrame:
    """Compute mean top-k metrics and coverage per external retriever, and write them as JSON."""
    dataset = Dataset(spark, data_dir)
    feed = filter_finite_scores(dataset["candidate_feed"])
    ranked = top_k_per_retriever(feed, largest_k(k_values))
    metrics = materialize(
        compute_mean_metrics(
            ranked, dataset.relevant, k_values, by=["retriever"], offered=feed
        )
    )
    write_metric_rows(metrics, f"{resolve_output_dir(spark, output_dir)}/metrics")
    return metrics


def metrics_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external retriever by user history length to reveal cold-start weaknesses."""
    dataset = Dataset(spark, data_dir)
    feed = dataset["candidate_feed"]
    ranked = top_k_per_retriever(feed, NUM_RECOMMENDATIONS)
    retrievers = feed.select("retriever")
    return experiments.metrics_by_history(
        ranked, retrievers, dataset.stored_split, NUM_RECOMMENDATIONS
    )


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the external retrievers' hybrid weights in steps of 25%, reporting recall and nDCG."""
    dataset = Dataset(spark, data_dir)
    return experiments.sweep_weights(
        dataset["candidate_feed"], dataset.relevant, list(FEED_WEIGHTS)
    )


def popularity_baseline_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Evaluate the popularity baseline, which other models must beat, and write the metrics as JSON."""
    train_data, relevant = _load_train_and_test_sets(spark, data_dir)
    model = PopularityRetriever().fit(train_data)
    ranked, candidates = (
        model.recommend(train_data.histories, n)
        for n in (max(K_VALUES), NUM_TRAINING_CANDIDATES)
    )
    metrics = materialize(compute_mean_metrics(ranked, relevant, offered=candidates))
    write_metrics(metrics, f"{resolve_output_dir(spark, output_dir)}/metrics.json")
    return metrics


def evaluate_multi_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and evaluate the popularity baseline with five held-out ratings per user."""
    train_data, relevant = _load_train_and_test_sets(spark, data_dir, test_count=5)
    ranked = (
        PopularityRetriever()
        .fit(train_data)
        .recommend(train_data.histories, max(K_VALUES))
    )
    return compute_mean_metrics(ranked, relevant).drop("catalog_coverage")


def evaluate_on_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-similarity recommendations against movies users liked after the ratings export."""
    dataset = Dataset(spark, data_dir)
    export_cutoff = dataset["ratings"].agg(F.max("rated_at")).scalar()
    post_export_likes = get_liked_pairs(
        dataset.clean("new_ratings").filter(col("rated_at") > export_cutoff)
    )
    train_data, relevant = run_concurrently(
        spark,
        lambda: TrainingData.of(dataset.split.train),
        lambda: materialize(post_export_likes),
    )
    eval_histories = train_data.histories.join(
        relevant.select("user_id").distinct(), "user_id"
    )
    candidate_lists = materialize(
        SimilarityRetriever().fit(train_data).lists(eval_histories, max(K_VALUES))
    )
    metrics = compute_mean_metrics(explode_lists(candidate_lists), relevant).drop(
        "catalog_coverage"
    )
    return metrics.withColumn(
        "cold_users", col("evaluated_users") - candidate_lists.count()
    )


def candidate_recall_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate recall on liked held-out movies, the upper bound on any ranker's recall."""
    train_data, relevant = _load_train_and_test_sets(spark, data_dir)
    eval_histories = train_data.histories.join(relevant, "user_id", "left_semi")
    popularity_candidates, similarity_candidates = run_concurrently(
        spark,
        lambda: PopularityRetriever()
        .fit(train_data)
        .recommend(eval_histories, NUM_TRAINING_CANDIDATES),
        lambda: explode_lists(
            SimilarityRetriever()
            .fit(train_data)
            .lists(eval_histories, NUM_TRAINING_CANDIDATES)
        ),
    )
    ranked = {"popularity": popularity_candidates, "similarity": similarity_candidates}
    return experiments.recall_ceiling(
        ranked, relevant, (NUM_SERVING_CANDIDATES, NUM_TRAINING_CANDIDATES)
    )


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-similarity retrieval with 20, 50 and 100 neighbors per movie."""
    train_data, relevant = _load_train_and_test_sets(spark, data_dir)
    return experiments.sweep_neighbor_counts(
        train_data, relevant, (20, 50, 100), NUM_TRAINING_CANDIDATES
    )


def retriever_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four built-in retrievers and their hybrid to check whether the weights are justified."""
    train_data, relevant = _load_train_and_test_sets(spark, data_dir)
    k_values = (*K_VALUES, NUM_SERVING_CANDIDATES, NUM_TRAINING_CANDIDATES)
    return experiments.compare_retrievers(
        HYBRID_RETRIEVER.fit(train_data),
        HYBRID_NAMES,
        train_data.histories,
        relevant,
        k_values,
    )


def _load_train_and_test_sets(
    spark: SparkSession, data_dir: str, test_count: int = 1
) -> tuple[TrainingData, DataFrame]:
    """Return the training data and the liked user-movie pairs from the test set."""
    split = Split.from_rows(
        materialize(build_split_table(Dataset(spark, data_dir).clean(), test_count))
    )
    return TrainingData.of(split.train), get_liked_pairs(split.test)
