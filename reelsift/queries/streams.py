"""Queries that backfill a streaming job from a source table and return its output table.

Rerunning a query with the same ``output_dir`` resumes its stream and reuses the original model.
"""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.feeds import top_k_per_retriever
from reelsift.plans import views
from reelsift.plans.reranking import Reranker
from reelsift.plans.serving import PopularityService
from reelsift.plans.upserts import RatingLedger
from reelsift.queries.dataset import Dataset, resolve_output_dir
from reelsift.queries.defaults import NUM_RECOMMENDATIONS
from reelsift.queries.ranking import train_feed_reranker
from reelsift.queries.retrieval import train_popularity_service
from reelsift.schema import EVENT_KEY
from reelsift.storage.models import has_model, load_model
from reelsift.storage.scratch import materialize
from reelsift.streaming.candidates import (
    RecommendationResponses,
    TopKCandidates,
    ScoredCandidates,
)
from reelsift.streaming.ratings import build_ratings_stream_writer
from reelsift.streaming.runner import replay_as_stream, run_available_now


def stream_clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert clean ratings from the stream, applying corrections and ignoring duplicates."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return (
        _run_ratings_stream(data, "new_ratings", folder)
        .read()
        .select(*EVENT_KEY, "rating", "row_no")
    )


def stream_popularity_scores(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update movie popularity scores as ratings arrive."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    scores = views.PopularityScores(spark, f"{folder}/popularity")
    _run_ratings_stream(data, "ratings", folder, scores)
    return scores.read().drop("bands")


def stream_weekly_popularity(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Maintain the 10 most popular movies per event-time week, accounting for late-arriving ratings."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    weekly_rankings = views.WeeklyCharts(
        spark, f"{folder}/weekly_charts", NUM_RECOMMENDATIONS
    )
    _run_ratings_stream(data, "ratings", folder, weekly_rankings)
    return weekly_rankings.read()


def stream_user_genre_affinity(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update each user's genre affinities from the ratings stream."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    genres = materialize(data.catalog.select("movie_id", "genre_list"))
    affinities = views.GenreAffinities(spark, f"{folder}/affinities", genres)
    _run_ratings_stream(data, "new_ratings", folder, affinities)
    return affinities.read().drop("bands")


def stream_holdout(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Maintain each user's held-out rating and eligibility as ratings arrive out of order."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    holdout = views.Holdout(spark, f"{folder}/holdout")
    _run_ratings_stream(data, "ratings", folder, holdout)
    return holdout.eligible()


def stream_hit_monitor(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Track each external retriever's daily top-10 hit rate against new positive ratings."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    feed = data["candidate_feed"]
    top_k, retrievers = map(
        materialize,
        (
            top_k_per_retriever(feed, NUM_RECOMMENDATIONS),
            feed.select("retriever").distinct(),
        ),
    )
    monitor = views.DailyHits(spark, f"{folder}/daily_hits", top_k, retrievers)
    _run_ratings_stream(data, "new_ratings", folder, monitor, any_movie=True)
    return monitor.days_with_likes()


def stream_top_k(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Maintain the top 10 per user and retriever as scored candidates arrive."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    top_k = TopKCandidates(spark, f"{folder}/lists")
    run_available_now(
        top_k.follow(_replay_table(data, "candidate_feed", folder), NUM_RECOMMENDATIONS)
    )
    return top_k.read()


def stream_score_candidates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Score streaming candidates with a saved reranker, training it first if none exists."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    if not has_model(spark, f"{folder}/model"):
        train_feed_reranker(data, f"{folder}/model")
    reranker = load_model(spark, Reranker, f"{folder}/model")
    scored_candidates = ScoredCandidates(spark, f"{folder}/scores")
    run_available_now(
        scored_candidates.follow(
            _replay_table(data, "candidate_feed", folder), reranker
        )
    )
    return scored_candidates.read()


def stream_recommend_requests(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Serve each request exactly once with the top 10 movies from a saved popularity model."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    if not has_model(spark, f"{folder}/model"):
        train_popularity_service(data, f"{folder}/model")
    service = load_model(spark, PopularityService, f"{folder}/model")
    responses = RecommendationResponses(spark, f"{folder}/answers")
    run_available_now(
        responses.follow(
            _replay_table(data, "user_requests", folder), service, NUM_RECOMMENDATIONS
        )
    )
    return responses.read()


def _replay_table(data: Dataset, table: str, folder: str) -> DataFrame:
    return replay_as_stream(data.spark, data.path(table), f"{folder}/replay")


def _run_ratings_stream(
    data: Dataset,
    table: str,
    folder: str,
    *downstream_views: views.MaterializedView,
    any_movie: bool = False,
) -> RatingLedger:
    ledger = RatingLedger(data.spark, f"{folder}/ratings")
    movies = None if any_movie else data["movies"]
    run_available_now(
        build_ratings_stream_writer(
            _replay_table(data, table, folder), ledger, movies, downstream_views
        )
    )
    return ledger
