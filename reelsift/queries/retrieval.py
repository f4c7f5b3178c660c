"""Queries that fit retrieval models and generate candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelsift.functions.scores import round_score
from reelsift.operators.cleaning import clean_ratings
from reelsift.operators.interactions import TrainingData, distinct_users
from reelsift.operators.neighbors import (
    find_nearest_neighbors,
    find_approximate_neighbors,
)
from reelsift.operators.retrieval.bpr import BprRetriever
from reelsift.operators.retrieval.hybrid import HybridModel, HybridRetriever
from reelsift.operators.retrieval.lists import explode_lists
from reelsift.operators.retrieval.popularity import (
    PopularityRetriever,
    rank_by_popularity,
)
from reelsift.operators.retrieval.probing import CellIndex
from reelsift.operators.retrieval.similarity import SimilarityRetriever
from reelsift.operators.retrieval.svd import SvdRetriever
from reelsift.operators.retrieval.vectors import (
    FactorModel,
    retrieve_fold_in_candidates,
    filter_valid_vectors,
)
from reelsift.plans.continued_training import ContinuedTraining
from reelsift.plans.serving import FirstStage, PopularityService, deliver
from reelsift.queries.dataset import Dataset, resolve_output_dir
from reelsift.queries.defaults import (
    HYBRID_RETRIEVER,
    IMPORTED_VECTOR_WIDTH,
    NUM_NEIGHBORS,
    NUM_SERVING_CANDIDATES,
    NUM_RECOMMENDATIONS,
    NUM_TRAINING_CANDIDATES,
)
from reelsift.scaling.joins import join_lookup
from reelsift.session import run_concurrently
from reelsift.storage.models import publish_model
from reelsift.storage.scratch import materialize
from reelsift.storage.versions import VersionedFolder


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all movies in the training set by rating count and mean rating."""
    train = Dataset(spark, data_dir).split.train
    return rank_by_popularity(
        train.withColumns({"rating_count": lit(1), "rating_sum": train.rating})
    )


def popularity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most popular unseen movies for each user in the training set."""
    data = _load_training_data(spark, data_dir)
    return (
        PopularityRetriever()
        .fit(data)
        .recommend(data.histories, NUM_TRAINING_CANDIDATES)
        .drop("cold_start")
    )


def popularity_batch_recommend(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Serve the top 10 from a saved popularity model to each requested user, including cold-start users."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    service = train_popularity_service(data, f"{folder}/model")
    return deliver(
        service.recommend(data["user_requests"], NUM_RECOMMENDATIONS),
        f"{folder}/recommendations",
    ).rows


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 100 nearest neighbors by exact cosine similarity of their ratings."""
    return find_nearest_neighbors(
        _load_training_data(spark, data_dir).histories, NUM_NEIGHBORS
    )


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 100 approximate nearest neighbors, at a bounded cost regardless of its rating count."""
    neighbors = find_approximate_neighbors(
        _load_training_data(spark, data_dir).histories, NUM_NEIGHBORS
    )
    similarity = round_score(col("similarity")).alias("similarity")
    return neighbors.select("movie_id", "neighbor_id", "rank_no", similarity)


def item_similarity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 500 unseen movies per user from the neighbors of the movies they rated."""
    data = _load_training_data(spark, data_dir)
    return explode_lists(
        SimilarityRetriever(NUM_NEIGHBORS)
        .fit(data)
        .lists(data.histories, NUM_TRAINING_CANDIDATES)
    )


def svd_factors(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Fit a truncated SVD, save it for later scoring and return 64 latent factors per user and movie."""
    model = _fit_and_publish_factors(
        SvdRetriever(), _load_training_data(spark, data_dir), output_dir
    )
    return model.entities().drop("bias")


def svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singular value spectrum of the rating matrix, for choosing the number of latent factors."""
    return (
        SvdRetriever()
        .decompose(_load_training_data(spark, data_dir).histories)
        .spectrum()
    )


def svd_candidates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the top 500 unseen movies per user by the dot product of SVD factors."""
    return _factor_candidates(
        SvdRetriever(), _load_training_data(spark, data_dir), output_dir
    )


def bpr_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, positive movie, negative movie) triples used for BPR training."""
    return BprRetriever().triples(_load_training_data(spark, data_dir))


def bpr_factors(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Fit a BPR model, save it for later scoring and return its factors and biases."""
    return _fit_and_publish_factors(
        BprRetriever(), _load_training_data(spark, data_dir), output_dir
    ).entities()


def bpr_candidates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the top 500 unseen movies per user from the BPR model."""
    return _factor_candidates(
        BprRetriever(), _load_training_data(spark, data_dir), output_dir
    )


def bpr_continue_training(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fine-tune the imported vectors on the new ratings, in two runs of four epochs each."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    retriever = BprRetriever(factors=IMPORTED_VECTOR_WIDTH)
    training = ContinuedTraining(
        data.imported_vectors, data["new_ratings"], retriever, folder
    )
    training.run(stop_after=retriever.epochs // 2)
    # Each run resumes from the saved checkpoint, as a new process would.
    training.run()
    return (
        training.model().entities().withColumn("epochs_done", lit(training.epochs_done))
    )


def vector_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 unseen movies by exact dot product for each user with an imported vector."""
    data = Dataset(spark, data_dir)
    target_users = _get_target_users(data, "user_vectors")
    return explode_lists(
        data.imported_vectors.without_bias().lists(
            target_users, NUM_TRAINING_CANDIDATES
        )
    )


def vector_bias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unseen movies per requested user, scored with imported vectors and movie biases."""
    data = Dataset(spark, data_dir)
    return explode_lists(
        data.imported_vectors.lists(
            _get_target_users(data, "user_requests"), NUM_SERVING_CANDIDATES
        )
    )


def approx_vector_candidates(
    spark: SparkSession, data_dir: str, output_dir: str = "", probes: int | None = None
) -> DataFrame:
    """Return the approximate top 100 unseen movies per user, searching only ``probes`` cells of a saved index.

    By default, ``probes`` is tuned to reach 95% recall against exact search on a sample of 256 users.
    """
    data = Dataset(spark, data_dir)
    vectors = data.imported_vectors
    index, users = run_concurrently(
        spark,
        lambda: publish_model(
            spark, CellIndex.fit(vectors.movies), resolve_output_dir(spark, output_dir)
        ),
        lambda: materialize(
            vectors.with_vectors(_get_target_users(data, "user_vectors"))
        ),
    )
    return explode_lists(
        index.lists(
            users,
            NUM_SERVING_CANDIDATES,
            probes or index.probes_for(users, NUM_SERVING_CANDIDATES),
        )
    )


def fold_in_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for new users, based on their first ratings and the imported movie vectors."""
    data = Dataset(spark, data_dir)
    new_user_ratings = join_lookup(
        data["new_ratings"], distinct_users(data["ratings"]), "user_id", "left_anti"
    )
    events = materialize(clean_ratings(new_user_ratings))
    movie_vectors = filter_valid_vectors(data["movie_vectors"], IMPORTED_VECTOR_WIDTH)
    return explode_lists(
        retrieve_fold_in_candidates(events, movie_vectors, NUM_RECOMMENDATIONS)
    )


def hybrid_candidates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run the default first stage: fit and save all four retrievers, then merge to 500 candidates per user."""
    data = _load_training_data(spark, data_dir)
    with VersionedFolder(
        spark, resolve_output_dir(spark, output_dir)
    ).new_version() as folder:
        HYBRID_RETRIEVER.fit_into(data, folder)
    return explode_lists(
        HybridModel.load(spark, folder).lists(data.histories, NUM_TRAINING_CANDIDATES)
    ).drop("list_count")


def hybrid_popularity_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge popularity and item similarity results into 100 candidates per requested user."""
    first_stage = _fit_popularity_and_similarity(_load_training_data(spark, data_dir))
    users = Dataset(spark, data_dir)["user_requests"]
    return first_stage.candidates(users, NUM_SERVING_CANDIDATES).drop("list_count")


def hybrid_from_saved_state(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Publish a four-retriever hybrid using imported vectors and serve requested users from saved state only."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    base_stage = _fit_popularity_and_similarity(
        TrainingData.of(data.stored_split.train)
    )
    vectors = data.imported_vectors
    models = [*base_stage.retriever.models, vectors.without_bias(), vectors]
    first_stage = FirstStage(
        base_stage.data, HybridModel(models, HYBRID_RETRIEVER.weights)
    )
    candidates = publish_model(spark, first_stage, folder).candidates(
        data["user_requests"], NUM_SERVING_CANDIDATES
    )
    return candidates.withColumnRenamed("list_count", "retriever_count")


def train_popularity_service(data: Dataset, path: str) -> PopularityService:
    """Fit the popularity model and publish it to ``path`` along with its training data."""
    return publish_model(
        data.spark,
        PopularityService.fit(TrainingData.of(data.stored_split.train)),
        path,
    )


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.of(Dataset(spark, data_dir).split.train)


def _get_target_users(data: Dataset, table: str) -> DataFrame:
    return TrainingData.of(data.split.train).audience(data[table])


def _fit_popularity_and_similarity(data: TrainingData) -> FirstStage:
    return FirstStage(
        data,
        HybridRetriever(
            HYBRID_RETRIEVER.retrievers[:2], HYBRID_RETRIEVER.weights[:2]
        ).fit(data),
    )


def _fit_and_publish_factors(
    retriever: SvdRetriever | BprRetriever, data: TrainingData, output_dir: str
) -> FactorModel:
    spark = data.histories.sparkSession
    return publish_model(
        spark, retriever.plan(data), resolve_output_dir(spark, output_dir)
    )


def _factor_candidates(
    retriever: SvdRetriever | BprRetriever, data: TrainingData, output_dir: str
) -> DataFrame:
    candidates = _fit_and_publish_factors(retriever, data, output_dir).lists(
        data.histories, NUM_TRAINING_CANDIDATES
    )
    return explode_lists(candidates).withColumn("score", round_score(col("score")))
