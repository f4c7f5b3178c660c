"""Hybrid retrieval: combine several retrievers by a weighted sum of their normalized scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from reelsift.operators.interactions import TrainingData
from reelsift.operators.retrieval.joint_search import blend_searches, fits_in_one_task
from reelsift.operators.retrieval.lists import USER_LISTS_SCHEMA, merge_lists
from reelsift.operators.retrieval.popularity import PopularityModel
from reelsift.operators.retrieval.similarity import SimilarityModel
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.scaling.ordering import repartition_for_compute
from reelsift.schema import MissingModelError, require_positive
from reelsift.session import run_concurrently
from reelsift.storage.files import read_json, write_json
from reelsift.storage.models import Model, require_model

_BUILT_IN_MODELS = (PopularityModel, SimilarityModel, FactorModel)


class RetrievalModel(Model, Protocol):
    """A fitted retriever. A dataclass of DataFrames can inherit ``save`` and ``load`` from TableModel."""

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        """Return up to ``count`` candidates per user, excluding those already in the user's ``movie_ids``."""


# Custom retrieval model classes, needed to load saved models that are not built in.
Plugins = Sequence[type[RetrievalModel]]


class Retriever(Protocol):
    """An unfitted retriever. Any object with a matching ``fit`` method can be used in a hybrid.

    It may also implement ``plan(data)``, which returns the model with its tables not yet materialized, so
    a job that saves the model writes them only once.
    """

    def fit(self, data: TrainingData) -> RetrievalModel: ...


def check_weights(retrievers: Sequence, weights: Sequence[float]) -> None:
    """Raise ValueError unless there is at least one retriever and each has one finite, non-negative weight."""
    if len(retrievers) != len(weights):
        raise ValueError(
            f"{len(retrievers)} retrievers need as many weights, not {len(weights)}"
        )
    if not retrievers:
        raise ValueError("a hybrid needs at least one retriever")
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            f"weights must be finite and non-negative, not {list(weights)}"
        )


def blend(
    candidate_lists: DataFrame, weights: Sequence[float], count: int
) -> DataFrame:
    """Merge candidate lists by weighted score, using each list's ``source_no`` to index ``weights``.

    Scores are min-max normalized per source across all input users, so a user's result depends on
    the other users in the batch. A source with weight 0 contributes neither scores nor movies.
    """
    require_positive(count=count)
    weight = get(lit(list(map(float, weights))), "source_no")
    by_user = repartition_for_compute(candidate_lists.filter(weight > 0), "user_id")
    # Reference every column so that the range aggregation reuses the same shuffle as the merge. The
    # lists are then computed once without being materialized.
    scores = when(size("movie_ids") > 0, col("scores"))
    ranges = by_user.groupBy("source_no").agg(
        array(F.min(array_min(scores)), F.max(array_max(scores)), weight).alias("scale")
    )
    scales = ranges.agg(
        map_from_entries(collect_list(struct("source_no", "scale")))
    ).scalar()
    return merge_lists(by_user, count, scale=scales[col("source_no")])


def union_candidate_lists(
    models: Sequence[RetrievalModel], audience: DataFrame, count: int
) -> DataFrame:
    """Union the candidate lists of all models, tagged with ``source_no`` for ``blend``."""
    spark = audience.sparkSession
    candidate_lists = run_concurrently(
        spark, *(partial(model.lists, audience, count) for model in models)
    )
    tagged_lists = (
        df.select("user_id", "movie_ids", "scores", lit(index).alias("source_no"))
        for index, df in enumerate(
            candidate_lists or [spark.createDataFrame([], USER_LISTS_SCHEMA)]
        )
    )
    return reduce(DataFrame.union, tagged_lists)


@dataclass(frozen=True)
class HybridModel:
    """An ensemble of fitted retrievers, with one weight per model."""

    models: Sequence[RetrievalModel]
    weights: Sequence[float]

    def lists(self, audience: DataFrame, count: int) -> DataFrame:
        """Blend the top ``count`` candidates from each model.

        If all active models are built in and fit in one task, they are searched together and no list is shuffled.
        Otherwise each model scans ``audience`` separately, and the lists are shuffled by user.
        """
        require_positive(count=count)
        active = [
            (model, weight)
            for model, weight in zip(self.models, self.weights)
            if weight > 0
        ]
        if active and all(type(model) in _BUILT_IN_MODELS for model, _ in active):
            searches = [model.search(count) for model, _ in active]
            if fits_in_one_task(searches):
                return blend_searches(
                    searches, [weight for _, weight in active], audience, count
                )
        return blend(
            union_candidate_lists(self.models, audience, count),
            self.weights or [0.0],
            count,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_fns = (
            partial(model.save, spark, f"{folder}/{index}")
            for index, model in enumerate(self.models)
        )
        run_concurrently(spark, *save_fns)
        self.save_members_list(spark, folder)

    def save_members_list(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest. Call this after each model has been saved in ``folder`` under its index."""
        class_names = [type(model).__name__ for model in self.models]
        write_json(
            spark,
            f"{folder}/hybrid.json",
            {"kinds": class_names, "weights": list(self.weights)},
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, plugins: Plugins = ()
    ) -> "HybridModel":
        """Load a saved hybrid. Raise MissingModelError listing any classes neither built in nor in ``plugins``."""
        manifest = read_json(spark, require_model(spark, f"{folder}/hybrid.json"))
        registry = {
            model_cls.__name__: model_cls for model_cls in (*_BUILT_IN_MODELS, *plugins)
        }
        if unknown := sorted(set(manifest["kinds"]) - set(registry)):
            raise MissingModelError(
                f"pass {', '.join(unknown)} as plugins to load {folder}"
            )
        load_fns = (
            partial(registry[class_name].load, spark, f"{folder}/{index}")
            for index, class_name in enumerate(manifest["kinds"])
        )
        return cls(run_concurrently(spark, *load_fns), manifest["weights"])


@dataclass(frozen=True)
class HybridRetriever:
    """An ensemble of retrievers, with one weight per retriever. Weights need not sum to 1."""

    retrievers: Sequence[Retriever]
    weights: Sequence[float]

    def __post_init__(self):
        check_weights(self.retrievers, self.weights)

    def fit(self, data: TrainingData) -> HybridModel:
        """Fit the retrievers concurrently, skipping those with weight 0."""
        retrievers, weights = self._used()
        fit_fns = (partial(retriever.fit, data) for retriever in retrievers)
        return HybridModel(
            run_concurrently(data.histories.sparkSession, *fit_fns), weights
        )

    def fit_into(self, data: TrainingData, folder: str) -> None:
        """Fit and save each retriever concurrently, without waiting for the others or writing any table twice."""
        spark, (retrievers, weights) = data.histories.sparkSession, self._used()

        def fit_and_save(index: int, retriever: Retriever) -> RetrievalModel:
            model = getattr(retriever, "plan", retriever.fit)(data)
            model.save(spark, f"{folder}/{index}")
            return model

        models = run_concurrently(
            spark, *(partial(fit_and_save, *member) for member in enumerate(retrievers))
        )
        HybridModel(models, weights).save_members_list(spark, folder)

    def _used(self) -> tuple[list[Retriever], list[float]]:
        return list(compress(self.retrievers, self.weights)), [
            weight for weight in self.weights if weight
        ]
