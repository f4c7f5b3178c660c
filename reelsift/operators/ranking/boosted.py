"""Gradient-boosted trees on Spark ML, grown level by level over binned features."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr

from reelsift.functions.hashing import seeded_uniform
from reelsift.operators.features import FEATURES
from reelsift.operators.ranking.base import (
    TRAINING_TABLE_DESCRIPTION,
    RANKER_FILE,
    check_labels,
)
from reelsift.scaling.sizes import ensure_size_stats
from reelsift.schema import SEED, require_columns, require_positive
from reelsift.session import task_count
from reelsift.storage.files import write_json
from reelsift.storage.models import require_model
from reelsift.storage.scratch import scratch_scope

_TREE_SETTINGS = {
    "stepSize": 0.05,
    # A depth of 5 gives at most 32 leaves.
    "maxDepth": 5,
    "maxBins": 255,
    "minInstancesPerNode": 20,
    # Prevent rounding errors from splitting pure nodes, which costs a pass over the data per level.
    "minInfoGain": 1e-9,
}


@dataclass(frozen=True)
class BoostedRanker:
    """Gradient-boosted tree ranker. If one feature leaks the label, the trees learn nothing from the others."""

    model_type: ClassVar[str] = "hist_gradient_boosting"

    trees: GBTClassificationModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_iter: int = 1000,
        seed: int = SEED,
        held_back_share: float = 0.1,
        validation_tol: float = 0.001,
    ) -> "BoostedRanker":
        """Fit up to ``max_iter`` trees, holding out the fraction ``held_back_share`` of the examples for validation.

        Boosting stops early when a tree's relative improvement in validation loss is below ``validation_tol``.
        """
        require_positive(max_iter=max_iter, held_back_share=held_back_share)
        require_columns(examples, ["label", *FEATURES], TRAINING_TABLE_DESCRIPTION)
        classifier = GBTClassifier(
            maxIter=max_iter,
            seed=seed,
            validationIndicatorCol="held_back",
            validationTol=validation_tol,
            **_TREE_SETTINGS,
        )
        with scratch_scope():
            train_df = _prepare_training_rows(
                ensure_size_stats(examples), held_back_share, seed
            )
            # Limit the task count: each tree takes ten stages, and Spark tracks every task of its last 1,000 stages.
            return cls(
                classifier.fit(train_df.coalesce(task_count(train_df.sparkSession)))
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1."""
        # Spark's raw prediction is half the log odds.
        log_odds = 2 * vector_to_array(col("rawPrediction"))[1]
        probability = 1 / (1 + exp(-log_odds))
        return self.trees.transform(_with_feature_vector(df)).select(
            *df.columns, probability.alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.save(f"{folder}/trees")
        write_json(spark, f"{folder}/{RANKER_FILE}", {"model_type": self.model_type})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedRanker":
        return cls(GBTClassificationModel.load(require_model(spark, f"{folder}/trees")))


def _prepare_training_rows(
    examples: DataFrame, validation_fraction: float, seed: int
) -> DataFrame:
    """Validate the labels, assemble the feature vectors and flag a random validation split.

    To keep both splits non-empty, the lowest random value goes to validation and the highest to training.
    """
    rand = seeded_uniform(seed, "early stopping", "label", *FEATURES)
    counts = (
        count_if(expr(condition)) for condition in ("true", "label = 0", "label = 1")
    )
    *counts, min_rand, max_rand = examples.agg(
        *counts, F.min(rand), F.max(rand)
    ).first()
    check_labels(*counts)
    is_validation = (rand <= max(validation_fraction, min_rand)) & (rand < max_rand)
    return _with_feature_vector(examples).select(
        "label", "features", is_validation.alias("held_back")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))
