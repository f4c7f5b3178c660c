"""Logistic regression on unscaled features, fitted by Newton's method.

The objective is the summed log loss plus an L2 penalty of half the squared coefficients; the intercept
is not regularized. With so few features, a pass over the data costs the same whether it returns a
gradient or the full Hessian. Newton's method converges in about ten passes, whereas L-BFGS needs
hundreds because the count and ratio features have such different scales.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from reelsift.operators.features import FEATURES
from reelsift.operators.ranking.base import (
    TRAINING_TABLE_DESCRIPTION,
    RANKER_FILE,
    check_labels,
)
from reelsift.scaling.matrix_sums import (
    PARTIAL_SUM_SCHEMA,
    collect_sums,
    emit_partial_sum,
)
from reelsift.schema import InvalidDataError, require_columns, require_positive
from reelsift.session import task_count
from reelsift.storage.files import read_json, write_json
from reelsift.storage.scratch import materialize, scratch_scope

# All these multiples of the Newton step are evaluated in one pass, so the line search needs no extra pass.
_STEP_SIZES = np.array([0.25, 1.0, 2.0, 4.0])
_MIN_STEP_SIZE = 1e-12
# Convergence threshold for the next step's predicted decrease, relative to the objective.
_TOLERANCE = 1e-10
# Objectives within this factor of each other are treated as equal.
_ROUNDING_FACTOR = 1 + 1e-12
_BLOCK_SCHEMA = "examples binary, total bigint, negatives bigint, positives bigint"


class _OptimizerState(NamedTuple):
    objective: float
    loss: float
    weights: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True)
class LogisticRanker:
    """Logistic regression ranker. Scoring is one column expression, with no Python UDF or Spark ML model."""

    model_type: ClassVar[str] = "logistic_regression"

    intercept: float
    coefficients: dict[str, float]
    train_log_loss: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_iter: int = 1000,
        features: Sequence[str] = FEATURES,
    ) -> "LogisticRanker":
        """Fit the model by materializing the examples once as matrix blocks and scanning those per iteration."""
        require_positive(max_iter=max_iter)
        require_columns(examples, ["label", *features], TRAINING_TABLE_DESCRIPTION)
        train_df = examples.selectExpr(
            *(f"double({name})" for name in ("label", *features))
        )
        with scratch_scope():
            blocks = materialize(train_df.mapInArrow(_as_blocks, _BLOCK_SCHEMA))
            row_count, negatives, positives = blocks.groupBy().sum().fillna(0).first()
            check_labels(row_count, negatives, positives)
            initial_weights = np.append(
                np.zeros(len(features)), math.log(positives / negatives)
            )
            optimum = _minimize(blocks.select("examples"), initial_weights, max_iter)
        *coefficients, intercept = optimum.weights.tolist()
        return cls(
            intercept, dict(zip(features, coefficients)), optimum.loss / row_count
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1."""
        terms = (col(name) * value for name, value in sorted(self.coefficients.items()))
        return df.withColumn("score", 1 / (1 + exp(-sum(terms, lit(self.intercept)))))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each feature's coefficient, on the original feature scale."""
        terms = {"intercept": self.intercept, **self.coefficients}
        return spark.createDataFrame(
            pa.table({"term": [*terms], "coefficient": [*terms.values()]})
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {"model_type": self.model_type, "model": asdict(self)}
        write_json(spark, f"{folder}/{RANKER_FILE}", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticRanker":
        return cls(**read_json(spark, f"{folder}/{RANKER_FILE}")["model"])


def _as_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as one matrix, so later passes avoid per-row overhead.

    Each column holds an example's features and a 1 for the intercept, negated if the label is 0.
    """
    for batch in batches:
        labels, *features = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        signed_features = np.vstack([*features, np.ones(len(labels))]) * (
            2 * labels - 1
        )
        counts = {
            "negatives": [np.sum(labels == 0)],
            "positives": [np.sum(labels == 1)],
        }
        yield pa.record_batch(
            {"examples": [signed_features.tobytes()], "total": [len(labels)], **counts}
        )


def _minimize(
    blocks: DataFrame, initial_weights: np.ndarray, max_iter: int
) -> _OptimizerState:
    """Take Newton steps until the predicted decrease is negligible and the Hessian is stable.

    A single outlier can dominate the Hessian and mask the remaining improvement. The fit then looks
    converged, but each step reduces the outlier's contribution until the other examples dominate again.
    """
    state = _select_best_trial(blocks, initial_weights[None])
    step_scale = 1.0
    hessian_stable = False
    if not np.isfinite(state.hessian).all():
        raise InvalidDataError("the ranker's features must be finite numbers")
    for _ in range(max_iter):
        step = _newton_step(state)
        predicted_decrease = -state.gradient @ step / 2
        if (
            hessian_stable and predicted_decrease < _TOLERANCE * state.objective
        ) or step_scale < _MIN_STEP_SIZE:
            break
        trial = _select_best_trial(
            blocks, state.weights + np.outer(step_scale * _STEP_SIZES, step)
        )
        if trial.objective <= state.objective * _ROUNDING_FACTOR:
            hessian_stable = np.allclose(
                np.diag(trial.hessian), np.diag(state.hessian), rtol=0.1
            )
            state, step_scale = trial, 1.0
        else:
            step_scale /= 32
    return state


def _newton_step(state: _OptimizerState) -> np.ndarray:
    """Solve for the Newton step, scaling the Hessian to a unit diagonal to cancel out feature scales."""
    scale = 1 / np.sqrt(np.diag(state.hessian))
    return (
        -scale
        * np.linalg.lstsq(
            state.hessian * np.outer(scale, scale), scale * state.gradient
        )[0]
    )


def _select_best_trial(blocks: DataFrame, trials: np.ndarray) -> _OptimizerState:
    """Evaluate several weight vectors (intercept last) in one pass and return the best. Ties go to the last."""
    dim = trials.shape[1]
    num_tasks = task_count(blocks.sparkSession)

    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            block.as_buffer() for batch in batches for block in batch["examples"]
        )
        return emit_partial_sum(
            _compute_loss_and_derivatives(np.frombuffer(b).reshape(dim, -1), trials)
            for b in buffers
        )

    partial_sums = blocks.coalesce(num_tasks).mapInArrow(
        evaluate_partition, PARTIAL_SUM_SCHEMA
    )
    _, sums = collect_sums(partial_sums, num_tasks, len(trials), 1 + dim + dim**2)
    penalty_mask = np.append(np.ones(dim - 1), 0.0)
    states = [
        _OptimizerState(
            objective=total[0] + penalty_mask @ weights**2 / 2,
            loss=float(total[0]),
            weights=weights,
            gradient=total[1 : 1 + dim] + penalty_mask * weights,
            hessian=total[1 + dim :].reshape(dim, dim) + np.diag(penalty_mask),
        )
        for weights, total in zip(trials, sums)
    ]
    tie_threshold = min(state.objective for state in states) * _ROUNDING_FACTOR
    return min(reversed(states), key=lambda state: max(state.objective, tie_threshold))


def _compute_loss_and_derivatives(
    signed_features: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return one row per trial with the block's log loss, gradient and flattened Hessian."""
    sums = []
    for margin in trials @ signed_features:
        odds = np.exp(-np.abs(margin))
        loss = np.log1p(odds).sum() - np.minimum(margin, 0).sum()
        error_prob = np.where(margin > 0, odds, 1.0) / (1 + odds)
        hessian = (signed_features * (odds / (1 + odds) ** 2)) @ signed_features.T
        sums.append(
            np.concatenate([[loss], -(signed_features @ error_prob), hessian.ravel()])
        )
    return np.array(sums)
