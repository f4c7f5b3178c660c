"""Second-stage ranking: models that predict from a candidate's features the probability that it is liked."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.ranking.base import RANKER_FILE
from reelsift.operators.ranking.boosted import BoostedRanker
from reelsift.operators.ranking.logistic import LogisticRanker
from reelsift.schema import SEED
from reelsift.storage.files import read_json
from reelsift.storage.models import require_model

Ranker = LogisticRanker | BoostedRanker

_RANKERS = {ranker.model_type: ranker for ranker in (LogisticRanker, BoostedRanker)}


def get_ranker_class(model_type: str) -> type[Ranker]:
    """Return the ranker class for ``model_type``, or raise ValueError if it is unknown."""
    if model_type not in _RANKERS:
        raise ValueError(
            f"unknown ranker type {model_type!r}; choose from {sorted(_RANKERS)}"
        )
    return _RANKERS[model_type]


def fit_ranker(
    examples: DataFrame,
    model_type: str = LogisticRanker.model_type,
    max_iter: int = 1000,
    seed: int = SEED,
) -> Ranker:
    """Fit a ranker of the given type on a DataFrame with the nine feature columns and ``label``."""
    if get_ranker_class(model_type) is BoostedRanker:
        return BoostedRanker.fit(examples, max_iter, seed)
    return LogisticRanker.fit(examples, max_iter)


def load_ranker(spark: SparkSession, folder: str) -> Ranker:
    """Load the ranker saved in ``folder``, reading its type from the metadata."""
    metadata = read_json(spark, require_model(spark, f"{folder}/{RANKER_FILE}"))
    return get_ranker_class(metadata["model_type"]).load(spark, folder)
