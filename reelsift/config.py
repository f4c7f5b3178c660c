"""Configuration for the training job."""

from dataclasses import MISSING, dataclass, fields

from reelsift.operators.evaluation import K_VALUES, largest_k
from reelsift.operators.ranking import LogisticRanker, get_ranker_class
from reelsift.operators.retrieval.bpr import BprRetriever
from reelsift.operators.retrieval.hybrid import HybridRetriever
from reelsift.operators.retrieval.popularity import PopularityRetriever
from reelsift.operators.retrieval.similarity import SimilarityRetriever
from reelsift.operators.retrieval.svd import SvdRetriever
from reelsift.schema import MIN_LIKED_RATING, MIN_RATING, SEED, require_positive

_COUNT_FIELDS = (
    "test_interactions_per_user",
    "min_train_interactions_per_user",
    "num_candidates",
    "num_similar_items",
    "num_factors",
    "bpr_factors",
    "bpr_epochs",
    "bpr_samples_per_epoch",
    "negative_samples_per_positive",
    "max_iter",
)


@dataclass(frozen=True, kw_only=True)
class ModelSettings:
    """Model hyperparameters, validated on construction to fail fast before any data is read."""

    # Field names match the keys in the configuration file.
    random_seed: int = SEED
    min_rating: float = MIN_RATING
    positive_rating_threshold: float = MIN_LIKED_RATING
    test_interactions_per_user: int = 1
    min_train_interactions_per_user: int = 2
    num_candidates: int = 500
    num_similar_items: int = 100
    num_factors: int = 64
    bpr_factors: int = 48
    bpr_epochs: int = 8
    bpr_samples_per_epoch: int = 40_000
    popularity_weight: float = 0.20
    similarity_weight: float = 0.55
    matrix_factorization_weight: float = 0.15
    bpr_weight: float = 0.10
    negative_samples_per_positive: int = 4
    model_type: str = LogisticRanker.model_type
    max_iter: int = 1000
    k_values: tuple[int, ...] = K_VALUES

    def __post_init__(self):
        require_positive(**{name: getattr(self, name) for name in _COUNT_FIELDS})
        largest_k(self.k_values)
        get_ranker_class(self.model_type)
        self.retriever()

    def retriever(self) -> HybridRetriever:
        """Build a weighted hybrid of the four built-in retrievers from these settings."""
        bpr_retriever = BprRetriever(
            factors=self.bpr_factors,
            epochs=self.bpr_epochs,
            min_samples=self.bpr_samples_per_epoch,
            liked_rating=self.positive_rating_threshold,
            seed=self.random_seed,
        )
        weights = {
            PopularityRetriever(): self.popularity_weight,
            SimilarityRetriever(self.num_similar_items): self.similarity_weight,
            SvdRetriever(
                self.num_factors, self.random_seed
            ): self.matrix_factorization_weight,
            bpr_retriever: self.bpr_weight,
        }
        return HybridRetriever(tuple(weights), tuple(weights.values()))


@dataclass(frozen=True)
class TrainingConfig(ModelSettings):
    """Model settings and job paths. If ``strict`` is false, invalid CSV files and lines are skipped."""

    ratings_path: str
    movies_path: str
    output_dir: str
    strict: bool = True
    project_name: str = "reelsift"

    @classmethod
    def from_dict(cls, raw_config: dict) -> "TrainingConfig":
        """Build a config from parsed JSON. Keys may be grouped into arbitrarily named sections.

        Instead of the two input paths, ``raw_dir`` may point to a directory containing ``ratings_filename``
        and ``movies_filename``. ``processed_dir`` is ignored: cleaned tables are written to ``output_dir``.
        """
        settings = {}
        for key, value in raw_config.items():
            settings.update(value if isinstance(value, dict) else {key: value})
        settings.pop("processed_dir", None)
        if raw_dir := settings.pop("raw_dir", None):
            for table in ("ratings", "movies"):
                file_name = settings.pop(f"{table}_filename", f"{table}.csv")
                settings.setdefault(f"{table}_path", f"{raw_dir}/{file_name}")

        if unknown := sorted(set(settings) - {field.name for field in fields(cls)}):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        required = [field.name for field in fields(cls) if field.default is MISSING]
        if missing := [name for name in required if name not in settings]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        return cls(
            **{**settings, "k_values": tuple(settings.get("k_values", K_VALUES))}
        )
