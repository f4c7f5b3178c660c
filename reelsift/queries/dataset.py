"""Input table loading and preprocessing shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.cleaning import clean_movies, clean_ratings
from reelsift.operators.features import FeatureModel
from reelsift.operators.interactions import get_liked_pairs
from reelsift.operators.retrieval.vectors import FactorModel, filter_valid_vectors
from reelsift.operators.splitting import Split, build_split_table, temporal_split
from reelsift.queries.defaults import IMPORTED_VECTOR_WIDTH
from reelsift.storage.files import require_path
from reelsift.storage.scratch import materialize, scratch_folder


class Dataset:
    """A directory of input tables, each stored as a ``NAME.parquet`` file or subdirectory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            require_path(self.spark, self.path(name))
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    def clean(self, name: str = "ratings") -> DataFrame:
        """Return the cleaned events from the raw ratings table ``name``."""
        return clean_ratings(self[name], self["movies"])

    @cached_property
    def catalog(self) -> DataFrame:
        """The cleaned movie catalog."""
        return clean_movies(self["movies"])

    @cached_property
    def split(self) -> Split:
        """The lazy train/test split, for queries that scan just one of the two sets once."""
        return temporal_split(self.clean())

    @cached_property
    def stored_split(self) -> Split:
        """The materialized train/test split, for queries that scan it repeatedly."""
        return Split.from_rows(materialize(build_split_table(self.clean())))

    @cached_property
    def relevant(self) -> DataFrame:
        """Materialized liked user-movie pairs from the test set, for queries that need no training data."""
        return materialize(get_liked_pairs(self.split.test))

    @cached_property
    def features(self) -> FeatureModel:
        """The materialized feature model, fitted on the training ratings."""
        return FeatureModel.fit(self.stored_split.train, self.catalog).materialized()

    @cached_property
    def imported_vectors(self) -> FactorModel:
        """The valid user and movie vectors from an external model."""
        vector_tables = (self[name] for name in ("user_vectors", "movie_vectors"))
        return FactorModel(
            *(filter_valid_vectors(df, IMPORTED_VECTOR_WIDTH) for df in vector_tables)
        )


def resolve_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else scratch_folder(spark, "output")
