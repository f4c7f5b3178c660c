"""Persistence for fitted models.

Every model implements ``save(spark, folder)``, which writes to a new folder, and ``load(spark, folder)``.
``publish_model`` and ``load_model`` add versioning, so a new model can be saved to a path while
other jobs serve from it.
"""

from collections.abc import Callable
from dataclasses import fields
from functools import partial
from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession

from reelsift.schema import MissingModelError
from reelsift.session import run_concurrently
from reelsift.storage.files import exists
from reelsift.storage.scratch import materialize
from reelsift.storage.versions import VersionedFolder


class Model(Protocol):
    """A fitted model that can be saved to and loaded from a folder."""

    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...


M = TypeVar("M", bound=Model)


def publish_model(spark: SparkSession, model: M, path: str, **load_options) -> M:
    """Save ``model`` as a new version at ``path`` and return the reloaded model."""
    with VersionedFolder(spark, path).new_version() as folder:
        model.save(spark, folder)
    return type(model).load(spark, folder, **load_options)


def load_model(
    spark: SparkSession, model_class: type[M], path: str, **load_options
) -> M:
    """Load the latest committed model version at ``path``."""
    versions = VersionedFolder(spark, path)
    if not versions.version:
        raise _missing_model_error(path)
    return model_class.load(spark, versions.latest(), **load_options)


def has_model(spark: SparkSession, path: str) -> bool:
    return VersionedFolder(spark, path).version > 0


def require_model(spark: SparkSession, path: str) -> str:
    """Return the path of a model artifact, raising ``MissingModelError`` if it does not exist."""
    if not exists(spark, path):
        raise _missing_model_error(path)
    return path


class TableModel:
    """Base class for dataclasses whose fields are DataFrames, each saved as a Parquet table."""

    def save(self, spark: SparkSession, folder: str) -> None:
        self._for_each_table(lambda name, df: df.write.parquet(f"{folder}/{name}"))

    def materialized(self) -> Self:
        """Return a copy of the model with its tables materialized for reuse."""
        return type(self)(*self._for_each_table(lambda name, df: materialize(df)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        paths = [
            require_model(spark, f"{folder}/{field.name}") for field in fields(cls)
        ]
        return cls(
            *run_concurrently(
                spark, *(partial(spark.read.parquet, path) for path in paths)
            )
        )

    def _for_each_table(self, action: Callable[[str, DataFrame], object]) -> list:
        tables = [(field.name, getattr(self, field.name)) for field in fields(self)]
        spark = tables[0][1].sparkSession
        return run_concurrently(spark, *(partial(action, *table) for table in tables))


def _missing_model_error(path: str) -> MissingModelError:
    return MissingModelError(f"no fitted model at {path}; fit and save one first")
