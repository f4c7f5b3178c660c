"""Helpers for building small inputs and comparing results."""

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelsift.queries.preparation_sql import TEMPORAL_SPLIT
from reelsift.storage.versions import VersionedFolder

EVENTS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
RAW_EVENTS_SCHEMA = f"row_no bigint, {EVENTS_SCHEMA}"
SCORED_SCHEMA = "user_id bigint, movie_id bigint, score double"
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    return spark.createDataFrame(list(values), StructType.fromDDL(schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by their non-float values."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with floats within ``tolerance``. Non-float values must identify a row."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if tuple(actual_row) != tuple(expected_row):
            approx_row = [
                pytest.approx(v, tolerance, tolerance) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def load_train_events(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, TEMPORAL_SPLIT).df().query("side == 'train'")


def build_dense_matrix(data_dir: str, agg_func: str = "mean") -> pd.DataFrame:
    """Pivot training ratings into a user-by-movie matrix sorted by ID, filling missing ratings with 0."""
    return (
        load_train_events(data_dir)
        .groupby(["user_id", "movie_id"])
        .rating.agg(agg_func)
        .unstack()
        .fillna(0)
    )


def collect_factor_matrices(
    entities_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return user factors, movie factors and movie biases, sorted by ascending ID."""
    pdf = entities_df.toPandas().sort_values("entity_id")
    users = pdf[pdf.kind == "user"]
    movies = pdf[pdf.kind == "movie"]
    return (
        np.stack(users.factors),
        np.stack(movies.factors),
        np.asarray(movies.get("bias", 0.0)),
    )


def brute_force_recommendations(
    scores: np.ndarray, matrix: pd.DataFrame, count: int
) -> list[tuple]:
    """Return each user's top ``count`` unrated movies (0 in ``matrix``), ranked by ``scores`` of the same shape."""
    recommendations = []
    for user_id, user_scores, user_ratings in zip(
        matrix.index, scores, matrix.to_numpy()
    ):
        unseen = sorted(
            zip(
                -user_scores[user_ratings == 0].round(9),
                matrix.columns[user_ratings == 0],
            )
        )
        recommendations += [
            (user_id, rank, movie_id, -score)
            for rank, (score, movie_id) in enumerate(unseen[:count], 1)
        ]
    return recommendations


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield shuffle write metrics (``rows`` and ``bytes``) for jobs run in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(output: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and publishing data once ``output`` has at least ``after`` versions."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder: VersionedFolder, record: dict) -> None:
        if folder.path.endswith(f"/{output}") and folder.version >= after:
            raise SimulatedJobFailure(f"stopped before publishing {output}")
        original_publish(folder, record)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]
