import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.interactions import TrainingData
from reelsift.queries.dataset import Dataset
from reelsift.session import BLOCK_ENTRIES, BROADCAST_BYTES, build_session
from tests.datasets import write_sample_with_edge_cases, write_clustered_ratings
from tests.support import get_sample_data_dir, settings

# Tests run many tiny jobs, so tune the JVM for fast warm-up rather than peak throughput.
FAST_START_JVM_OPTIONS = (
    "-Xms4g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_START_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("reelsift-tests", options)
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        df_class = type(session.range(0))
        patch.setattr(
            df_class, "write", property(_with_plan_check(df_class.write.fget))
        )
        patch.setattr(df_class, "toArrow", _with_plan_check(df_class.toArrow))
        patch.setattr(df_class, "collect", _with_plan_check(df_class.collect))
        yield session
    session.stop()


def _with_plan_check(
    action: Callable[[DataFrame], object],
) -> Callable[[DataFrame], object]:
    """Wrap ``action`` to assert that the physical plan has no cross joins, nested loop joins or row-at-a-time UDFs."""

    def wrapper(df: DataFrame) -> object:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan
        return action(df)

    return wrapper


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Directory of the smallest sample dataset, with edge-case rows added to each table."""
    return write_sample_with_edge_cases(
        get_sample_data_dir("sf0.001"), tmp_path_factory.mktemp("sample")
    )


@pytest.fixture(scope="session")
def tastes_dir(tmp_path_factory) -> str:
    """Directory of a small synthetic dataset with user preference clusters that a model should recover."""
    return write_clustered_ratings(tmp_path_factory.mktemp("tastes"))


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    limits = {
        BROADCAST_BYTES: 4000,
        BLOCK_ENTRIES: 1500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request) -> None:
    """Run a test on both the broadcast and non-broadcast catalog code paths."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def taste_data(spark, tastes_dir) -> TrainingData:
    return TrainingData.of(Dataset(spark, tastes_dir).stored_split.train)
