"""Spark session setup and the settings that limit per-task memory use."""

import gc
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.reelsift.broadcastBytes"
BLOCK_ENTRIES = "spark.reelsift.blockEntries"

_DEFAULTS = {BROADCAST_BYTES: 128 << 20, BLOCK_ENTRIES: 4_000_000}
# Broadcasts are built in the driver JVM, several at a time. A broadcast join holds three copies of
# its table there: the collected rows, the hash table and the serialized form.
_HEAP_SHARE_OF_ARRAYS = 1 / 12
_HEAP_SHARE_OF_JOIN = 1 / 36

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs have hundreds of stages, which iterative fits and streams run repeatedly. These three
    # settings keep generated code cached across stages and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelsift", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and memory come from spark-submit."""
    options = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def shard_count(spark: SparkSession, size_in_bytes: int) -> int:
    """Return the number of shards needed for a movie-side table. One means it can be broadcast."""
    return max(
        1, math.ceil(size_in_bytes / _broadcast_limit(spark, _HEAP_SHARE_OF_ARRAYS))
    )


def hash_table_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast join's hash table, in bytes."""
    return _broadcast_limit(spark, _HEAP_SHARE_OF_JOIN)


def block_count(spark: SparkSession, num_entries: float) -> int:
    """Return the number of blocks needed for a user-side table with ``num_entries`` entries."""
    return max(1, math.ceil(num_entries / block_entries(spark)))


def block_entries(spark: SparkSession) -> int:
    """Return the maximum number of matrix entries per task."""
    return _get_configured_limit(spark, BLOCK_ENTRIES)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that must not be coalesced."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def release_memory(spark: SparkSession) -> None:
    """Release unused memory in the driver's Python process and JVM.

    Both retain previously allocated memory, on and off heap, so the peaks of different steps add up
    over a long job. Does nothing in local mode, where tasks reuse that memory immediately.
    """
    if is_local(spark):
        return
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    spark.sparkContext._jvm.System.gc()
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release freed native memory to the OS, like ``jcmd System.trim_native_heap``. Not all JVMs support this."""
    jvm = spark.sparkContext._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Py4J finds this public method only on the interface, not on the class that implements it.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def _broadcast_limit(spark: SparkSession, heap_fraction: float) -> int:
    """Return the configured broadcast limit or, if unset, the default capped at a fraction of the driver heap."""
    heap_budget = int(heap_fraction * _heap_bytes(spark))
    return int(
        spark.conf.get(
            BROADCAST_BYTES, str(min(heap_budget, _DEFAULTS[BROADCAST_BYTES]))
        )
    )


def _heap_bytes(spark: SparkSession) -> int:
    return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()


def _get_configured_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))
