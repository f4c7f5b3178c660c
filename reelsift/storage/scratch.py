"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are used more than once are written out and read back. This truncates their lineage,
protects them against executor loss and gives the optimizer accurate size statistics.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps

from py4j.protocol import Py4JError
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from reelsift.session import is_local, release_memory
from reelsift.storage.files import resolve_hadoop_path

_scratch_roots: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


class ScratchTable:
    """A materialized DataFrame that can be discarded early, for example between training iterations."""

    def __init__(self, frame: DataFrame):
        spark = frame.sparkSession
        self._path = scratch_folder(spark, "table")
        # Disabling dictionary encoding speeds up the write and makes file size a better proxy for data size.
        frame.write.option("parquet.enable.dictionary", False).parquet(self._path)
        self.frame = spark.read.schema(frame.schema).parquet(self._path)
        _add_to_scope(self)

    def discard(self) -> None:
        """Delete this table's scratch files."""
        _delete_quietly(*resolve_hadoop_path(self.frame.sparkSession, self._path))


class ScratchBroadcast:
    """A broadcast variable, exposed as ``shared``, that lives until discarded or its ``scratch_scope`` exits."""

    def __init__(self, spark: SparkSession, value: object):
        self.shared = spark.sparkContext.broadcast(value)
        self._held = True
        _add_to_scope(self)

    def discard(self) -> None:
        """Destroy the broadcast. Spark would otherwise keep its copies until it is garbage collected."""
        if self._held:
            self._held = False
            with suppress(Py4JError, OSError):
                self.shared.destroy()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` out and read it back. The copy lasts until its ``scratch_scope`` or this process exits."""
    return ScratchTable(frame).frame


def broadcast_table(frame: DataFrame) -> Broadcast:
    """Broadcast ``frame`` as an Arrow table until its ``scratch_scope`` exits. Callers must check its size first."""
    broadcast = ScratchBroadcast(frame.sparkSession, frame.toArrow()).shared
    release_memory(frame.sparkSession)
    return broadcast


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable | ScratchBroadcast]]:
    """On exit, discard the scratch tables and broadcasts created in the block. Streams need this per batch."""
    resources = []
    token = _scope.set(resources)
    try:
        yield resources
    finally:
        _scope.reset(token)
        for resource in resources:
            resource.discard()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job with large scratch tables so that only its materialized result is kept."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as resources:
            result = ScratchTable(job(*args, **kwargs))
            resources.remove(result)
        _add_to_scope(result)
        return result.frame

    return wrapper


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when this process exits."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_root(spark: SparkSession) -> str:
    """Return this process's scratch root under the shared checkpoint folder. It is deleted on exit."""
    with _lock:
        shared_dir = _get_shared_scratch_dir(spark)
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = (
                f"{shared_dir.rstrip('/')}/reelsift-{uuid.uuid4().hex}"
            )
            atexit.register(
                _delete_quietly, *resolve_hadoop_path(spark, _scratch_roots[shared_dir])
            )
        return _scratch_roots[shared_dir]


def _add_to_scope(table: ScratchTable | ScratchBroadcast) -> None:
    if (resources := _scope.get()) is not None:
        resources.append(table)


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelsift-"))
    return context.getCheckpointDir()


def _delete_quietly(file_system, location) -> None:
    # Cleanup is best effort: leftover scratch files waste space but must not fail a successful job.
    with suppress(Py4JError, OSError):
        file_system.delete(location, True)
