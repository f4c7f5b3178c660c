"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input does not exist: {path}")


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` below the root, or that of its parent folder if it is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getPath().depth() - (0 if status.isDirectory() else 1)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate children."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_skipped_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of each file under ``path`` that is empty or hidden, but not both.

    Hidden folders, which writers use for their own metadata, are not traversed.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        is_hidden = name.startswith(("_", "."))
        if not status.isDirectory():
            if is_hidden == ((size := status.getLen()) > 0):
                yield name, size
        elif not is_hidden:
            yield from (
                (f"{name}/{subpath}", size)
                for subpath, size in list_skipped_files(spark, f"{path}/{name}")
            )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write indented JSON with sorted keys, so that output can be diffed between runs."""
    text = json.dumps(content, indent=2, sort_keys=True) + "\n"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    _, source_path = resolve_hadoop_path(spark, source)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"another writer has published {target}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    require_path(spark, path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "/".join(map(str, files_df.agg(count("*"), F.sum("length"), digest).first()))


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
