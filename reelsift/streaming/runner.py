"""Structured Streaming helpers for table replay, ``foreachBatch`` writers and ``availableNow`` runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelsift.storage.files import is_folder
from reelsift.storage.scratch import scratch_scope
from reelsift.storage.versions import VersionedFolder

# By default, file sources skip files that are much older than the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def replay_as_stream(
    spark: SparkSession, path: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table in about ``num_batches`` micro-batches to backfill a streaming job.

    Each file is streamed once, including files added between runs. A micro-batch reads at least one whole
    file, so if the table starts with fewer than ``num_batches`` files, each incoming file is split into
    smaller files under ``staging_dir``. Whether staging is used is also persisted there, because a resumed
    stream must read from the same source path.
    """
    df = spark.read.parquet(path)
    metadata_log = VersionedFolder(spark, staging_dir)
    if not metadata_log.version:
        metadata_log.publish(
            {"table": path, "staged": len(df.inputFiles()) < num_batches}
        )
    if metadata_log.record()["table"] != path:
        raise ValueError(
            f"{staging_dir} belongs to a stream of {metadata_log.record()['table']}, not of {path}"
        )
    if metadata_log.record()["staged"]:
        # The file source only accepts a single file when its path is a glob pattern.
        source = path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
        incoming_df = (
            spark.readStream.options(**ANY_FILE_AGE).schema(df.schema).parquet(source)
        )
        path = f"{staging_dir}/files"
        rows_per_file = -(-df.count() // num_batches)
        sink_options = {
            "path": path,
            "checkpointLocation": f"{staging_dir}/_progress",
            "maxRecordsPerFile": rows_per_file,
        }
        run_available_now(
            incoming_df.writeStream.format("parquet").options(**sink_options)
        )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, -(-len(df.inputFiles()) // num_batches))
    source = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
    )
    return source.schema(df.schema).parquet(path)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a stream writer that calls ``batch_handler`` with each micro-batch and its ID.

    Scratch tables are released after each batch. The checkpoint is stored alongside the job's tables so
    that they are always reset together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/_progress"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
