"""Streaming ingestion of ratings from an event stream or a CSV landing zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.streaming import DataStreamWriter

from reelsift.operators.cleaning import (
    clean_ratings,
    filter_in_catalog,
    filter_valid_ratings,
)
from reelsift.plans.ingest import REJECTED_SCHEMA
from reelsift.plans.upserts import RatingLedger
from reelsift.plans.views import MaterializedView
from reelsift.session import run_concurrently
from reelsift.sources.csv_files import (
    HEADER,
    RATINGS_CSV,
    check_lines,
    faults,
    good_rows,
)
from reelsift.sources.lines import number_lines, with_origin
from reelsift.sources.tables import StoredTable
from reelsift.storage.files import require_path
from reelsift.storage.scratch import materialize
from reelsift.streaming.runner import ANY_FILE_AGE, build_foreach_batch_writer

# Size of the row_no range reserved for each micro-batch of input files.
_LINES_PER_BATCH = 10**12


def build_ratings_stream_writer(
    events: DataFrame,
    ledger: RatingLedger,
    movies: DataFrame | None,
    views: Sequence[MaterializedView] = (),
) -> DataStreamWriter:
    """Return a stream writer that cleans raw events, upserts them into the ledger and refreshes the views."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(clean_ratings(batch_df, movies))
        run_concurrently(
            ledger.spark, *(partial(view.catch_up, ledger) for view in views)
        )

    return build_foreach_batch_writer(events, ledger.log.path, upsert_batch)


class CsvLandingZoneLoader:
    """Ingests each ratings file in a landing zone exactly once.

    Files must appear atomically, via a rename or an upload. Malformed files and lines are quarantined in
    ``rejected`` without failing the stream. ``row_no`` increases in arrival order, so ``rows`` can be
    cleaned the same way as a batch export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.rows = StoredTable(spark, f"{folder}/rows", RATINGS_CSV.schema)
        self.rejected = StoredTable(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self.files = StoredTable(
            spark, f"{folder}/files", "file_name string, accepted boolean"
        )

    def watch(
        self, path: str, movies: DataFrame, files_per_batch: int = 1000
    ) -> DataStreamWriter:
        """Return a stream writer that loads valid ratings of catalog movies from the files under ``path``."""
        require_path(self.spark, path)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True, **ANY_FILE_AGE
        )
        lines_df = with_origin(reader.text(path), path)
        return build_foreach_batch_writer(
            lines_df, self.folder, partial(self._load, movies)
        )

    def report(self) -> DataFrame:
        """Return the acceptance status, loaded row count and ``rated_at`` range of each file."""
        file_stats_df = (
            self.rows.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("loaded_rows"),
                F.min("rated_at").alias("first_rated_at"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )
        return (
            self.files.read()
            .join(file_stats_df, "file_name", "left")
            .fillna({"loaded_rows": 0})
        )

    def _load(self, movies: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = number_lines(batch_df).withColumn(
            "row_no", col("row_no") + batch_id * _LINES_PER_BATCH
        )
        validated_df = materialize(check_lines(lines_df, RATINGS_CSV))
        headers_df = validated_df.filter(col("status") == HEADER)
        writes = (
            (
                self.rows,
                filter_in_catalog(
                    filter_valid_ratings(good_rows(validated_df)), movies
                ),
            ),
            (self.rejected, faults(validated_df)),
            (self.files, headers_df.withColumn("accepted", isnull("reason"))),
        )
        run_concurrently(
            self.spark, *(partial(table.add, df, batch_id) for table, df in writes)
        )
