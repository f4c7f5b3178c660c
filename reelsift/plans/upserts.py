"""Rating and movie tables that support incremental upserts without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnull, lit, when

from reelsift.plans.ingest import CLEAN_MOVIES_SCHEMA, CLEAN_RATINGS_SCHEMA
from reelsift.schema import EVENT_KEY, require_positive
from reelsift.sources.tables import StoredTable
from reelsift.storage.scratch import scratch_scope

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Period numbers wrap modulo this value so that outlier timestamps cannot create unbounded partitions.
_PERIODS = 1024


class RatingLedger(StoredTable):
    """Table of clean rating events, each with the previous rating it replaced.

    An incoming row replaces the stored one if its ``(delivery_no, row_no)`` is greater, so merges
    are idempotent and can be split or reordered. Each merge appends only the changed rows, which
    is all that derived tables need to read.

    Events are partitioned by ``period_days``-day period and into ``user_buckets`` hash buckets. A merge
    reads only the partitions with incoming events. Tune both so that a partition holds a few gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_days: int = 91,
        user_buckets: int = 1,
    ):
        require_positive(period_days=period_days, user_buckets=user_buckets)
        schema = f"{CLEAN_RATINGS_SCHEMA}, delivery_no int, previous_rating double"
        period_expr = f"pmod(rated_at DIV {period_days * 86_400}, {_PERIODS})"
        partition_expr = (
            f"{period_expr} * {user_buckets} + pmod(xxhash64(user_id), {user_buckets})"
        )
        super().__init__(spark, path, schema, EVENT_KEY, partition_expr)

    def merge(self, ratings: DataFrame, delivery_no: int = 0) -> None:
        """Upsert clean rating events that are new or newer than the stored version."""
        incoming = ratings.withColumn("delivery_no", lit(delivery_no))
        is_newer = array("delivery_no", "row_no") > array(
            "stored_delivery_no", "stored_row_no"
        )
        with scratch_scope():
            joined = self.with_stored(incoming, "rating", "delivery_no", "row_no")
            changes = joined.filter(isnull("stored_rating") | is_newer)
            self.add(changes.withColumnRenamed("stored_rating", "previous_rating"))

    def effect_of(self, delivery_no: int) -> DataFrame:
        """Return all events with their ``change_kind`` for batch ``delivery_no``, which must be the latest."""
        change_kind = (
            when(col("delivery_no") != delivery_no, UNCHANGED)
            .when(isnull("previous_rating"), INSERTED)
            .when(col("previous_rating") != col("rating"), UPDATED)
            .otherwise(UNCHANGED)
        )
        return self.read().select(
            *EVENT_KEY, "rating", change_kind.alias("change_kind")
        )


class MovieCatalog(StoredTable):
    """Table of clean movies, each with the ``change_kind`` from the last batch that included it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{CLEAN_MOVIES_SCHEMA}, change_kind string", ["movie_id"]
        )

    def start_from(self, movies: DataFrame) -> None:
        """Overwrite the table with a full snapshot of clean movies."""
        self.replace(movies.withColumn("change_kind", lit(UNCHANGED)))

    def merge(self, movies: DataFrame) -> None:
        """Upsert clean movies, replacing matched rows in full and keeping movies absent from the batch."""
        is_unchanged = expr("title <=> stored_title AND genre_list = stored_genre_list")
        change_kind = (
            when(isnull("stored_genre_list"), INSERTED)
            .when(is_unchanged, UNCHANGED)
            .otherwise(UPDATED)
        )
        with scratch_scope():
            self.add(
                self.with_stored(movies, "title", "genre_list").withColumn(
                    "change_kind", change_kind
                )
            )
