"""Merge-on-read Parquet tables, where upserts and streams write only the changed rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from reelsift.scaling.joins import semi_join
from reelsift.scaling.sizes import is_small
from reelsift.schema import InvalidDataError
from reelsift.storage.scratch import materialize
from reelsift.storage.versions import VersionedFolder

# This many folders of the same tier are compacted into one, so a table with n commits has O(log n) folders.
_MERGE_WIDTH = 8


class StoredTable:
    """A table backed by the Parquet folders listed in its latest commit record, oldest first.

    Without a ``key``, new rows are appended. With one, they are upserted, replacing all earlier rows
    with the same key. A key may have a bounded group of rows, such as one user's list.

    ``partition`` is a SQL expression mapping the key to a bounded set of integers. Folders are partitioned
    by it, which lets ``with_stored`` prune partitions. It cannot be changed after the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition: str = "",
    ):
        self.spark, self.key = spark, list(key)
        self.schema = StructType.fromDDL(schema)
        self.log = VersionedFolder(spark, path)
        stored_layout = self.log.record().get(
            "layout", {"schema": schema, "partition": partition}
        )
        if stored_layout["schema"] != schema:
            raise InvalidDataError(
                f"the table at {path} has other columns: {stored_layout['schema']}"
            )
        self.partition = stored_layout.get("partition", "")
        self._layout = {"schema": schema, "key": self.key, "partition": self.partition}

    @property
    def position(self) -> int | None:
        """The last source offset committed by ``add``."""
        return self.log.record().get("position")

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot at ``version``, by default the latest. It does not reflect later commits."""
        return self._current(self._live_folders(version))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must be distinct and have some or all key columns."""
        return self._newest(semi_join(self._scan(self._live_folders()), keys))

    def with_stored(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left join each key's current values onto ``rows`` as ``stored_<column>``, null if unmatched.

        Both sides must have one row per key.
        """
        row_versions = self._scan(self._live_folders())
        if not is_small(row_versions):
            rows = materialize(rows)
            if self.partition:
                partition_values = [
                    row[0]
                    for row in rows.selectExpr(self.partition).distinct().collect()
                ]
                row_versions = row_versions.filter(col("part").isin(partition_values))
            row_versions = semi_join(row_versions, rows.select(self.key))
        latest_values = (
            expr(f"max_by({name}, folder_no) AS stored_{name}") for name in columns
        )
        return rows.join(
            row_versions.groupBy(self.key).agg(*latest_values), self.key, "left"
        )

    def added_since(self, version: int) -> DataFrame:
        """Return all rows added after ``version``, including those that have since been superseded."""
        records = map(self.log.record, range(version + 1, self.log.version + 1))
        return self._load([record["added"] for record in records if record["added"]])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        name = self._write(rows)
        self._publish([[name, 0]], added=name, position=None)

    def add(self, rows: DataFrame, position: int | None = None) -> None:
        """Append or upsert ``rows``, unless the table is already at or past source offset ``position``."""
        record = self.log.record()
        last_position = record.get("position")
        if None not in (position, last_position) and position <= last_position:
            return
        name = self._write(rows)
        folders = self._merge_recent([*record.get("folders", []), [name, 1]])
        self._publish(
            folders,
            added=name,
            position=last_position if position is None else position,
        )

    def compact(self) -> None:
        """Rewrite the current rows into a single folder for faster reads."""
        self._publish(
            [[self._write(self.read()), 0]], added=None, position=self.position
        )

    def _publish(
        self, folders: list[list], added: str | None, position: int | None
    ) -> None:
        """Commit a new version. ``folders`` holds (name, commit count) pairs; 0 marks a full snapshot."""
        self.log.publish(
            {
                "layout": self._layout,
                "folders": folders,
                "added": added,
                "position": position,
            }
        )

    def _live_folders(self, version: int | None = None) -> list[str]:
        return [name for name, _ in self.log.record(version).get("folders", [])]

    def _merge_recent(self, folders: list[list]) -> list[list]:
        names, commit_counts = zip(*folders[-_MERGE_WIDTH:])
        if len(names) < _MERGE_WIDTH or len(set(commit_counts)) > 1:
            return folders
        merged = [self._write(self._current(names)), sum(commit_counts)]
        return self._merge_recent([*folders[:-_MERGE_WIDTH], merged])

    def _current(self, folders: Sequence[str]) -> DataFrame:
        if not self.key or len(folders) < 2:
            return self._load(folders)
        # The oldest folder is by far the largest, so anti-join it instead of including it in the window.
        changes = self._scan(folders[1:])
        unchanged = self._load(folders[:1]).join(changes, self.key, "left_anti")
        return self._newest(changes).unionByName(unchanged)

    def _newest(self, rows: DataFrame) -> DataFrame:
        is_latest = f"folder_no = max(folder_no) OVER (PARTITION BY {', '.join(self.key)}) AS newest"
        return (
            rows.selectExpr(*self.schema.names, is_latest)
            .filter("newest")
            .drop("newest")
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows with their ``folder_no`` and, if the table is partitioned, their ``part``."""
        schema = (
            StructType([*self.schema]).add("part", "integer")
            if self.partition
            else self.schema
        )
        dfs = [
            self.spark.read.schema(schema).parquet(self.log.resolve(name))
            for name in folders
        ]
        dfs = dfs or [self.spark.range(0).limit(0).to(schema)]
        indexed_dfs = (
            df.selectExpr("*", f"{i} AS folder_no") for i, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, indexed_dfs)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).to(self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.log.resolve, folders), recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame) -> str:
        name = self.log.new_name()
        rows = rows.selectExpr(*self.schema.names).to(self.schema)
        if self.partition:
            # Rebalancing splits skewed partitions, and sorting by key enables row group skipping.
            rows = rows.selectExpr("*", f"int({self.partition}) AS part").hint(
                "rebalance", "part"
            )
            rows = rows.sortWithinPartitions("part", *self.key)
        rows.write.parquet(
            self.log.resolve(name), partitionBy="part" if self.partition else None
        )
        return name


def find_table(spark: SparkSession, path: str) -> StoredTable | None:
    """Open the table at ``path`` with its stored layout, or return ``None`` if there is no table."""
    layout = VersionedFolder(spark, path).record().get("layout")
    return StoredTable(spark, path, **layout) if layout else None
