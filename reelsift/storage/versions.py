"""Versioned output folders with atomic commits, so an interrupted job never exposes partial output.

Data is always written to a new subfolder and becomes visible only once a numbered commit record
references it. Readers use the latest record, so they see either the old output or the new one.
Nothing is overwritten or deleted. Each output supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from reelsift.storage.files import exists, read_json, rename_no_overwrite, write_json


class VersionedFolder:
    """The commit log of one output and the data folders it references."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._known = 0
        self._last_read: tuple[int, dict] = (0, {})

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        latest_version, stride = self._known, 1
        while stride:
            if exists(self.spark, self._record_path(latest_version + stride)):
                latest_version += stride
                stride *= 2
            else:
                stride //= 2
        self._known = latest_version
        return latest_version

    def record(self, version: int | None = None) -> dict:
        """Return the commit record for ``version``, by default the latest. Empty before the first commit."""
        version = self.version if version is None else version
        cached_version, record = self._last_read
        if version != cached_version:
            record = read_json(self.spark, self._record_path(version))
            self._last_read = version, record
        return record

    def latest(self) -> str:
        """Return the data folder most recently committed by ``new_version``."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.resolve(self.record()["folder"])

    @contextmanager
    def new_version(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield a new folder path. On success, commit it with the contents of ``metadata`` at block exit."""
        name = self.new_name()
        yield self.resolve(name)
        self.publish({**(metadata or {}), "folder": name})

    def new_name(self) -> str:
        """Return a folder name that is unique to this write attempt."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def resolve(self, name: str) -> str:
        return f"{self.path}/{name}"

    def publish(self, record: dict) -> None:
        """Commit ``record`` as the next version with a single rename."""
        temp_path = f"{self.path}/_versions/draft-{uuid.uuid4().hex}"
        write_json(self.spark, temp_path, record)
        rename_no_overwrite(self.spark, temp_path, self._record_path(self.version + 1))

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:06d}.json"
