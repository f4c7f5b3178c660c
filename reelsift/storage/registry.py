"""Model registry that tracks versions, their evaluation history and the version currently being served."""

from pyspark.sql import SparkSession

from reelsift.schema import MissingModelError
from reelsift.storage.versions import VersionedFolder


class ModelRegistry:
    """Registry that atomically commits a model version, its history rows and the current-version pointer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._log = VersionedFolder(spark, f"{folder}/registry")

    @property
    def locations(self) -> list[str]:
        """The folder of each version, starting at version 1, relative to the registry folder."""
        return self._log.record().get("locations", [])

    @property
    def current(self) -> int | None:
        return self._log.record().get("current")

    @property
    def history(self) -> list[dict]:
        return self._log.record().get("history", [])

    def model_dir(self, version: int | None = None) -> str:
        """Return the training output folder for ``version``, by default the current one."""
        version = self.current if version is None else version
        if version not in range(1, len(self.locations) + 1):
            raise MissingModelError(f"{self.folder} holds no model version {version}")
        return f"{self.folder}/{self.locations[version - 1]}"

    def add(self, location: str, history: list[dict], current_version: int) -> None:
        self._log.publish(
            {
                "locations": [*self.locations, location],
                "history": self.history + history,
                "current": current_version,
            }
        )
