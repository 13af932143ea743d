"""A commit log of numbered snapshot files that list the current data folders.

Spark can't overwrite a Parquet table atomically, let alone several at once. Data is therefore
always written to a new folder and made visible to readers by adding one small snapshot file.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from matchlake.sources.storage import Location


class VersionLog:
    """The snapshot files under ``root/_versions``, listed once when the log is opened."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_versions"
        file_names = Location(spark, self._folder).names()
        self.number = max(
            (int(name[:-5]) for name in file_names if name.endswith(".json")), default=0
        )

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")

    def latest(self) -> dict[str, Any]:
        """Return the latest snapshot, or an empty dict if there is none."""
        return json.loads(self._file(self.number).read_text()) if self.number else {}

    def publish(self, snapshot: dict[str, Any]) -> None:
        """Commit the next version. Raise ``FileExistsError`` if another writer already has."""
        self._file(self.number + 1).create_text(json.dumps(snapshot, indent=1))
        self.number += 1
