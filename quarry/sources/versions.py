"""Sets of tables that are replaced together.

A version is a folder of tables that is written whole and never changed.  It becomes
the current one by a single new, empty file in ``commits``, so readers see all
tables of the old version or all of the new one, also after a crash in between.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import hadoop_path


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version of the set at ``path``, None before the first."""
    folder, files = hadoop_path(spark, f"{path}/commits")
    if not files.exists(folder):
        return None
    last = max((entry.getPath().getName() for entry in files.listStatus(folder)), default=None)
    return last and f"{path}/{last.partition('-')[2]}"


def read_current(spark: SparkSession, path: str, name: str = "result") -> DataFrame:
    """The table ``name`` of the current version."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no finished version in {path}")
    return spark.read.parquet(f"{version}/{name}")


class VersionWriter:
    """Writes versions and removes those of its own that two newer ones have replaced."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[str] = []

    def publish(self, **tables: DataFrame) -> str:
        """Write ``tables`` as a new version, make it the current one and return its folder."""
        version = f"version-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{version}/{name}")
        folder, files = hadoop_path(self.spark, f"{self.path}/commits")
        entries = files.listStatus(folder) if files.exists(folder) else []
        number = max((int(entry.getPath().getName().partition("-")[0]) for entry in entries), default=0) + 1
        commit, _ = hadoop_path(self.spark, f"{self.path}/commits/{number:012d}-{version}")
        files.create(commit, False).close()
        self._written.append(f"{self.path}/{version}")
        # A reader may still be at the version before.
        for old in self._written[:-2]:
            files.delete(hadoop_path(self.spark, old)[0], True)
        self._written = self._written[-2:]
        return f"{self.path}/{version}"
