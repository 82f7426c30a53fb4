"""A table that keeps the newest row of each key and is written by appending changes.

Each batch adds one folder with the rows that it changed, so it writes as much as it changed, however long the history
is, and holds each key once. Readers take the newest row of each key. Once the changes hold more rows than the last full
copy, they are folded into a new full copy; each row is thus rewritten a bounded number of times on average.

Folders are named `<kind>-<version>-<random>`. A batch that runs again after a failure adds the same rows under the same
version once more, which changes nothing. A folder counts from when Spark has written its `_SUCCESS` marker.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.report_table import committed_names, delete_folder

FULL, CHANGES = "full", "changes"


class ChangeLog:
    """The newest rows by `key`, which includes retailer_id. One writer at a time appends to `path`."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark, self.path, self.key = spark, path, key
        self._own: list[str] = []

    def _folders(self) -> tuple[list[str], list[str]]:
        """The last full copy (none at first) and the changes since."""
        found = sorted((int(name.split("-")[1]), name) for name in committed_names(self.spark, self.path))
        full = [(version, name) for version, name in found if name.startswith(FULL)][-1:]
        after = full[0][0] if full else -1
        return [name for _, name in full], [name for version, name in found if name.startswith(CHANGES) and version > after]

    def _read(self, names: list[str]) -> DataFrame:
        frames = [self.spark.read.parquet(os.path.join(self.path, name)) for name in names]
        return self.spark.read.schema(frames[0].schema).parquet(*[os.path.join(self.path, name) for name in names])

    def _write(self, rows: DataFrame, kind: str, version: int) -> str:
        name = f"{kind}-{version}-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.path, name))
        self._own.append(name)
        return name

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Add the rows that batch `version` changed, then fold the changes together if they outgrew the last full copy.

        Returns the added rows as written, so that they are not computed again.
        """
        added = self._write(rows.withColumn("_version", F.lit(version)), CHANGES, version)
        full, changes = self._folders()
        if len(changes) > 1 and self._read(changes).count() > (self._read(full).count() if full else 0):
            self._write(self._newest(full + changes), FULL, version)
            # Readers may still use what was current until now; only older folders of this run go.
            for name in [n for n in self._own[:-1] if n not in full + changes]:
                delete_folder(self.spark, os.path.join(self.path, name))
                self._own.remove(name)
        return self._read([added]).drop("_version")

    def _newest(self, names: list[str]) -> DataFrame:
        rows = self._read(names)
        if len(names) == 1:
            return rows
        rest = [c for c in rows.columns if c not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*rest), "_version").alias("_row"))
        return newest.select(*self.key, *[F.col("_row")[c].alias(c) for c in rest])

    def read(self) -> DataFrame | None:
        """The newest row of each key; None before the first batch."""
        names = sum(self._folders(), [])
        return self._newest(names).drop("_version") if names else None
