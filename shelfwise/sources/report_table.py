"""A persistent report table whose retailers are replaced atomically.

The table is a folder with two parts:

* `data/version=N/` holds the rows that merge N wrote, of all its retailers
  together, so the number of files doesn't grow with that of retailers;
* `manifest/version=N/` lists, for every retailer, the version that holds
  its current rows.

A merge writes the new rows under the next version, then writes the next
manifest.  Spark writes a manifest's `_SUCCESS` marker last, and readers use
the newest manifest that has one, so they see either all of a merge or none
of it: a retailer's rows are never half replaced, and a failed merge leaves
the table as it was.  Merges are expected from one writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.operators.joins import maybe_broadcast


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the subfolders of `root` whose write finished."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    return [p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def committed_versions(spark: SparkSession, root: str, prefix: str = "version=") -> list[int]:
    """Ids of the subfolders `<prefix>N` of `root` whose write finished."""
    return sorted(int(name[len(prefix):]) for name in committed_names(spark, root) if name.startswith(prefix))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    _, folder, fs = _fs(spark, path)
    fs.delete(folder, True)


def _manifest(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "manifest", f"version={version}"))


def _versions(manifest: DataFrame) -> list[int]:
    """The versions that hold a manifest's rows."""
    return sorted(r.version for r in manifest.select("version").distinct().collect())


def merge_by_retailer(rows: DataFrame, path: str, written: list[int] | None = None) -> int:
    """Replace the rows of every retailer present in `rows`; returns the new version.

    Callers include each retailer's run row, so a re-run retailer always
    appears in `rows` even without field rows.  `written` gathers the
    versions of a longer run; those that the last two manifests no longer
    need are deleted.
    """
    spark = rows.sparkSession
    done = committed_versions(spark, os.path.join(path, "manifest"))
    version = done[-1] + 1 if done else 0
    data = os.path.join(path, "data", f"version={version}")
    rows.withColumn("retailer_id", F.col("retailer_id").cast("long")).write.mode("overwrite").parquet(data)
    touched = (spark.read.parquet(data).select("retailer_id").distinct()
               .withColumn("version", F.lit(version)))
    if done:
        kept = _manifest(spark, path, done[-1]).join(touched.select("retailer_id"), "retailer_id", "left_anti")
        touched = kept.unionByName(touched)
    touched.write.mode("overwrite").parquet(os.path.join(path, "manifest", f"version={version}"))
    if written is not None:
        needed = {v for m in (*done[-1:], version) for v in _versions(_manifest(spark, path, m))}
        for old in [v for v in written if v not in needed]:
            delete_folder(spark, os.path.join(path, "data", f"version={old}"))
            written.remove(old)
        written.append(version)
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """Every retailer's rows as of the newest committed merge; None before the first."""
    done = committed_versions(spark, os.path.join(path, "manifest"))
    if not done:
        return None
    manifest, data = _manifest(spark, path, done[-1]), os.path.join(path, "data")
    folders = [os.path.join(data, f"version={v}") for v in _versions(manifest) or done[-1:]]
    rows = spark.read.option("basePath", data).parquet(*folders)
    return rows.join(maybe_broadcast(manifest), ["retailer_id", "version"], "left_semi").drop("version")


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of every retailer, in report column order and types."""
    current = read_current(spark, path)
    if current is None:
        return spark.createDataFrame([], model.REPORT_SCHEMA)
    return current.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.REPORT_SCHEMA.fields])
