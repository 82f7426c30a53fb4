"""Streaming jobs over a tables folder: run to completion, restart, read back.

Each job streams the catalog file(s) through its query until all available
input is processed, then starts the same query again on the same checkpoint,
as a restarted deployment would, and returns the final sink contents.  The
restart must find nothing left to do and write nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise import model
from shelfwise.operators import ingest
from shelfwise.session import new_work_dir
from shelfwise.sources import report_table
from shelfwise.sources.tables import read_tables, table_path
from shelfwise.streaming import catalog_stream as cs


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.read_catalog_stream(spark, table_path(tables_dir, "catalog"))


def stream_current_catalog(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-current")
    t = read_tables(spark, tables_dir)
    out, ckpt = os.path.join(work, "current"), os.path.join(work, "checkpoint")
    for _ in range(2):
        cs.stream_current_catalog(_stream(spark, tables_dir), t.expirations, t.datasets, out, ckpt)
    return spark.read.parquet(out).select(*cs.CURRENT_COLUMNS)


def stream_shape_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-shapes")
    t = read_tables(spark, tables_dir)
    out, ckpt = os.path.join(work, "counts"), os.path.join(work, "checkpoint")
    for _ in range(2):
        cs.stream_shape_counts(_stream(spark, tables_dir), t.expirations, t.datasets, out, ckpt)
    return cs.read_counts(spark, out)


def stream_catalog_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-ingest")
    out = os.path.join(work, "ingested")
    for _ in range(2):
        cs.stream_catalog_ingest(_stream(spark, tables_dir), out, os.path.join(work, "checkpoint"))
    return ingest.read_quarantine(spark, out)


def stream_newest_products(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The newest current version of every product, as the stream leaves it."""
    work = work or new_work_dir(spark, "stream-newest")
    t = read_tables(spark, tables_dir)
    out = os.path.join(work, "products")
    for _ in range(2):
        cs.stream_newest_products(_stream(spark, tables_dir), t.expirations, t.datasets, out, os.path.join(work, "checkpoint"))
    return report_table.read_current(spark, out).select("retailer_id", "dataset_id", "id", "update_time", "title", "product_type", "custom")


def stream_validation_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-report")
    t = read_tables(spark, tables_dir)
    for _ in range(2):
        cs.stream_validation_report(_stream(spark, tables_dir), t, work,
                                    os.path.join(work, "checkpoint"))
    return report_table.read_report_table(spark, os.path.join(work, "report"))
