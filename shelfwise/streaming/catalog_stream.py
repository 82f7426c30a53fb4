"""Streaming versions of selection, shape counting, ingestion and reporting.

The catalog arrives as Parquet files; the configuration tables are static
and joined stream-to-static.  Every query keeps its progress in a checkpoint
folder, so a stopped query restarts where it stopped: file sinks commit each
micro-batch once through their metadata log, the shape counts live in the
state store, and batch-level writes are idempotent by batch id.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import text
from shelfwise.operators import ingest, scope
from shelfwise.operators.cells import attribute_cells
from shelfwise.operators.history import newest_products
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.operators.report import report_parts_from_stats, stack_report
from shelfwise.session import materialize
from shelfwise.sources import report_table
from shelfwise.sources.change_log import ChangeLog
from shelfwise.sources.tables import CatalogTables, with_declared_types

CURRENT_COLUMNS = ("retailer_id", "dataset_id", "id", "update_time", "cutoff_time",
                   "custom", "title", "product_type")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_catalog_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Catalog files as a stream, oldest file first, with all their columns in the declared types.

    `path` is the folder files arrive in; a single-file table is streamed
    from its folder, filtered to that file name.  The columns are those of the
    files that are there when the stream starts, and the declared ones before
    the first file.
    """
    one_file = not _is_dir(spark, path)
    folder, name = os.path.split(path.rstrip("/")) if one_file else (path, "*")
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = model.CATALOG_SCHEMA
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if one_file:
        reader = reader.option("pathGlobFilter", name)
    return with_declared_types(reader.parquet(folder), "catalog")


def _run(writer, until_done: bool = True):
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    query.awaitTermination()
    return query


def stream_current_catalog(stream: DataFrame, expirations: DataFrame, datasets: DataFrame,
                           out_path: str, checkpoint: str) -> None:
    """Append the current rows of every arriving batch to a Parquet table."""
    current = scope.current_catalog(stream, expirations, datasets).select(*CURRENT_COLUMNS)
    _run(current.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", out_path))


def stream_shape_counts(stream: DataFrame, expirations: DataFrame, datasets: DataFrame,
                        out_path: str, checkpoint: str) -> None:
    """Running cells per dataset, attribute and shape, kept in a table as batches arrive.

    The counts are a streaming aggregate held in the state store.  Each
    micro-batch emits only the groups it changed (update mode) and appends
    them to a change log, so it writes no more than it changed.
    """
    cells = attribute_cells(scope.current_catalog(stream, expirations, datasets))
    counts = cells.groupBy(*model.SHAPE).agg(F.count(F.lit(1)).cast("long").alias("k"))
    table = ChangeLog(stream.sparkSession, out_path, list(model.SHAPE))
    _run(counts.writeStream.outputMode("update").foreachBatch(table.append)
         .option("checkpointLocation", checkpoint))


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts table written by `stream_shape_counts`."""
    current = ChangeLog(spark, out_path, list(model.SHAPE)).read()
    if current is None:
        return spark.createDataFrame([], "retailer_id long, dataset_id long, column_name string, "
                                         "type_guess string, k long")
    return current.select(*model.SHAPE, "k")


def stream_catalog_ingest(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Pass good rows on and quarantine bad ones, in one pass and in the folders that `ingest.write_ingest` uses."""
    _run(ingest.tag_rows(stream).writeStream.format("parquet").partitionBy(ingest.TABLE, "retailer_id")
         .option("checkpointLocation", checkpoint).option("path", path))


def stream_newest_products(stream: DataFrame, expirations: DataFrame, datasets: DataFrame,
                           out_path: str, checkpoint: str) -> None:
    """Keep a table with the newest current row of every product, late rows included.

    A batch is first reduced to one row per product.  The retailers for which
    it brings a newer row than the table holds are then rewritten; the others
    stay as they are.  A batch that runs again finds nothing newer.
    """
    spark = stream.sparkSession
    current = scope.current_catalog(stream, expirations, datasets).drop("cutoff_time")
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = report_table.read_current(spark, out_path)
        if stored is None:
            report_table.merge_by_retailer(newest_products(batch), out_path, written)
            return
        arrived = materialize(newest_products(batch), "newest-products")
        both = newest_products(stored.withColumn("_arrived", F.lit(False)).unionByName(
            arrived.withColumn("_arrived", F.lit(True)), allowMissingColumns=True))
        merged = materialize(both.join(maybe_broadcast(arrived.select("retailer_id").distinct()), "retailer_id", "left_semi"), "newest-products")
        changed = merged.where("_arrived").select("retailer_id").distinct()
        if not changed.isEmpty():
            report_table.merge_by_retailer(merged.drop("_arrived").join(maybe_broadcast(changed), "retailer_id", "left_semi"), out_path, written)

    _run(current.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def stream_validation_report(stream: DataFrame, tables: CatalogTables, work_path: str,
                             checkpoint: str) -> None:
    """Keep a per-retailer report table up to date as catalog files arrive.

    The per-value statistics of the report (cell count and smallest product id
    of every distinct value of every attribute) are a streaming aggregate in
    the state store.  Each micro-batch appends the values it changed to a
    change log, and the report of every retailer touched by the batch is
    rebuilt from its statistics alone (never from raw rows) and merged into
    the report table.  A replayed batch adds the same values again, so the
    result does not depend on restarts.
    """
    spark = stream.sparkSession
    stats_path = os.path.join(work_path, "value-stats")
    reports = os.path.join(work_path, "report")
    active = scope.anchor_retailer_names(tables.accounts).select("retailer_id")
    key = list(model.COL) + ["column_value"]

    log, written = ChangeLog(spark, stats_path, key), []
    cells = attribute_cells(scope.current_catalog(stream, tables.expirations, tables.datasets))
    running = cells.groupBy(*key).agg(F.count(F.lit(1)).alias("n_cells"),
                                      F.min("product_id").alias("min_product_id"))

    def refresh(updated: DataFrame, batch_id: int) -> None:
        updated = log.append(updated.withColumns({
            "type_guess": text.type_guess(F.col("column_value")),
            "value_len": text.value_len(F.col("column_value")),
        }), batch_id)
        # The first batch reports every active retailer, so each has its run row
        # even before any of its rows arrive; later batches redo touched ones.
        touched = updated.select("retailer_id").distinct()
        requested = active if batch_id == 0 else touched.join(active, "retailer_id", "left_semi")
        stats = materialize(log.read().join(maybe_broadcast(requested), "retailer_id", "left_semi"), "value-stats")
        parts = report_parts_from_stats(stats, tables, requested)
        report_table.merge_by_retailer(stack_report(parts.runs, parts.datasets, parts.fields), reports, written)

    _run(running.writeStream.outputMode("update").foreachBatch(refresh)
         .option("checkpointLocation", checkpoint))
