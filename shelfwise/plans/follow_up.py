"""Jobs that follow up on catalogs and reports: histories, corrections, overlaps and the regular run.

They take (spark, tables_dir, ...) like the jobs in `jobs.py`. Jobs that write tables or files put them in `out_path`, or in
a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cells, corrections, history, overlaps, profile, schema, scope
from shelfwise.operators import report as rep
from shelfwise.session import materialize, new_work_dir
from shelfwise.sources import report_csv
from shelfwise.sources.tables import CatalogTables, read_table, read_tables, registered_tables

#: Cutoffs between which values are compared by default.
FIRST, SECOND = datetime(2025, 1, 1), datetime(2026, 1, 1)


def _current(t: CatalogTables, active: bool = False) -> DataFrame:
    catalog = scope.with_active_retailer(t.catalog, t.accounts) if active else t.catalog
    return scope.current_catalog(catalog, t.expirations, t.datasets)


def stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of all stored report runs."""
    history_rows = spark.read.parquet(os.path.join(tables_dir, "report_history.parquet"))
    return history_rows.withColumn("run_time", F.col("run_time").cast("timestamp_ntz"))


def retailer_readiness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.readiness_history(stored_reports(spark, tables_dir))


def issue_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.issue_lifetimes(stored_reports(spark, tables_dir))


def daily_validation_run(spark: SparkSession, tables_dir: str, run_time: datetime | None = None, out_path: str | None = None) -> DataFrame:
    """Validate all retailers, compare with each one's last stored run, and write the history with this run added."""
    t, stored = read_tables(spark, tables_dir), stored_reports(spark, tables_dir)
    parts = rep.report_parts(t)
    report = rep.stack_report(parts.runs, parts.datasets, parts.fields)
    run = history.run_for_history(report, run_time or datetime.now())
    path = out_path or new_work_dir(spark, "report-history")
    stored.select(*history.HISTORY_COLUMNS).unionByName(run).write.parquet(path)
    return history.compare_with_last_run(report, stored, parts.anchor.select("retailer_id"))


def attribute_value_drift(spark: SparkSession, tables_dir: str, first: datetime = FIRST, second: datetime = SECOND) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return history.attribute_value_drift(t.catalog, t.datasets, first, second)


def product_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every attribute value of every product with the time that it was valid, written as a table."""
    path = out_path or new_work_dir(spark, "product-history")
    history.product_history(read_table(spark, tables_dir, "catalog")).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlaps.duplicate_attributes(_current(read_tables(spark, tables_dir)))


def cross_dataset_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlaps.cross_dataset_value_conflicts(_current(read_tables(spark, tables_dir)))


def standard_names_for_custom_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlaps.standard_names_for_custom_keys(cells.plain_cells(_current(read_tables(spark, tables_dir)), objects=True))


def correction_list(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every wrong value of every active retailer, also written as CSV files in a folder per retailer."""
    t = read_tables(spark, tables_dir)
    wrong = materialize(corrections.correction_list(cells.attribute_cells(_current(t, active=True)), t.declared_columns), "corrections")
    report_csv.export_by_retailer(wrong, out_path or new_work_dir(spark, "correction-lists"))
    return wrong


def corrected_schema(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One proposed type per attribute, also written as a table of declarations."""
    t = read_tables(spark, tables_dir)
    proposed = materialize(corrections.corrected_schema(cells.attribute_cells(_current(t)), t.declared_columns), "corrected-schema")
    (proposed.select("retailer_id", "dataset_id", "column_name", F.col("proposed_type").alias("data_type"))
     .write.parquet(out_path or new_work_dir(spark, "declarations")))
    return proposed


def multi_string_migration_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    proposed = corrections.corrected_schema(cells.attribute_cells(_current(t)), t.declared_columns)
    return corrections.multi_string_migration_impact(cells.plain_cells(_current(t)), proposed)


def comma_list_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.comma_list_evidence(cells.plain_cells(_current(read_tables(spark, tables_dir))))


def profile_registered_tables(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Comma shapes and declared types of catalogs that are registered tables, by their names alone.

    `names` maps each key of `shelfwise.sources.tables.TABLE_FILES` to its table. Every column of the catalog is profiled.
    """
    t = registered_tables(spark, names, keep_maps=True)
    shapes = profile.shape_counts(profile.value_stats(cells.attribute_cells(_current(t, active=True)), with_sample_id=False))
    return (schema.declared_type_folded(shapes, t.declared_columns)
            .select("retailer_id", "dataset_id", "column_name", F.col("declared_type").alias("column_type"), "type_guess", "k"))
