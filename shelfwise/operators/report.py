"""Assemble the validation report: field profiles, labels and roll-ups.

The report has three record kinds in one 22-column relation: FIELD rows (one
per dataset, attribute and comma shape, with the rule verdicts), one
DATASET_SUMMARY row per dataset and name, and one RUN_SUMMARY row per
requested retailer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import rules, text
from shelfwise.operators import profile, schema, scope
from shelfwise.operators.cells import attribute_cells
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.session import materialize
from shelfwise.sources.tables import CatalogTables

PROFILE_COLUMNS = (
    "retailer_id", "retailer_name", "dataset_id", "dataset_name", "column_name",
    "column_type", "type_guess", "k", "total_rows_with_value", "approx_distinct_values",
    "sample_product_id", "sample_value", "longest_value_1", "longest_value_2",
    "longest_value_3",
)

LABEL_COLUMNS = (
    "record_type", "retailer_id", "dataset_id", "dataset_name", "column_name",
    "column_type", "type_guess", "k", "sample_value", "sample_quote_count",
    "issue_flag_product_type_escaping", "issue_flag_multistring_misuse",
    "recommended_type", "severity", "issue_reason",
)

SUMMARY_COLUMNS = ("record_type", "retailer_id", "retailer_name", "dataset_id",
                   "dataset_name", "severity", "issue_reason")


def field_profile(cells: DataFrame, tables: CatalogTables, anchor: DataFrame,
                  exact_distinct: bool = True, stats: DataFrame | None = None) -> DataFrame:
    """One row per dataset, attribute and shape (and per matching schema row).

    Only retailers present in `anchor` (one name each) produce rows.  The
    declarations come from `tables` and match ignoring case, as
    `resolve_schema` pairs them with dataset names and info rows.  With
    `exact_distinct`, `approx_distinct_values` holds the exact count, which
    comes free from the per-value aggregate; otherwise a HyperLogLog estimate.
    `stats` is the cells' `value_stats` when the caller already has it.
    """
    if stats is None:
        stats = profile.value_stats(cells)
    # The statistics are read twice: counts per shape, and top values per shape.
    shapes = profile.shape_profile(stats).withColumnRenamed("distinct_values", "approx_distinct_values")
    if not exact_distinct:
        shapes = shapes.drop("total_rows_with_value", "approx_distinct_values").join(
            profile.column_summary_approx(cells), list(model.COL), "left")
    out = scope.attach_retailer_name(shapes, anchor)
    out = schema.attach_declarations(out, tables.declared_columns, tables.named_columns, tables.datasets)
    out = out.join(profile.shape_extremes(stats), list(model.SHAPE), "left")
    return out.select(*PROFILE_COLUMNS)


def label_fields(profiled: DataFrame) -> DataFrame:
    """FIELD rows: the profile plus quote count, both flags, recommendation,
    severity and reason, as the 22 report columns."""
    name, ctype, guess = F.col("column_name"), F.col("column_type"), F.col("type_guess")
    q = text.quote_count(F.col("sample_value"))
    out = profiled.withColumns({
        "record_type": F.lit(model.FIELD),
        "sample_quote_count": q,
    })
    out = out.withColumns({
        "issue_flag_product_type_escaping": rules.escaping_flag(name, guess, F.col("sample_quote_count")),
        "issue_flag_multistring_misuse": rules.misuse_flag(name, ctype, guess),
        "recommended_type": rules.recommend_type(name, ctype, guess),
    })
    out = out.withColumns({
        "severity": rules.severity(F.col("issue_flag_product_type_escaping"),
                                   F.col("issue_flag_multistring_misuse")),
        "issue_reason": rules.issue_reason(F.col("issue_flag_product_type_escaping"),
                                           F.col("issue_flag_multistring_misuse")),
    })
    return out.select(*model.REPORT_COLUMNS)


def _count_severity(level: str) -> Column:
    return F.sum(F.when(F.col("severity") == F.lit(level), 1).otherwise(0)).cast("long")


def dataset_summary(labelled: DataFrame) -> DataFrame:
    """Readiness per retailer, dataset and dataset name (a NULL name is its own group)."""
    g = (labelled.groupBy("retailer_id", "retailer_name", "dataset_id", "dataset_name")
         .agg(_count_severity(model.HIGH).alias("_h"), _count_severity(model.MEDIUM).alias("_m")))
    return g.select(
        F.lit(model.DATASET_SUMMARY).alias("record_type"),
        "retailer_id", "retailer_name", "dataset_id", "dataset_name",
        F.when(F.col("_h") > 0, F.lit(model.NOT_READY))
        .when(F.col("_m") > 0, F.lit(model.READY_WITH_FIXES))
        .otherwise(F.lit(model.READY)).alias("severity"),
        F.concat(F.lit("high_issues="), F.col("_h").cast("string"),
                 F.lit("; medium_issues="), F.col("_m").cast("string")).alias("issue_reason"),
    )


def run_summary(labelled: DataFrame, requested: DataFrame, anchor: DataFrame) -> DataFrame:
    """Exactly one completeness row per requested retailer id.

    The reason is NULL when the retailer has no field rows, as a sum over no
    rows is NULL and concatenation propagates it.
    """
    counts = labelled.groupBy("retailer_id").agg(
        F.sum(F.when(F.col("column_type").isNull(), 1).otherwise(0)).cast("long").alias("_n"),
        F.count_distinct("dataset_id").cast("long").alias("_m"),
    )
    ids = requested.select("retailer_id").distinct()
    out = (ids.join(maybe_broadcast(anchor), "retailer_id", "left")
           .join(counts, "retailer_id", "left"))
    return out.select(
        F.lit(model.RUN_SUMMARY).alias("record_type"), "retailer_id", "retailer_name",
        F.concat(F.lit("columns_missing_schema_type="), F.col("_n").cast("string"),
                 F.lit("; datasets_analysed="), F.col("_m").cast("string")).alias("issue_reason"),
    )


def stack_report(run: DataFrame, datasets: DataFrame, fields: DataFrame) -> DataFrame:
    """The three record kinds in one relation, padded with typed NULLs."""
    stacked = run.unionByName(datasets, allowMissingColumns=True).unionByName(
        fields, allowMissingColumns=True)
    return stacked.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in model.REPORT_SCHEMA.fields])


def order_report(report: DataFrame) -> DataFrame:
    """Run row, dataset rows, field rows; then name, column, severity and k.

    NULL sorts as the largest value (last ascending, first descending), and
    `severity` descends alphabetically (NONE, MEDIUM, HIGH).  Retailer,
    dataset id and shape break the remaining ties.
    """
    kind = (F.when(F.col("record_type") == model.RUN_SUMMARY, 0)
            .when(F.col("record_type") == model.DATASET_SUMMARY, 1).otherwise(2))
    return report.orderBy(
        F.col("retailer_id").asc_nulls_last(), kind,
        F.col("dataset_name").asc_nulls_last(), F.col("column_name").asc_nulls_last(),
        F.col("severity").desc_nulls_first(), F.col("k").desc_nulls_first(),
        F.col("dataset_id").asc_nulls_last(), F.col("type_guess").asc_nulls_last(),
    )


@dataclass(frozen=True)
class ReportParts:
    profile: DataFrame
    fields: DataFrame
    datasets: DataFrame
    runs: DataFrame
    anchor: DataFrame


def requested_ids(spark, retailer_id) -> DataFrame:
    ids = list(retailer_id) if isinstance(retailer_id, (list, tuple, set)) else [retailer_id]
    return spark.createDataFrame([(int(i),) for i in ids], "retailer_id long")


def report_parts(tables: CatalogTables, retailer_id=None, exact_distinct: bool = True,
                 requested: DataFrame | None = None, sample_ids: bool = True) -> ReportParts:
    """Every stage of the report for one retailer, a list of them, or all (None).

    In all-retailer mode the retailers are those with an active name, and each
    gets the rows it would get alone: every operator groups by retailer.
    `requested` (a frame of retailer ids) overrides which retailers get a run
    row; by default the given ids, or every retailer with an active name.
    Without `sample_ids`, no sample names its product: the smallest id is text,
    for which Spark sorts all cells, while counts alone are hashed.
    """
    spark = tables.catalog.sparkSession
    anchor = scope.anchor_retailer_names(tables.accounts)
    catalog = tables.catalog
    if retailer_id is not None:
        catalog = scope.scope_catalog(catalog, retailer_id)
        anchor = scope.scope_catalog(anchor, retailer_id)
        default_requested = requested_ids(spark, retailer_id)
    else:
        # Retailers without an active name have no report, so their rows leave before they are unpivoted.
        catalog = scope.with_active_retailer(catalog, tables.accounts)
        default_requested = anchor.select("retailer_id")
    if requested is None:
        requested = default_requested
    current = scope.current_catalog(catalog, tables.expirations, tables.datasets)
    cells = attribute_cells(current)
    # The per-value statistics feed four aggregates; they are computed once and
    # read back from the checkpoint folder rather than once per consumer.
    stats = profile.value_stats(cells, sample_ids)
    if not sample_ids:
        stats = stats.withColumn("min_product_id", F.lit(None).cast("string"))
    stats = materialize(stats, "value-stats")
    return report_parts_from_stats(stats, tables, requested, anchor, retailer_id,
                                   cells=None if exact_distinct else cells)


def report_parts_from_stats(stats: DataFrame, tables: CatalogTables, requested: DataFrame,
                            anchor: DataFrame | None = None, retailer_id=None,
                            cells: DataFrame | None = None) -> ReportParts:
    """The report stages from per-value statistics (`profile.value_stats`).

    This is where an incremental run enters: statistics kept up to date by a
    stream give the same report as statistics of the whole catalog.  With
    `cells`, distinct counts are HyperLogLog estimates over them.
    """
    if anchor is None:
        anchor = scope.anchor_retailer_names(tables.accounts)
    if retailer_id is not None:
        tables = replace(tables,
                         declared_columns=scope.scope_catalog(tables.declared_columns, retailer_id),
                         named_columns=scope.scope_catalog(tables.named_columns, retailer_id))
    profiled = field_profile(cells, tables, anchor, cells is None, stats)
    # The labelled rows feed three record kinds; they are written once too.
    fields = materialize(label_fields(profiled), "field-rows")
    return ReportParts(profiled, fields, dataset_summary(fields),
                       run_summary(fields, requested, anchor), anchor)


def validation_report(tables: CatalogTables, retailer_id=None, exact_distinct: bool = True,
                      ordered: bool = True) -> DataFrame:
    """The 22-column readiness report (run, dataset and field rows)."""
    parts = report_parts(tables, retailer_id, exact_distinct)
    report = stack_report(parts.runs, parts.datasets, parts.fields)
    return order_report(report) if ordered else report
