"""Catalogs and reports over time: newest versions, value histories, drift, and the life of each issue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import text
from shelfwise.operators import cells, views

PRODUCT = ["retailer_id", "dataset_id", "id"]
ISSUE = ["retailer_id", "dataset_id", "column_name", "issue_reason"]
HISTORY_COLUMNS = ("run_time", "record_type", "retailer_id", "retailer_name", "dataset_id", "dataset_name", "column_name",
                   "column_type", "type_guess", "k", "issue_flag_product_type_escaping", "issue_flag_multistring_misuse",
                   "recommended_type", "severity", "issue_reason")


def newest_products(rows: DataFrame) -> DataFrame:
    """One row per product: the greatest update_time, then custom, title, product_type and the remaining columns; NULL is smallest."""
    first = ["update_time", "custom", "title", "product_type"]
    rest = [c for c in rows.columns if c not in PRODUCT + first]
    newest = rows.groupBy(*PRODUCT).agg(F.max(F.struct(*first, *[F.col(f"`{c}`") for c in rest])).alias("_row"))
    return newest.select(*[c if c in PRODUCT else F.col("_row")[c].alias(c) for c in rows.columns])


def product_history(catalog: DataFrame) -> DataFrame:
    """Every attribute value of every product with the time that it was valid: a catalog that can be read as of any moment.

    A product's versions are its distinct update times. One row stands for a longest run of successive versions that all
    hold the value; `valid_to` is the next version, and NULL while the value still holds. Rows without a time are left out.

    Rows are shuffled once, by product. The cells are exploded from them afterwards and stay where they are, as all later
    steps work on one product.
    """
    by_time = Window.partitionBy(*PRODUCT).orderBy("update_time")
    later = F.lead("update_time").over(by_time)
    dated = (catalog.where(F.col("update_time").isNotNull())
             .select(*PRODUCT, "update_time", cells.cell_entries(catalog).alias("_cells"),
                     F.dense_rank().over(by_time).alias("_version"), later.alias("_later"))
             # Rows of one time but the last are followed by another of the same time.
             .withColumn("_next", F.max(F.when(F.col("_later") > F.col("update_time"), F.col("_later")))
                         .over(Window.partitionBy(*PRODUCT, "update_time"))))
    held = (dated.select(*PRODUCT, "update_time", "_version", "_next", F.explode("_cells").alias("_cell"))
            .select(*PRODUCT, F.col("_cell.key").alias("column_name"), F.col("_cell.value").alias("column_value"),
                    "update_time", "_version", "_next")
            .where(~text.is_blank(F.col("column_value"))).distinct())
    value = [*PRODUCT, "column_name", "column_value"]
    spell = F.col("_version") - F.row_number().over(Window.partitionBy(*value).orderBy("_version"))
    return (held.withColumn("_spell", spell).groupBy(*value, "_spell")
            .agg(F.min("update_time").alias("valid_from"), F.max_by("_next", "_version").alias("valid_to"),
                 F.count("*").alias("n_versions"))
            .select("retailer_id", "dataset_id", F.col("id").alias("product_id"), "column_name", "column_value",
                    "valid_from", "valid_to", "n_versions"))


def attribute_value_drift(catalog: DataFrame, datasets: DataFrame, first: datetime, second: datetime) -> DataFrame:
    """Values and comma shapes of an attribute that occur only before or only after the second cutoff.

    Before is from `first` up to `second`, and after is from `second` on. Only datasets with an unarchived info row count,
    and each catalog row counts once. One aggregate of the cells gives both sides.
    """
    live = datasets.where(F.col("archive_time").isNull()).select("dataset_id").distinct()
    time = F.col("update_time")
    rows = catalog.where(time >= F.lit(first)).join(live, "dataset_id", "left_semi").withColumn("_after", (time >= F.lit(second)).cast("long"))
    sides = [F.sum("_after").alias("_n_after"), F.sum(1 - F.col("_after")).alias("_n_before")]
    per_value = cells.attribute_cells(rows, keep=("_after",)).groupBy(*model.COL, "column_value").agg(*sides)
    per_shape = (per_value.groupBy(*model.COL, text.type_guess(F.col("column_value")).alias("item"))
                 .agg(F.sum("_n_after").alias("_n_after"), F.sum("_n_before").alias("_n_before")).withColumn("kind", F.lit("shape")))
    both = per_value.withColumnRenamed("column_value", "item").withColumn("kind", F.lit("value")).unionByName(per_shape)
    return (both.where((F.col("_n_after") == 0) | (F.col("_n_before") == 0))
            .select(*model.COL, "kind", "item", F.when(F.col("_n_after") == 0, "vanished").otherwise("appeared").alias("change"),
                    (F.col("_n_after") + F.col("_n_before")).alias("n_cells")))


def _counting_fields(history: DataFrame) -> DataFrame:
    """Field rows with a dataset of each date's latest run per retailer, with `run_date`.

    A retailer's latest run of a date is found over all its rows, so a run without field rows leaves the date empty.
    """
    dated = history.withColumn("run_date", F.to_date("run_time"))
    latest = dated.groupBy("retailer_id", "run_date").agg(F.max("run_time").alias("run_time"))
    return (dated.join(latest, ["retailer_id", "run_date", "run_time"], "left_semi")
            .where((F.col("record_type") == model.FIELD) & F.col("dataset_id").isNotNull()))


def _readiness(level: Column) -> Column:
    return F.when(level == 2, model.NOT_READY).when(level == 1, model.READY_WITH_FIXES).when(level == 0, model.READY)


def readiness_history(history: DataFrame) -> DataFrame:
    """Readiness of each dataset per run date, with the step from its preceding date and the retailer's worst dataset."""
    def count(level: str) -> Column:
        return F.sum(F.when(F.col("severity") == level, 1).otherwise(0)).alias(f"{level.lower()}_issues")

    daily = (_counting_fields(history).groupBy("retailer_id", "dataset_id", "run_date").agg(count(model.HIGH), count(model.MEDIUM))
             .withColumn("_level", F.when(F.col("high_issues") > 0, 2).when(F.col("medium_issues") > 0, 1).otherwise(0)))
    before = F.lag("_level").over(Window.partitionBy("retailer_id", "dataset_id").orderBy("run_date"))
    worst = F.max("_level").over(Window.partitionBy("retailer_id", "run_date"))
    return daily.withColumns({"_before": before, "_worst": worst}).select(
        "retailer_id", "dataset_id", "run_date", "high_issues", "medium_issues", _readiness(F.col("_level")).alias("readiness"),
        _readiness(F.col("_worst")).alias("retailer_readiness"), _readiness(F.col("_before")).alias("previous_readiness"),
        F.when(F.col("_before").isNull(), "first").when(F.col("_level") < F.col("_before"), "improved")
        .when(F.col("_level") > F.col("_before"), "worsened").otherwise("unchanged").alias("trend"))


def issue_lifetimes(history: DataFrame) -> DataFrame:
    """One row per spell of an issue: a longest run of the dataset's successive run dates that all show it.

    `resolved` is the dataset's next date after the spell, NULL while the issue is open. Dates on which the dataset has no
    rows don't count, and an issue that comes back starts a new spell.
    """
    fields = _counting_fields(history)
    in_order = Window.partitionBy("retailer_id", "dataset_id").orderBy("run_date")
    dates = (fields.select("retailer_id", "dataset_id", "run_date").distinct()
             .withColumns({"_n": F.row_number().over(in_order), "_next": F.lead("run_date").over(in_order)}))
    shown = (fields.where(F.col("severity").isin(model.HIGH, model.MEDIUM)).select(*ISSUE, "run_date").distinct()
             .join(dates, ["retailer_id", "dataset_id", "run_date"]))
    spell = F.col("_n") - F.row_number().over(Window.partitionBy(*ISSUE).orderBy("run_date"))
    return (shown.withColumn("_spell", spell).groupBy(*ISSUE, "_spell")
            .agg(F.min("run_date").alias("opened"), F.max("run_date").alias("last_seen"), F.max_by("_next", "run_date").alias("resolved"),
                 F.count("*").alias("n_dates")).drop("_spell"))


def run_for_history(report: DataFrame, run_time: datetime) -> DataFrame:
    """A report's run and field rows in the columns in which runs are stored; each run row names its retailer."""
    kept = report.where(F.col("record_type").isin(model.RUN_SUMMARY, model.FIELD)).withColumn("run_time", F.lit(run_time).cast("timestamp_ntz"))
    return kept.select(*HISTORY_COLUMNS)


def compare_with_last_run(report: DataFrame, history: DataFrame, retailers: DataFrame) -> DataFrame:
    """Each issue of today's report or of a retailer's last stored run, as new, open, resolved or not assessed.

    An issue is not assessed when it was stored and its dataset has no field rows today. If a retailer's last run has no
    field rows, it has no stored issues, whatever earlier runs held.
    """
    latest = history.groupBy("retailer_id").agg(F.max("run_time").alias("run_time"))
    stored = (history.join(latest, ["retailer_id", "run_time"], "left_semi").join(retailers, "retailer_id", "left_semi")
              .where((F.col("record_type") == model.FIELD) & F.col("dataset_id").isNotNull() & F.col("severity").isin(model.HIGH, model.MEDIUM)))
    assessed = views.field_rows(report).select("retailer_id", "dataset_id").distinct().withColumn("_assessed", F.lit(True))
    both = (views.issue_rows(report).select(*ISSUE, F.lit(1).alias("_today"), F.lit(0).alias("_stored"))
            .unionByName(stored.select(*ISSUE, F.lit(0).alias("_today"), F.lit(1).alias("_stored"))))
    return (both.groupBy(*ISSUE).agg(F.max("_today").alias("_today"), F.max("_stored").alias("_stored"))
            .join(assessed, ["retailer_id", "dataset_id"], "left")
            .select(*ISSUE, F.when(F.col("_today") + F.col("_stored") == 2, "open").when(F.col("_today") == 1, "new")
                    .when(F.col("_assessed"), "resolved").otherwise("not assessed").alias("status")))
