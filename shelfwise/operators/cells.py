"""Unpivot product rows into attribute cells.

A cell is one (retailer, dataset, product, attribute name, value) row.  The
standard columns are unpivoted by an Expand and the custom object's keys by an
explode; each reads only the columns that it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shelfwise import model
from shelfwise.functions import custom as cj
from shelfwise.functions import text

CELL_COLUMNS = ("retailer_id", "dataset_id", "product_id", "column_name",
                "column_value", "type_guess", "value_len")


def report_attribute_columns(rows: DataFrame) -> list[str]:
    """Standard attribute columns of a catalog frame: all but the bookkeeping ones, known to the schema or not."""
    return [c for c in rows.columns if c not in model.REPORT_EXCLUDED_COLUMNS + model.JOINED_COLUMNS]


def _standard_entries(columns: list[str], upper: bool) -> Column:
    return F.array(*[
        F.struct(F.lit(c.upper() if upper else c).alias("key"),
                 F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns
    ])


def _empty_entries() -> Column:
    return F.array().cast("array<struct<key:string,value:string>>")


def cell_entries(rows: DataFrame, standard_columns: list[str] | None = None) -> Column:
    """Per row, the array of (key, value) entries of all its cells."""
    columns = standard_columns if standard_columns is not None else report_attribute_columns(rows)
    return F.concat(
        _standard_entries(columns, upper=True),
        F.coalesce(F.map_entries(cj.custom_text_map(F.col("custom"))), _empty_entries()),
    )


def row_attribute_names(rows: DataFrame, standard_columns: list[str] | None = None) -> Column:
    """Per row, the distinct names of its non-blank cells."""
    entries = F.filter(cell_entries(rows, standard_columns), lambda e: ~text.is_blank(e["value"]))
    return F.array_distinct(F.transform(entries, lambda e: e["key"]))


def standard_cells(rows: DataFrame, columns: list[str], upper: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cell per row and standard column, NULLs included, by an unpivot.

    The unpivot plans as an Expand, which stays inside whole-stage codegen.
    `keep` names further columns that each cell takes from its row.
    """
    names = [c.upper() if upper else c for c in columns]
    wide = rows.select("retailer_id", "dataset_id", F.col("id").alias("product_id"), *keep,
                       *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(columns, names)])
    return wide.unpivot(["retailer_id", "dataset_id", "product_id", *keep], [F.col(f"`{n}`") for n in names],
                        "column_name", "column_value")


def raw_cells(rows: DataFrame, standard_columns: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every cell of every row, blanks and NULLs included.

    Standard columns are named in upper case and cast to text (decimals keep
    their scale, booleans read true/false, timestamps yyyy-MM-dd HH:mm:ss plus
    any fraction); custom keys keep their case and read as text.  A key in
    both sources gives two cells, and a custom JSON null is a NULL.  The two
    sources are separate narrow reads of the same rows, so each reads only
    the columns it needs; `from_custom` tells them apart.
    """
    columns = standard_columns if standard_columns is not None else [c for c in report_attribute_columns(rows) if c not in keep]
    standard = standard_cells(rows, columns, keep=keep).withColumn("from_custom", F.lit(False))
    custom = custom_key_cells(rows, keep).withColumn("from_custom", F.lit(True))
    return standard.unionByName(custom)


def drop_blank_values(cells: DataFrame) -> DataFrame:
    """Drop cells whose value is NULL, empty or only U+0020 spaces; survivors stay untrimmed."""
    return cells.filter(~text.is_blank(F.col("column_value")))


def classify_delimiter(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add each cell's comma shape (`type_guess`) and character length (`value_len`)."""
    return cells.select(
        "retailer_id", "dataset_id", "product_id", *keep, "column_name", "column_value",
        text.type_guess(F.col("column_value")).alias("type_guess"),
        text.value_len(F.col("column_value")).alias("value_len"),
    )


def attribute_cells(rows: DataFrame, standard_columns: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank cells with their comma shape and length (the report's cells)."""
    return classify_delimiter(drop_blank_values(raw_cells(rows, standard_columns, keep)), keep)


def plain_cells(rows: DataFrame, objects: bool = False) -> DataFrame:
    """Non-blank cells with `from_custom` and `value_json`.

    Custom values that are or contain a JSON object are left out, or only those that are one if `objects`.

    `value_json` is a custom value's compact JSON text and NULL for standard columns. It tells a JSON array from a
    string that looks like one.
    """
    standard = standard_cells(rows, report_attribute_columns(rows)).withColumns(
        {"value_json": F.lit(None).cast("string"), "from_custom": F.lit(False)})
    custom = (rows.select("retailer_id", "dataset_id", F.col("id").alias("product_id"),
                          F.explode(cj.custom_json_map(F.col("custom"))).alias("column_name", "value"))
              .select("retailer_id", "dataset_id", "product_id", "column_name", F.col("value.text").alias("column_value"),
                      F.col("value.json").alias("value_json"), F.lit(True).alias("from_custom"))
              .where(~(F.col("value_json").startswith("{") if objects else cj.holds_object(F.col("value_json")))))
    return drop_blank_values(standard.unionByName(custom))


def listed_attribute_cells(rows: DataFrame,
                           attributes: tuple[str, ...] = model.AUDIT_ATTRIBUTES) -> DataFrame:
    """The audit's cells: listed standard attributes and every custom key.

    Standard attributes are named in lower case and omitted when NULL (empty
    strings stay); custom keys keep JSON null and blank values.  Each cell has
    `value_text` (what the shape test reads) and `value_json` (what the audit
    groups on, so `5` and `"5"` differ while a custom `mpn` string merges with
    the standard `mpn`).
    """
    present = [a for a in attributes if a in rows.columns]
    standard = (standard_cells(rows, present, upper=False)
                .filter(F.col("column_value").isNotNull())
                .select("retailer_id", "dataset_id", "product_id", "column_name",
                        F.col("column_value").alias("value_text"),
                        text.json_quote(F.col("column_value")).alias("value_json")))
    custom = (rows.select("retailer_id", "dataset_id", F.col("id").alias("product_id"),
                          F.explode(cj.custom_json_map(F.col("custom"))))
              .select("retailer_id", "dataset_id", "product_id",
                      F.col("key").alias("column_name"),
                      F.col("value")["text"].alias("value_text"),
                      F.col("value")["json"].alias("value_json")))
    return standard.unionByName(custom)


def custom_key_cells(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per custom key of each row whose custom is a valid object, or already a map of texts."""
    is_map = isinstance(rows.schema["custom"].dataType, MapType)
    return (rows.select("retailer_id", "dataset_id", F.col("id").alias("product_id"), *keep,
                        F.explode(F.col("custom") if is_map else cj.custom_text_map(F.col("custom"))))
            .withColumnRenamed("key", "column_name")
            .withColumnRenamed("value", "column_value"))
