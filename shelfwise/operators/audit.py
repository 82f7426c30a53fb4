"""The attribute audit: distinct values per attribute and comma shape.

Unlike the report, the audit counts distinct values (not cells), keeps JSON
null and blank custom values, profiles a fixed list of 30 standard attributes
under lower-case names, and matches the schema by exact-case name without
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators import schema, scope
from shelfwise.operators.cells import listed_attribute_cells
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.sources.tables import CatalogTables

AUDIT_COLUMNS = ("retailer_id", "retailer_name", "dataset_id", "dataset_name",
                 "column_name", "column_type", "type_guess", "k")

GROUP = ["retailer_id", "dataset_id", "column_name", "value_json", "value_text"]


def exclude_attributes(cells: DataFrame, names) -> DataFrame:
    """Drop cells whose attribute name is exactly one of `names` (case-sensitive)."""
    names = list(names)
    return cells.filter(~F.col("column_name").isin(*names)) if names else cells


def value_groups(cells: DataFrame) -> DataFrame:
    """Distinct (column, value) groups with their cell count `k`.

    A custom value groups by its JSON text, so `5` and `"5"` stay apart;
    `value_text` is determined by `value_json` and only rides along.
    """
    return cells.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("long").alias("k"))


def value_frequencies(cells: DataFrame, active_names: DataFrame) -> DataFrame:
    """Cells per value, counting each current row once per active retailer name.

    Counting over the current rows and scaling by the number of names equals
    counting over rows joined to the names, without multiplying the cells.
    """
    names = active_names.groupBy("retailer_id").agg(F.count(F.lit(1)).alias("_names"))
    return (value_groups(cells).join(maybe_broadcast(names), "retailer_id", "inner")
            .select("retailer_id", "dataset_id", "column_name", "value_json",
                    (F.col("k") * F.col("_names")).cast("long").alias("k")))


def distinct_value_shapes(groups: DataFrame) -> DataFrame:
    """Distinct value groups per attribute and shape; JSON null reads no-comma."""
    return (groups.withColumn("type_guess", text.type_guess(F.col("value_text")))
            .groupBy("retailer_id", "dataset_id", "column_name", "type_guess")
            .agg(F.count(F.lit(1)).cast("long").alias("k")))


def order_audit(audit: DataFrame) -> DataFrame:
    """By retailer name, attribute, dataset name, then k descending (NULL largest)."""
    return audit.orderBy(
        F.col("retailer_name").asc_nulls_last(), F.col("column_name").asc_nulls_last(),
        F.col("dataset_name").asc_nulls_last(), F.col("k").desc_nulls_first(),
        "retailer_id", "dataset_id", "type_guess")


def audit_cells(tables: CatalogTables, retailer_id=None, dataset_id=None) -> DataFrame:
    """Audit cells of the current rows of one retailer (and dataset), or of all that have an active name."""
    catalog = scope.with_active_retailer(tables.catalog, tables.accounts)
    if retailer_id is not None or dataset_id is not None:
        catalog = scope.scope_catalog(catalog, retailer_id, dataset_id)
    current = scope.current_catalog(catalog, tables.expirations, tables.datasets)
    return listed_attribute_cells(current)


def attribute_audit(tables: CatalogTables, retailer_id=None, exclude=(),
                    ordered: bool = True, dataset_id=None) -> DataFrame:
    """Per retailer name, dataset, attribute and shape: distinct values `k`.

    Rows repeat once per active name of the retailer and per matching
    named-schema row; `retailer_id=None` audits every active retailer, and
    `dataset_id` narrows the audit to one dataset.
    """
    cells = exclude_attributes(audit_cells(tables, retailer_id, dataset_id), exclude)
    shapes = distinct_value_shapes(value_groups(cells))
    names = scope.active_retailers(tables.accounts)
    if retailer_id is not None:
        names = scope.scope_catalog(names, retailer_id)
    out = scope.attach_retailer_name(shapes, names)
    out = schema.attach_schema_exact(out, tables.named_columns).select(*AUDIT_COLUMNS)
    return order_audit(out) if ordered else out
