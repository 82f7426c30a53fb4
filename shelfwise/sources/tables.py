"""Read the catalog and its five configuration tables with declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import model

# File names of the input tables inside a tables folder.
TABLE_FILES = {
    "catalog": "product_catalog",
    "accounts": "retailer_accounts",
    "expirations": "dataset_expirations",
    "datasets": "dataset_info",
    "declared_columns": "dataset_columns",
    "named_columns": "named_dataset_columns",
}

TABLE_SCHEMAS = {
    "catalog": model.CATALOG_SCHEMA,
    "accounts": model.ACCOUNTS_SCHEMA,
    "expirations": model.EXPIRATIONS_SCHEMA,
    "datasets": model.DATASET_INFO_SCHEMA,
    "declared_columns": model.DECLARED_COLUMNS_SCHEMA,
    "named_columns": model.NAMED_COLUMNS_SCHEMA,
}


TEXT_MAP = T.MapType(T.StringType(), T.StringType())


@dataclass(frozen=True)
class CatalogTables:
    """The six relations every job reads."""

    catalog: DataFrame
    accounts: DataFrame
    expirations: DataFrame
    datasets: DataFrame
    declared_columns: DataFrame
    named_columns: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{TABLE_FILES[name]}.parquet")


def with_declared_types(df: DataFrame, name: str, keep_maps: bool = False) -> DataFrame:
    """A frame with the types that the table `name` declares; further columns stay as they are.

    `archived` may come as 0 and 1, and `custom` as a map, a struct or a variant instead of JSON text. With `keep_maps`
    a map from key to text stays one, which cells can be made from without writing and parsing JSON.
    """
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}

    def typed(field: T.StructField) -> Column:
        wanted, column = declared.get(field.name, field.dataType), F.col(f"`{field.name}`")
        if field.dataType == wanted or (keep_maps and field.name == "custom" and field.dataType == TEXT_MAP):
            return column
        if field.name == "custom":
            return F.to_json(column).alias(field.name)
        return column.cast(wanted).alias(field.name)

    return df.select(*map(typed, df.schema.fields))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as Parquet, with all its columns."""
    return with_declared_types(spark.read.parquet(table_path(tables_dir, name)), name)


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide product table; `custom` stays JSON text until it is needed."""
    return read_table(spark, tables_dir, "catalog")


def read_tables(spark: SparkSession, tables_dir: str) -> CatalogTables:
    """All six tables of a folder; scans are lazy, so unused ones cost nothing."""
    return CatalogTables(**{name: read_table(spark, tables_dir, name) for name in TABLE_FILES})


def registered_tables(spark: SparkSession, names: dict[str, str], keep_maps: bool = False) -> CatalogTables:
    """The six relations from tables or views of the catalog; `names` maps each key of `TABLE_FILES` to its table."""
    return CatalogTables(**{name: with_declared_types(spark.table(names[name]), name, keep_maps) for name in TABLE_FILES})
