"""Export and re-import report rows as CSV without losing any value.

Values are quoted RFC-4180 style (a quote inside a value is doubled), no
whitespace is trimmed on either side, an empty string is written as `""`
while NULL is written as nothing, and reading uses the declared schema, so
ids stay text: leading zeros and 20-digit numbers survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a quoted empty field reads as before it is turned back into ''; the
# reader would otherwise fold it into NULL, which is written as nothing.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write report rows as CSV part files with a header."""
    report.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def export_by_retailer(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files in one folder per retailer, a large retailer's by several tasks."""
    rows.hint("rebalance", "retailer_id").write.partitionBy("retailer_id").options(**WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported report rows back with an explicit schema (never inferred)."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
