"""Validate raw catalog rows on the way in and quarantine bad custom objects.

A row passes when `custom` is NULL or is one JSON object with pairwise
distinct keys.  Otherwise it is set aside with a reason: `not_json` (does not
parse, including empty and truncated text), `not_object` (parses, but the top
level is an array, null, number or string) or `duplicate_key` (an object that
repeats a key exactly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import custom as cj

NOT_JSON, NOT_OBJECT, DUPLICATE_KEY = "not_json", "not_object", "duplicate_key"
QUARANTINE_COLUMNS = ("retailer_id", "dataset_id", "id", "update_time", "custom", "reason")
#: Both tables lie in one folder, so that one write fills them: `table=passing/retailer_id=R` and `table=quarantine/retailer_id=R`.
TABLE, PASSING, QUARANTINE = "table", "passing", "quarantine"


def custom_reject_reason(custom: Column) -> Column:
    """NULL for a passing row, else why its custom object is rejected."""
    def of_object(found: Column) -> Column:
        return (F.when(F.coalesce(F.size(found), F.lit(-1)) != 1, F.lit(NOT_JSON))
                .when(~cj.has_distinct_keys(found[0]), F.lit(DUPLICATE_KEY)))

    return (F.when(custom.isNull(), F.lit(None).cast("string"))
            .when(cj.starts_object(custom), F.transform(F.array(cj.json_values(custom, "map<string,string>")), of_object)[0])
            .when(cj.is_json(custom), F.lit(NOT_OBJECT))
            .otherwise(F.lit(NOT_JSON)))


def tag_rows(rows: DataFrame) -> DataFrame:
    """Rows with the `reason` why they are rejected, and the `table` that they belong in."""
    return (rows.withColumn("reason", custom_reject_reason(F.col("custom")))
            .withColumn(TABLE, F.when(F.col("reason").isNull(), F.lit(PASSING)).otherwise(F.lit(QUARANTINE))))


def write_ingest(rows: DataFrame, path: str) -> None:
    """Write passing and failing rows in one pass, partitioned by table and retailer.

    The rebalance keeps a small retailer's rows in one file, and adaptive execution deals a large one's to several tasks.
    """
    tagged = tag_rows(rows).hint("rebalance", TABLE, "retailer_id")
    tagged.write.mode("overwrite").partitionBy(TABLE, "retailer_id").parquet(path)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (spark.read.parquet(path).where(F.col(TABLE) == table).drop(TABLE)
            .withColumn("retailer_id", F.col("retailer_id").cast("long")))


def read_passing(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PASSING).drop("reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, QUARANTINE).select(*QUARANTINE_COLUMNS)
