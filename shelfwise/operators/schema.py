"""Declared schema: deduplication, dataset names and the two matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import maybe_broadcast


def dedupe_schema(declared: DataFrame) -> DataFrame:
    """One declaration per retailer, dataset and lower-cased name.

    The kept row has the smallest name in binary order ('Brand' beats
    'brand'), then the smallest type with NULL last; `data_type` becomes
    `column_type`.
    """
    w = (Window.partitionBy("retailer_id", "dataset_id", F.lower("column_name"))
         .orderBy(F.col("column_name").asc_nulls_last(), F.col("data_type").asc_nulls_last()))
    return (declared.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("retailer_id", "dataset_id", "column_name",
                    F.col("data_type").alias("column_type")))


def dataset_names(named: DataFrame) -> DataFrame:
    """Distinct (retailer_id, dataset_id, dataset_name); a NULL name is a value."""
    return named.select("retailer_id", "dataset_id", "dataset_name").distinct()


def resolve_schema(declared: DataFrame, named: DataFrame, datasets: DataFrame) -> DataFrame:
    """Deduplicated declarations with every dataset name, once per dataset_info row.

    Archived datasets stay; a dataset without an info row drops out and one
    with two info rows repeats.
    """
    names = dataset_names(named)
    info = datasets.select("dataset_id")
    return (dedupe_schema(declared)
            .join(maybe_broadcast(names), ["retailer_id", "dataset_id"], "left")
            .join(maybe_broadcast(info), "dataset_id", "inner")
            .select("retailer_id", "dataset_id", "dataset_name", "column_name", "column_type"))


def attach_schema_folded(df: DataFrame, schema: DataFrame) -> DataFrame:
    """Left join on retailer, dataset and upper-cased attribute name.

    Adds `dataset_name` and `column_type`; `MPN` and `mpn` match one
    declaration, and several matching rows repeat the input row.
    """
    s = maybe_broadcast(schema.select(
        F.col("retailer_id").alias("_s_r"), F.col("dataset_id").alias("_s_d"),
        F.upper("column_name").alias("_s_name"), "dataset_name", "column_type"))
    cond = ((F.col("retailer_id") == F.col("_s_r")) & (F.col("dataset_id") == F.col("_s_d"))
            & (F.upper(F.col("column_name")) == F.col("_s_name")))
    return df.join(s, cond, "left").drop("_s_r", "_s_d", "_s_name")


def attach_schema_exact(df: DataFrame, named: DataFrame) -> DataFrame:
    """Left join to the named schema on retailer, dataset and exact-case name.

    No deduplication: repeated schema rows repeat the input row.
    """
    s = maybe_broadcast(named.select("retailer_id", "dataset_id", "column_name",
                                     "dataset_name", "column_type"))
    return df.join(s, ["retailer_id", "dataset_id", "column_name"], "left")


def declared_type_folded(df: DataFrame, declared: DataFrame) -> DataFrame:
    """Adds `declared_type`: the deduplicated declaration matched ignoring case.

    When two deduplicated names fold to the same upper-case form, the
    smallest name wins, so each input row stays one row.
    """
    dedup = dedupe_schema(declared)
    w = Window.partitionBy("retailer_id", "dataset_id", F.upper("column_name")).orderBy("column_name")
    one = (dedup.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
           .select(F.col("retailer_id").alias("_s_r"), F.col("dataset_id").alias("_s_d"),
                   F.upper("column_name").alias("_s_name"),
                   F.col("column_type").alias("declared_type")))
    cond = ((F.col("retailer_id") == F.col("_s_r")) & (F.col("dataset_id") == F.col("_s_d"))
            & (F.upper(F.col("column_name")) == F.col("_s_name")))
    return df.join(maybe_broadcast(one), cond, "left").drop("_s_r", "_s_d", "_s_name")


def attach_declarations(df: DataFrame, declared: DataFrame, named: DataFrame,
                        datasets: DataFrame) -> DataFrame:
    """Add `dataset_name` and `column_type` as a left join to `resolve_schema`.

    The result equals `attach_schema_folded(df, resolve_schema(...))`, but no
    side is a join of configuration tables, whose size the optimizer can only
    guess as a product: the deduplicated declarations (kept for datasets with
    an info row), the info-row count per dataset and the list of names per
    dataset are each bounded by their own table and broadcast when small.
    The row then repeats once per name and info row, as the joined schema
    would repeat it.
    """
    info = datasets.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_s_info"))
    decl = (dedupe_schema(declared).join(info.select("dataset_id"), "dataset_id", "left_semi")
            .select(F.col("retailer_id").alias("_s_r"), F.col("dataset_id").alias("_s_d"),
                    F.upper("column_name").alias("_s_name"), F.col("column_type").alias("_s_type"),
                    F.lit(True).alias("_s_hit")))
    names = (dataset_names(named).groupBy("retailer_id", "dataset_id")
             .agg(F.collect_list(F.struct("dataset_name")).alias("_s_names"))
             .select(F.col("retailer_id").alias("_n_r"), F.col("dataset_id").alias("_n_d"), "_s_names"))
    cond = ((F.col("retailer_id") == F.col("_s_r")) & (F.col("dataset_id") == F.col("_s_d"))
            & (F.upper(F.col("column_name")) == F.col("_s_name")))
    out = (df.join(maybe_broadcast(decl), cond, "left")
           .join(maybe_broadcast(info.withColumnRenamed("dataset_id", "_i_d")),
                 F.col("dataset_id") == F.col("_i_d"), "left")
           .join(maybe_broadcast(names), (F.col("retailer_id") == F.col("_n_r"))
                 & (F.col("dataset_id") == F.col("_n_d")), "left"))
    hit = F.coalesce(F.col("_s_hit"), F.lit(False))
    no_name = F.array(F.struct(F.lit(None).cast("string").alias("dataset_name")))
    per_name = F.coalesce(F.col("_s_names"), no_name)
    expanded = F.when(hit, F.flatten(F.array_repeat(per_name, F.col("_s_info").cast("int")))).otherwise(no_name)
    return (out.select(*df.columns, F.explode(expanded).alias("_s_one"),
                       F.when(hit, F.col("_s_type")).alias("column_type"))
            .select(*df.columns, F.col("_s_one")["dataset_name"].alias("dataset_name"), "column_type"))
