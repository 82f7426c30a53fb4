"""What a feed must change: wrong values, corrected declarations, and what a move to lists would do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import rules, text
from shelfwise.operators import schema
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.session import materialize

COL = list(model.COL)


def correction_list(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """Every product value that breaks a validation rule, with the number of its cells.

    Cells that no rule can flag, which are nearly all, leave before they are joined with the declarations.
    """
    name, value, shape = F.col("column_name"), F.col("column_value"), F.col("type_guess")
    suspects = cells.where(rules.is_product_type(name) | rules.has_comma_shape(shape))
    wrong = (suspects.groupBy(*COL, "product_id", "column_value", "type_guess").agg(F.count("*").alias("n_cells")))
    typed = schema.declared_type_folded(wrong, declared).withColumnRenamed("declared_type", "column_type")
    flags = typed.withColumns({"_escaping": rules.escaping_flag(name, shape, text.quote_count(value)),
                               "_misuse": rules.misuse_flag(name, F.col("column_type"), shape)})
    return (flags.where(F.col("_escaping") + F.col("_misuse") > 0)
            .select("retailer_id", "dataset_id", "product_id", "column_name", "column_value", "column_type",
                    rules.severity(F.col("_escaping"), F.col("_misuse")).alias("severity"),
                    rules.issue_reason(F.col("_escaping"), F.col("_misuse")).alias("issue_reason"), "n_cells"))


def corrected_schema(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """One proposed type per attribute, from its declaration and its values; names are matched and returned in upper case."""
    key = ["retailer_id", "dataset_id", F.upper("column_name").alias("column_name")]
    seen = cells.groupBy(*key).agg(F.count("*").alias("cells"), F.sum(F.col("column_value").contains(",").cast("long")).alias("comma_cells"))
    names = declared.where(F.col("column_name").isNotNull()).select(*key).distinct()
    both = schema.declared_type_folded(names.join(seen, COL, "full"), declared)
    cells_, commas = (F.coalesce(c, F.lit(0)) for c in ("cells", "comma_cells"))
    known = F.coalesce("declared_type", F.lit(model.UNKNOWN))
    proposed = (F.when((F.col("column_name") == model.PRODUCT_TYPE_UPPER) | (commas > 0), model.MULTI_STRING)
                .when((cells_ > 0) & (F.upper("declared_type") == model.MULTI_STRING), model.STRING).otherwise(known))
    return (both.withColumn("proposed_type", proposed)
            .select(*COL, "declared_type", "proposed_type", (F.upper("proposed_type") != F.upper(known)).alias("changed"),
                    cells_.alias("cells"), commas.alias("comma_cells")))


def list_items(value: Column) -> Column:
    """The pieces between commas without the spaces around them; quotes don't matter and empty pieces are dropped."""
    return F.filter(F.transform(F.split(value, ","), lambda item: F.trim(item)), lambda item: item != "")


def multi_string_migration_impact(cells: DataFrame, proposed: DataFrame) -> DataFrame:
    """Values that would match other products once their attribute is a list, for attributes that `proposed` turns into lists.

    Today a value matches products that hold it as a whole; afterwards it matches those that hold it as an item.
    The attributes that move are written first: then their size is known, and cells of others can leave before any shuffle.
    """
    moving = materialize(proposed.where(F.col("changed") & (F.col("proposed_type") == model.MULTI_STRING)).select(
        "retailer_id", "dataset_id", F.col("column_name").alias("_name")), "moving-attributes")
    moved = cells.withColumn("_name", F.upper("column_name")).join(maybe_broadcast(moving), ["retailer_id", "dataset_id", "_name"], "left_semi")

    def match(value: Column, now: int, after: int) -> Column:
        return F.struct(value.alias("value"), F.lit(now).alias("now"), F.lit(after).alias("after"))

    value = F.col("column_value")
    matches = F.concat(F.array(match(value, 1, 0)), F.transform(list_items(value), lambda item: match(item, 0, 1)))
    per_product = (moved.select(*COL, "product_id", "column_value").distinct().select(*COL, "product_id", F.inline(matches))
                   .groupBy(*COL, "value", "product_id").agg(F.max("now").alias("now"), F.max("after").alias("after")))
    return (per_product.groupBy(*COL, "value")
            .agg(F.sum("now").alias("products_now"), F.sum("after").alias("products_after"), F.max(F.col("now") != F.col("after")).alias("_differ"))
            .where("_differ").drop("_differ"))


def comma_list_evidence(cells: DataFrame) -> DataFrame:
    """Per attribute with commas: how many of its comma values are lists, by whether all their items occur in other values.

    Items drop a leading 'and '. A value stands for itself by a digest, so long texts aren't shuffled with each item.
    """
    value = F.col("column_value")
    values = cells.groupBy(*COL, "column_value").agg(F.count("*").alias("n_cells"))
    parts = F.transform(list_items(value), lambda item: F.trim(F.regexp_replace(item, "^and ", "")))
    items = values.select(*COL, F.md5(value.cast("binary")).alias("value"), value.contains(",").alias("comma"), "n_cells",
                          F.array_distinct(F.filter(parts, lambda item: item != "")).alias("items"))
    single = items.select(*COL, "value", "comma", F.explode("items").alias("item"))
    known = single.groupBy(*COL, "item").agg((F.count("*") > 1).alias("known"))
    lists = (single.where("comma").join(known, [*COL, "item"]).groupBy(*COL, "value").agg(F.min("known").alias("is_list")))
    is_list = F.coalesce(F.col("is_list"), F.lit(False))
    return (items.where("comma").drop("items").join(lists, [*COL, "value"], "left").groupBy(*COL)
            .agg(F.count("*").alias("n_values"), F.sum(is_list.cast("long")).alias("n_lists"), F.sum("n_cells").alias("n_cells"),
                 F.sum(F.when(is_list, F.col("n_cells")).otherwise(0)).alias("n_list_cells")))
