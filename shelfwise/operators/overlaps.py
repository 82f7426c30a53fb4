"""Attributes and datasets that hold the same values, or should and don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import custom, text
from shelfwise.operators import cells
from shelfwise.operators.corrections import list_items
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.session import materialize

DATASET = ["retailer_id", "dataset_id"]


def _pairs(entries: Column, condition) -> Column:
    """(column_a, column_b) in name order for all pairs of entries that meet a condition."""
    def with_later(one: Column) -> Column:
        others = F.filter(entries, lambda two: (one["key"] < two["key"]) & condition(one, two))
        return F.transform(others, lambda two: F.struct(one["key"].alias("column_a"), two["key"].alias("column_b")))

    return F.array_distinct(F.flatten(F.transform(entries, with_later)))


def _repeated(entries: Column) -> Column:
    """The entries whose value another entry of the row holds too; in value order, equal ones are neighbours."""
    def has_equal_neighbour(in_order: Column):
        def test(entry: Column, at: Column) -> Column:
            before, after = F.get(in_order, at - 1)["value"], F.get(in_order, at + 1)["value"]
            return F.coalesce(before == entry["value"], F.lit(False)) | F.coalesce(after == entry["value"], F.lit(False))
        return test

    in_order = F.array_sort(F.transform(entries, lambda e: F.struct(e["value"].alias("value"), e["key"].alias("key"))))
    # An array of one lets the sorted entries be read for each entry while they are sorted once.
    return F.transform(F.array(in_order), lambda s: F.filter(s, has_equal_neighbour(s)))[0]


def duplicate_attributes(current: DataFrame) -> DataFrame:
    """Pairs of attributes of a dataset that hold the same value in at least one row, with how often they do.

    Pairs are formed only among a row's cells of equal value. How often both attributes are filled is then counted for the
    pairs that were found, not for all pairs of attributes. All counts aggregate within tasks first.
    """
    filled = F.filter(cells.cell_entries(current), lambda e: ~text.is_blank(e["value"]))
    entries = current.select(*DATASET, filled.alias("_entries"))
    rows = materialize(entries.select(
        *DATASET, F.array_distinct(F.transform("_entries", lambda e: e["key"])).alias("names"),
        F.transform(F.array(_repeated(F.col("_entries"))), lambda r: _pairs(r, lambda a, b: a["value"] == b["value"]))[0].alias("pairs")), "row-attributes")
    equal = rows.select(*DATASET, F.explode("pairs").alias("pair")).groupBy(*DATASET, "pair").agg(F.count("*").alias("n_equal"))
    found = equal.groupBy(*DATASET).agg(F.collect_list("pair").alias("found"))

    def present(pair: Column) -> Column:
        return F.array_contains("names", pair["column_a"]) & F.array_contains("names", pair["column_b"])

    both = (rows.select(*DATASET, "names").join(maybe_broadcast(found), DATASET).select(*DATASET, F.explode(F.filter("found", present)).alias("pair"))
            .groupBy(*DATASET, "pair").agg(F.count("*").alias("n_both")))
    single = rows.select(*DATASET, F.explode("names").alias("name")).groupBy(*DATASET, "name").agg(F.count("*").alias("n"))
    out = equal.join(both, [*DATASET, "pair"]).select(*DATASET, "pair.column_a", "pair.column_b", "n_equal", "n_both")
    for side in ("a", "b"):
        out = out.join(single.select(*DATASET, F.col("name").alias(f"column_{side}"), F.col("n").alias(f"n_{side}")), [*DATASET, f"column_{side}"])
    return out.select(*DATASET, "column_a", "column_b", "n_equal", "n_both", "n_a", "n_b")


def cross_dataset_value_conflicts(current: DataFrame) -> DataFrame:
    """Per pair of a retailer's datasets and attribute: shared products with values in both, and those with none in common.

    Only each product's newest rows count, all of them if tied. Most products lie in one dataset, so a narrow pass finds the
    shared ones first, and only their rows are unpivoted. The sets that are compared hold one product's values in one dataset.
    """
    newest = current.groupBy(*DATASET, "id").agg(F.max("update_time").alias("update_time"))
    shared = (newest.groupBy("retailer_id", "id").agg(F.min("dataset_id").alias("_low"), F.max("dataset_id").alias("_high"))
              .where("_low < _high").select("retailer_id", "id"))
    wanted = newest.join(shared, ["retailer_id", "id"], "left_semi")
    rows = current.join(maybe_broadcast(wanted), [*DATASET, "id", "update_time"], "left_semi")
    product = ["retailer_id", "product_id", "column_name"]
    values = (cells.attribute_cells(rows).groupBy(*product, "dataset_id").agg(F.collect_set("column_value").alias("values")))
    one, two = (values.select(*product, F.col("dataset_id").alias(f"dataset_{x}"), F.col("values").alias(f"values_{x}")) for x in "ab")
    return (one.join(two, product).where("dataset_a < dataset_b")
            .groupBy("retailer_id", "dataset_a", "dataset_b", "column_name")
            .agg(F.count("*").alias("n_products"), F.sum((~F.arrays_overlap("values_a", "values_b")).cast("long")).alias("n_conflicts")))


def standard_names_for_custom_keys(plain: DataFrame) -> DataFrame:
    """Per dataset, custom key and standard attribute: how many of the key's items all feeds know under that attribute.

    `plain` holds cells as `plain_cells` gives them. Items are the pieces between commas, in lower case; those of a JSON
    array are its strings, numbers and booleans. Digests of the items are compared, so prose isn't shuffled whole.
    All feeds together know a standard attribute's items, so these are kept without their dataset.
    """
    texts = F.when(F.col("value_json").startswith("["), custom.array_texts(F.col("value_json"))).otherwise(F.array("column_value"))

    def items(some: DataFrame, *owner: str) -> DataFrame:
        values = some.select(*owner, "column_value", "value_json").distinct()
        found = values.select(*owner, F.explode(F.flatten(F.transform(texts, lambda t: list_items(F.lower(t))))).alias("item"))
        return found.select(*owner, F.md5(F.col("item").cast("binary")).alias("item")).distinct()

    key = [*DATASET, "custom_key"]
    named = items(plain.where(~F.col("from_custom")).withColumnRenamed("column_name", "standard_name"), "standard_name")
    first = F.row_number().over(Window.partitionBy("item").orderBy("standard_name")) == 1
    standard = materialize(named.withColumn("first", first), "standard-items")
    sizes = standard.groupBy("standard_name").agg(F.count("*").alias("n_standard_items"))
    keys = items(plain.where("from_custom").dropna(subset=DATASET).withColumnRenamed("column_name", "custom_key"), *key)
    # An item may have several standard names. It counts once among its key's items: at the first name, or without any.
    shared = (keys.join(standard, "item", "left").groupBy(*key, "standard_name")
              .agg(F.count("*").alias("n_shared"), F.count_if(F.coalesce("first", F.lit(True))).alias("n_first")))
    return (shared.withColumn("n_items", F.sum("n_first").over(Window.partitionBy(*key))).join(maybe_broadcast(sizes), "standard_name")
            .select(*key, "standard_name", "n_items", "n_shared", "n_standard_items"))
