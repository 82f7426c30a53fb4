"""Data-quality checks on the catalog, its custom keys and its configuration.

Each check is a grouped aggregate keyed by retailer and dataset (and usually
attribute), so partial aggregation bounds what any shuffle moves; where a
list is returned, it is a bounded set (names of one retailer, types of one
declaration, spellings of one key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import custom as cj
from shelfwise.functions import text
from shelfwise.operators import schema, scope
from shelfwise.operators.cells import custom_key_cells, row_attribute_names
from shelfwise.operators.joins import maybe_broadcast

COL = list(model.COL)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def custom_attribute_keys(current: DataFrame) -> DataFrame:
    """Per exact custom key: rows carrying it, and rows with a non-blank value."""
    keys = custom_key_cells(current)
    return keys.groupBy("retailer_id", "dataset_id", F.col("column_name").alias("key")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_with_key"),
        _count_if(~text.is_blank(F.col("column_value"))).alias("rows_with_value"),
    )


def custom_key_case_variants(keys: DataFrame) -> DataFrame:
    """Keys of one dataset that differ only by case, with their combined row count."""
    g = keys.groupBy("retailer_id", "dataset_id", F.lower("key").alias("key_folded")).agg(
        F.array_sort(F.collect_list("key")).alias("variants"),
        F.sum("rows_with_key").cast("long").alias("rows_with_key"),
    )
    return g.filter(F.size("variants") >= 2)


def _folded_keys(df: DataFrame) -> DataFrame:
    return df.select(F.col("retailer_id").alias("_k_r"), F.col("dataset_id").alias("_k_d"),
                     F.upper("column_name").alias("_k_name")).distinct()


def _folded_match(df: DataFrame):
    return ((F.col("retailer_id") == F.col("_k_r")) & (F.col("dataset_id") == F.col("_k_d"))
            & (F.upper(F.col("column_name")) == F.col("_k_name")))


def undeclared_list_columns(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """Attributes declared as non-lists (not product type) holding comma values."""
    counts = (cells.filter(F.upper("column_name") != F.lit(model.PRODUCT_TYPE_UPPER))
              .groupBy(*COL).agg(_count_if(F.col("column_value").contains(",")).alias("comma_cells"),
                                 F.count(F.lit(1)).cast("long").alias("total_cells")))
    typed = schema.declared_type_folded(counts, declared)
    return (typed.filter(F.col("declared_type").isNotNull()
                         & (F.upper("declared_type") != F.lit(model.MULTI_STRING))
                         & (F.col("comma_cells") > 0))
            .select(*COL, F.col("declared_type").alias("column_type"), "comma_cells", "total_cells"))


def undeclared_attributes(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """Attributes with values but no declaration of the same name, ignoring case."""
    counts = cells.groupBy(*COL).agg(F.count(F.lit(1)).cast("long").alias("cells"))
    keys = maybe_broadcast(_folded_keys(declared))
    return counts.join(keys, _folded_match(counts), "left_anti")


def declared_attributes_without_values(cells: DataFrame, current: DataFrame,
                                       declared: DataFrame) -> DataFrame:
    """Deduplicated declarations of datasets with current rows whose attribute
    never has a non-blank value there."""
    live = current.select("retailer_id", "dataset_id").distinct()
    decl = schema.dedupe_schema(declared).join(maybe_broadcast(live), ["retailer_id", "dataset_id"],
                                               "left_semi")
    seen = _folded_keys(cells)
    return decl.join(seen, _folded_match(decl), "left_anti").select(*COL, "column_type")


def schema_type_conflicts(declared: DataFrame) -> DataFrame:
    """Names declared more than once per dataset (ignoring case) and their types."""
    g = declared.groupBy("retailer_id", "dataset_id", F.lower("column_name").alias("name_folded")).agg(
        F.count(F.lit(1)).cast("long").alias("n_declarations"),
        F.array_sort(F.collect_set(F.upper("data_type"))).alias("types"),
    )
    return (g.filter(F.col("n_declarations") >= 2)
            .select("retailer_id", "dataset_id", "name_folded", "n_declarations",
                    F.size("types").cast("long").alias("n_types"), "types"))


def retailer_name_conflicts(accounts: DataFrame) -> DataFrame:
    """Retailers with two or more distinct active names (a NULL name counts)."""
    g = scope.active_retailers(accounts).groupBy("retailer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_names"),
        F.array_sort(F.collect_list("retailer_name")).alias("names"),
    )
    return g.filter(F.col("n_names") >= 2)


def duplicate_current_products(current: DataFrame) -> DataFrame:
    """Products with two or more current rows, their send times and the latest."""
    g = current.groupBy("retailer_id", "dataset_id", "id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("update_time").cast("long").alias("n_update_times"),
        F.max("update_time").alias("last_update"),
    )
    return g.filter(F.col("n_rows") >= 2)


def dataset_freshness(catalog: DataFrame, expirations: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows and current rows per dataset, with its cutoff and archive state.

    One pass over the catalog: a row is current once per passing cutoff and unarchived info row of its dataset.
    """
    cutoffs = maybe_broadcast(scope.cutoff_lists(expirations))
    passing = F.size(F.filter("_cutoffs", lambda c: c <= F.col("update_time")))
    rows = (catalog.select("retailer_id", "dataset_id", "update_time").join(cutoffs, "dataset_id", "left")
            .groupBy("retailer_id", "dataset_id").agg(F.count("*").alias("n_rows"),
                                                      F.sum(F.when(F.col("_cutoffs").isNotNull(), passing).otherwise(0)).alias("_passing")))
    cut = expirations.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_cutoff_rows"),
        F.max(F.col("cutoff_time").isNotNull()).alias("has_cutoff"))
    info = datasets.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_info_rows"), _count_if(F.col("archive_time").isNull()).alias("_live"),
        F.max(F.col("archive_time").isNotNull()).alias("archived"))
    out = rows.join(maybe_broadcast(cut), "dataset_id", "left").join(maybe_broadcast(info), "dataset_id", "left")
    return out.select(
        "retailer_id", "dataset_id", "n_rows",
        (F.col("_passing") * F.coalesce("_live", F.lit(0))).alias("n_current"),
        F.coalesce("n_cutoff_rows", F.lit(0)).cast("long").alias("n_cutoff_rows"),
        F.coalesce("has_cutoff", F.lit(False)).alias("has_cutoff"),
        F.coalesce("n_info_rows", F.lit(0)).cast("long").alias("n_info_rows"),
        F.coalesce("archived", F.lit(False)).alias("archived"),
    )


def whole_row_duplicates(catalog: DataFrame) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and repeats per dataset.

    A row whose hash no other row of its dataset has is distinct. So only hashes are shuffled for all rows, and whole rows
    are compared where a hash repeats.
    """
    dataset = ["retailer_id", "dataset_id"]
    hashed = catalog.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in catalog.columns]))
    hashes = hashed.groupBy(*dataset, "_hash").agg(F.count("*").alias("_n"))
    repeated = hashes.where("_n > 1").select(*dataset, "_hash")
    distinct = (hashed.join(maybe_broadcast(repeated), [*dataset, "_hash"], "left_semi").distinct()
                .groupBy(*dataset).agg(F.count("*").alias("_repeated")))
    g = hashes.groupBy(*dataset).agg(F.sum("_n").alias("n_rows"), _count_if(F.col("_n") == 1).alias("_single"))
    n_distinct = F.col("_single") + F.coalesce("_repeated", F.lit(0))
    return g.join(distinct, dataset, "left").select(*dataset, "n_rows", n_distinct.alias("n_distinct_rows"), (F.col("n_rows") - n_distinct).alias("n_repeats"))


def attribute_fill_rates(current: DataFrame) -> DataFrame:
    """Share of current rows with a non-blank value per attribute name.

    Each row contributes its attribute names plus one NULL name that stands
    for the row itself, so one pass over the catalog and one aggregate give
    both the per-attribute counts and the row count of each dataset.
    """
    names = current.select(
        "retailer_id", "dataset_id",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), row_attribute_names(current)))
        .alias("column_name"))
    counts = names.groupBy(*COL).agg(F.count(F.lit(1)).cast("long").alias("rows_with_value"))
    per_dataset = Window.partitionBy("retailer_id", "dataset_id")
    out = (counts.withColumn("current_rows", F.max(F.when(F.col("column_name").isNull(),
                                                           F.col("rows_with_value"))).over(per_dataset))
           .filter(F.col("column_name").isNotNull()))
    return out.select(*COL, "current_rows", "rows_with_value",
                      (F.col("rows_with_value") / F.col("current_rows")).cast("double").alias("fill_rate"))


def list_length_profile(cells: DataFrame) -> DataFrame:
    """List-length count, min, max and mean per attribute over comma values."""
    lens = cells.filter(F.col("column_value").contains(",")).withColumn(
        "_len", text.list_length(F.col("column_value")))
    return lens.groupBy(*COL).agg(
        F.count(F.lit(1)).cast("long").alias("n_list_cells"),
        F.min("_len").cast("long").alias("min_length"),
        F.max("_len").cast("long").alias("max_length"),
        F.avg("_len").cast("double").alias("avg_length"),
    )


def product_id_formats(catalog: DataFrame) -> DataFrame:
    """Distinct ids per dataset that break as numbers: leading zeros, letters, >15 digits."""
    ids = catalog.select("retailer_id", "dataset_id", "id").distinct()
    return ids.groupBy("retailer_id", "dataset_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_ids"),
        _count_if(F.col("id").rlike(r"^0[0-9]+\z")).alias("leading_zero"),
        _count_if(F.col("id").rlike("[^0-9]")).alias("non_numeric"),
        _count_if(F.col("id").rlike(r"^[0-9]{16,}\z")).alias("long_numeric"),
    )


def retailer_distinct_values_approx(cells: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Cells and a HyperLogLog estimate of distinct values per retailer and attribute."""
    return cells.groupBy("retailer_id", "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.approx_count_distinct("column_value", rsd).cast("long").alias("approx_distinct_values"),
    )


def attribute_usage_across_retailers(cells: DataFrame) -> DataFrame:
    """Retailers, datasets, cells and comma cells per case-folded attribute name."""
    per_dataset = cells.groupBy(F.upper("column_name").alias("name_folded"), "retailer_id",
                                "dataset_id").agg(
        F.count(F.lit(1)).cast("long").alias("_cells"),
        _count_if(F.col("type_guess") != F.lit(model.NO_COMMA)).alias("_comma"))
    return per_dataset.groupBy("name_folded").agg(
        F.count_distinct("retailer_id").cast("long").alias("n_retailers"),
        F.count(F.lit(1)).cast("long").alias("n_datasets"),
        F.sum("_cells").cast("long").alias("cells"),
        F.sum("_comma").cast("long").alias("comma_cells"),
    )


def product_type_escaping_scan(cells: DataFrame) -> DataFrame:
    """Every distinct product-type value that fails the CSV escaping test."""
    v = F.col("column_value")
    q = text.quote_count(v)
    bad = (cells.filter(F.upper("column_name") == F.lit(model.PRODUCT_TYPE_UPPER))
           .filter(((q % 2) == 1) | (v.contains(",") & (q == 0))))
    return (bad.groupBy("retailer_id", "dataset_id", "column_name", "column_value")
            .agg(F.count(F.lit(1)).cast("long").alias("n_cells"))
            .withColumn("quote_count", text.quote_count(v))
            .select("retailer_id", "dataset_id", "column_name", "column_value",
                    "quote_count", "n_cells"))


def custom_value_types(current: DataFrame) -> DataFrame:
    """Per dataset and exact custom key, how many values have each JSON type.

    Types are string, number, boolean, array, object and null.  A key that
    mixes `5` and `"5"` splits the audit's distinct values and is worth a
    declared type; this view finds such keys before the audit does.
    """
    values = current.select("retailer_id", "dataset_id",
                            F.explode(cj.custom_json_map(F.col("custom"))).alias("key", "value"))
    j = F.col("value")["json"]
    kind = (F.when(j == F.lit("null"), F.lit("null"))
            .when(j.startswith('"'), F.lit("string"))
            .when(j.isin("true", "false"), F.lit("boolean"))
            .when(j.startswith("["), F.lit("array"))
            .when(j.startswith("{"), F.lit("object"))
            .otherwise(F.lit("number")))
    return values.groupBy("retailer_id", "dataset_id", "key", kind.alias("json_type")).agg(
        F.count(F.lit(1)).cast("long").alias("n_values"))
