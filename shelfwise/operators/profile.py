"""Profile attribute cells: counts, distinct values, samples and longest values.

The report's profile is computed from one aggregate of the cells, `value_stats`
(one row per distinct value of each column, with its cell count and smallest
product id).  Partial aggregation collapses a hot value on the map side, and
every later statistic reads this smaller relation: shape counts and exact
distinct counts are sums and counts over it, while the sample and the three
longest values are per-group top-k rank filters, which Spark evaluates with a
partial group limit before the shuffle, so a huge column never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import text

COL = list(model.COL)
SHAPE = list(model.SHAPE)


def value_stats(cells: DataFrame, with_sample_id: bool = True) -> DataFrame:
    """Distinct values per column with n_cells, type_guess and value_len.

    With `with_sample_id`, also `min_product_id`, the smallest product id
    among the value's cells (the sample tie-breaker).
    """
    aggs = [F.count(F.lit(1)).alias("n_cells")]
    if with_sample_id:
        aggs.append(F.min("product_id").alias("min_product_id"))
    stats = cells.groupBy(*COL, "column_value").agg(*aggs)
    return stats.withColumns({
        "type_guess": text.type_guess(F.col("column_value")),
        "value_len": text.value_len(F.col("column_value")),
    })


def classify_values(cells: DataFrame) -> DataFrame:
    """Comma shape, length and cell count of each distinct value per column."""
    return value_stats(cells, with_sample_id=False).select(
        *COL, "column_value", "type_guess", "value_len", "n_cells")


def shape_counts(stats: DataFrame) -> DataFrame:
    """Cells of each comma shape per column (k)."""
    return stats.groupBy(*SHAPE).agg(F.sum("n_cells").cast("long").alias("k"))


def column_summary_exact(stats: DataFrame) -> DataFrame:
    """Cells and exact distinct values per column."""
    return stats.groupBy(*COL).agg(
        F.sum("n_cells").cast("long").alias("total_rows_with_value"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
    )


def column_summary_approx(cells: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Cells exactly and distinct values by HyperLogLog++ per column."""
    return cells.groupBy(*COL).agg(
        F.count(F.lit(1)).cast("long").alias("total_rows_with_value"),
        F.approx_count_distinct("column_value", rsd).cast("long").alias("approx_distinct_values"),
    )


def sample_per_shape(stats: DataFrame) -> DataFrame:
    """The longest value per shape; ties by smaller value, then smaller product id."""
    order = [F.col("value_len").desc(), F.col("column_value").asc(),
             F.col("min_product_id").asc()]
    rn = F.row_number().over(Window.partitionBy(*SHAPE).orderBy(*order))
    return (stats.withColumn("_rn", rn).filter(F.col("_rn") == 1)
            .select(*SHAPE, F.col("min_product_id").alias("sample_product_id"),
                    F.col("column_value").alias("sample_value")))


def longest_values(stats: DataFrame, n: int = 3) -> DataFrame:
    """The n longest cells per column (ties by value), repeats kept, as columns.

    Only the top n distinct values can contribute, so each is expanded into
    at most n copies of itself before the final pick.
    """
    by_len = Window.partitionBy(*COL).orderBy(F.col("value_len").desc(), F.col("column_value").asc())
    top = (stats.withColumn("_rank", F.row_number().over(by_len))
           .filter(F.col("_rank") <= n)
           .select(*COL, "column_value", "_rank",
                   F.posexplode(F.array_repeat(F.lit(0), F.least(F.col("n_cells"), F.lit(n)).cast("int")))
                   .alias("_copy", "_unused")))
    slot = F.row_number().over(Window.partitionBy(*COL).orderBy("_rank", "_copy"))
    ranked = top.withColumn("_slot", slot).filter(F.col("_slot") <= n)
    return ranked.groupBy(*COL).agg(*[
        F.max(F.when(F.col("_slot") == i, F.col("column_value"))).alias(f"longest_value_{i}")
        for i in range(1, n + 1)
    ])


def shape_profile(stats: DataFrame) -> DataFrame:
    """Cells per shape (k) with its column's cells and exact distinct values.

    A value has exactly one shape, so a column's distinct values are the sum
    of its shapes' distinct values.  Both column totals are window sums over
    the (at most four) shape rows of each column, so the per-value statistics
    are aggregated once, with partial aggregation before the shuffle.
    """
    per_shape = stats.groupBy(*SHAPE).agg(
        F.sum("n_cells").cast("long").alias("k"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
    )
    column = Window.partitionBy(*COL)
    return per_shape.select(
        *SHAPE, "k",
        F.sum("k").over(column).cast("long").alias("total_rows_with_value"),
        F.sum("_distinct").over(column).cast("long").alias("distinct_values"),
    )


def shape_extremes(stats: DataFrame, n: int = 3) -> DataFrame:
    """Per shape: its sample and its column's n longest cells (repeats kept).

    Values are distinct within a column, so (length descending, value) orders
    them totally.  A value among its column's n longest is also among the n
    longest of its own shape, so one top-n rank filter per shape (limited
    before the shuffle) yields every candidate: the first of each shape is
    its sample.  The candidates of a column are at most n per shape and four
    shapes, so they are gathered per column to pick the n longest cells.
    """
    order = [F.col("value_len").desc(), F.col("column_value").asc(), F.col("min_product_id").asc()]
    rn = F.row_number().over(Window.partitionBy(*SHAPE).orderBy(*order))
    candidates = (stats.withColumn("_rn", rn).filter(F.col("_rn") <= n)
                  .groupBy(*COL).agg(F.collect_list(F.struct(
                      (-F.col("value_len")).alias("neg_len"), "column_value", "n_cells",
                      "type_guess", "_rn", "min_product_id")).alias("_c")))
    by_length = F.array_sort(F.col("_c"))
    cells = F.flatten(F.transform(by_length, lambda e: F.array_repeat(
        e["column_value"], F.least(e["n_cells"], F.lit(n)).cast("int"))))
    samples = F.filter(F.col("_c"), lambda e: e["_rn"] == 1)
    return (candidates.select(*COL, *[F.try_element_at(cells, F.lit(i)).alias(f"longest_value_{i}")
                                      for i in range(1, n + 1)],
                              F.explode(samples).alias("_s"))
            .select(*COL, F.col("_s.type_guess").alias("type_guess"),
                    F.col("_s.min_product_id").alias("sample_product_id"),
                    F.col("_s.column_value").alias("sample_value"),
                    *[f"longest_value_{i}" for i in range(1, n + 1)]))

