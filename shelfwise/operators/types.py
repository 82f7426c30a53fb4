"""Type discovery: observed types, declared-versus-observed, and value domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import text
from shelfwise.operators import schema

COL = list(model.COL)
# A plain decimal number: optional minus, digits, optionally a point and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def infer_attribute_types(raw: DataFrame) -> DataFrame:
    """Observed type per attribute from its non-blank values (trimmed of spaces).

    none -> null; all true/false (any case) -> boolean; all plain numbers ->
    number; else any comma -> csv; else string.
    """
    v = F.col("column_value")
    present = ~text.is_blank(v)
    t = F.trim(v)
    g = raw.groupBy(*COL).agg(
        _count_if(present).alias("_n"),
        _count_if(present & F.lower(t).isin("true", "false")).alias("_bool"),
        _count_if(present & t.rlike(NUMBER_PATTERN)).alias("_num"),
        _count_if(present & t.contains(",")).alias("_comma"),
    )
    observed = (F.when(F.col("_n") == 0, F.lit("null"))
                .when(F.col("_bool") == F.col("_n"), F.lit("boolean"))
                .when(F.col("_num") == F.col("_n"), F.lit("number"))
                .when(F.col("_comma") > 0, F.lit("csv"))
                .otherwise(F.lit("string")))
    return g.select(*COL, observed.alias("observed_type"))


def compare_declared_types(observed: DataFrame, declared: DataFrame) -> DataFrame:
    """Declared against observed type, with a mismatch flag.

    csv matches MULTI_STRING; other labels match their own name ignoring
    case; the flag is NULL when either side is unknown.
    """
    typed = schema.declared_type_folded(observed, declared)
    d, o = F.upper(F.col("declared_type")), F.col("observed_type")
    mismatch = (F.when(F.col("declared_type").isNull() | (o == F.lit("null")), F.lit(None).cast("boolean"))
                .when(((o == F.lit("csv")) & (d == F.lit(model.MULTI_STRING))) | (F.upper(o) == d), F.lit(False))
                .otherwise(F.lit(True)))
    return typed.select(*COL, "declared_type", "observed_type", mismatch.alias("mismatch"))


def value_domains(raw: DataFrame, max_values: int = 10) -> DataFrame:
    """Possible values of attributes with 1..max_values distinct non-blank values.

    `raw` holds unfiltered cells (as `raw_cells` gives them). A NULL, a JSON
    null and text that is empty after trimming spaces are blank; a key that a
    row's custom object lacks is no cell.

    One aggregate keyed by attribute and trimmed value serves both outputs:
    every blank cell of an attribute falls into that attribute's NULL-value
    group, which carries the blank flag.  Values are then ranked
    per attribute with the NULL group first, and only the first
    `max_values + 2` rows are kept (a partial top-k before the shuffle), so
    no attribute with many values is ever gathered in one place.
    """
    v = F.col("column_value")
    keyed = raw.select(*COL, F.when(~text.is_blank(v), F.trim(v)).alias("value"), text.is_blank(v).alias("_blank"))
    per_value = keyed.groupBy(*COL, "value").agg(F.max("_blank").alias("_blank"))
    w = Window.partitionBy(*COL).orderBy(F.col("value").asc_nulls_first())
    head = per_value.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_values + 2)
    g = head.groupBy(*COL).agg(F.array_sort(F.collect_list("value")).alias("values"),
                               F.max("_blank").alias("has_blank"))
    small = g.filter(F.size("values").between(1, max_values))
    return small.select(*COL, "values", "has_blank", (F.size("values") == 1).alias("is_constant"))
