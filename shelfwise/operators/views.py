"""Stakeholder views of a validation report.

Each view takes the 22-column report (of one retailer or many) and groups by
retailer, so it serves every retailer in one job.  The wording is fixed text
built with column expressions, so the verdicts always come from the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.operators.joins import maybe_broadcast

STATUS_RANK = {model.READY: 1, model.READY_WITH_FIXES: 2, model.NOT_READY: 3}
SCOPE_ISOLATED, SCOPE_CROSS, SCOPE_SYSTEMIC = "isolated", "cross-dataset", "systemic"
NOT_ASSESSED_TYPE = "Not assessed (schema type missing in output)"
NEXT_STEPS = (
    "Send a corrected feed in which product_type values are quoted and escaped for CSV.",
    "Declare every attribute that holds lists as MULTI_STRING in the dataset schema.",
    "Book a working session to review the remaining findings together.",
)


def _rank(status: Column) -> Column:
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(status == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def _unrank(rank: Column) -> Column:
    expr = F.lit(model.NOT_ASSESSED)
    for name, r in STATUS_RANK.items():
        expr = F.when(rank == F.lit(r), F.lit(name)).otherwise(expr)
    return expr


def field_rows(report: DataFrame) -> DataFrame:
    return report.filter(F.col("record_type") == F.lit(model.FIELD))


def dataset_rows(report: DataFrame) -> DataFrame:
    return report.filter(F.col("record_type") == F.lit(model.DATASET_SUMMARY))


def run_rows(report: DataFrame) -> DataFrame:
    return report.filter(F.col("record_type") == F.lit(model.RUN_SUMMARY))


def issue_rows(report: DataFrame) -> DataFrame:
    """Field rows with either flag set or severity HIGH or MEDIUM."""
    return field_rows(report).filter(
        (F.col("issue_flag_product_type_escaping") == 1)
        | (F.col("issue_flag_multistring_misuse") == 1)
        | F.col("severity").isin(model.HIGH, model.MEDIUM))


def overall_readiness(report: DataFrame, retailers: DataFrame) -> DataFrame:
    """Worst dataset status per retailer; 'Not assessed' without dataset rows.

    `retailers` holds (retailer_id, retailer_name), one row per retailer.
    """
    worst = dataset_rows(report).groupBy("retailer_id").agg(F.max(_rank(F.col("severity"))).alias("_r"))
    return (retailers.join(worst, "retailer_id", "left")
            .select("retailer_id", "retailer_name", _unrank(F.col("_r")).alias("readiness")))


def cross_dataset_issues(report: DataFrame) -> DataFrame:
    """Each (column, reason) issue classed by how many analysed datasets show it.

    systemic: at least two and over half of the retailer's analysed datasets;
    isolated: one; cross-dataset: otherwise.
    """
    analysed = field_rows(report).groupBy("retailer_id").agg(
        F.count_distinct("dataset_id").cast("long").alias("n_analysed"))
    shown = issue_rows(report).groupBy("retailer_id", "column_name", "issue_reason").agg(
        F.count_distinct("dataset_id").cast("long").alias("n_datasets"))
    out = shown.join(analysed, "retailer_id", "inner")
    scope = (F.when(F.col("n_datasets") == 1, F.lit(SCOPE_ISOLATED))
             .when((F.col("n_datasets") >= 2) & (F.col("n_datasets") * 2 > F.col("n_analysed")),
                   F.lit(SCOPE_SYSTEMIC))
             .otherwise(F.lit(SCOPE_CROSS)))
    return out.select("retailer_id", "column_name", "issue_reason", "n_datasets", "n_analysed",
                      scope.alias("scope"))


def _issue_phrase(reason: Column, scope: Column) -> Column:
    what = (F.when(reason == F.lit(model.REASON_ESCAPING),
                   F.lit("product types are not escaped safely for CSV"))
            .when(reason == F.lit(model.REASON_MISUSE),
                  F.lit("list values sit in fields whose schema type is not a list type"))
            .otherwise(reason))
    where = (F.when(scope == F.lit(SCOPE_SYSTEMIC), F.lit("across most datasets"))
             .when(scope == F.lit(SCOPE_CROSS), F.lit("in several datasets"))
             .otherwise(F.lit("in a single dataset")))
    return F.concat(what, F.lit(" "), where)


def executive_summary(report: DataFrame, retailers: DataFrame) -> DataFrame:
    """Per retailer: name, readiness and a plain-language digest of its issues."""
    ready = overall_readiness(report, retailers)
    issues = cross_dataset_issues(report)
    phrases = issues.select("retailer_id",
                            F.col("issue_reason").alias("_reason"),
                            _issue_phrase(F.col("issue_reason"), F.col("scope")).alias("_p"))
    blocking = phrases.groupBy("retailer_id").agg(
        F.array_join(F.array_sort(F.collect_set(
            F.when(F.col("_reason") == F.lit(model.REASON_ESCAPING), F.col("_p")))), "; ").alias("_block"),
        F.array_join(F.array_sort(F.collect_set(
            F.when(F.col("_reason") != F.lit(model.REASON_ESCAPING), F.col("_p")))), "; ").alias("_fix"))
    out = ready.join(blocking, "retailer_id", "left")
    block = F.when(F.coalesce(F.length("_block"), F.lit(0)) > 0,
                   F.concat(F.lit("Blocking: "), F.col("_block"), F.lit(".")))
    fix = F.when(F.coalesce(F.length("_fix"), F.lit(0)) > 0,
                 F.concat(F.lit("To fix: "), F.col("_fix"), F.lit(".")))
    nothing = F.when(F.col("readiness") == F.lit(model.NOT_ASSESSED),
                     F.lit("No current catalog rows were analysed."))\
        .otherwise(F.lit("Nothing blocks the catalog."))
    digest = F.concat_ws(" ", F.coalesce(block, nothing), fix)
    return out.select("retailer_id", "retailer_name", "readiness", digest.alias("summary"))


def run_completeness(report: DataFrame) -> DataFrame:
    """The run row's reason verbatim and its two counts as numbers."""
    reason = F.col("issue_reason")
    def number(label: str) -> Column:
        return F.when(reason.isNotNull(), F.regexp_extract(reason, label + r"=([0-9]+)", 1).cast("long"))
    return run_rows(report).select(
        "retailer_id", "retailer_name", reason.alias("run_reason"),
        number("columns_missing_schema_type").alias("columns_missing_schema_type"),
        number("datasets_analysed").alias("datasets_analysed"))


def _assessed(c: str, gap: str = model.NOT_ASSESSED) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(gap)).otherwise(F.col(c)).alias(c)


def issues_by_dataset(report: DataFrame) -> DataFrame:
    """Issue rows with every detail field; gaps read 'Not assessed'."""
    return issue_rows(report).select(
        "retailer_id", "dataset_id", _assessed("dataset_name"), "column_name",
        _assessed("column_type", NOT_ASSESSED_TYPE), "recommended_type", "severity",
        "issue_reason", "type_guess", "k", "approx_distinct_values",
        _assessed("sample_product_id"), _assessed("sample_value"),
        _assessed("longest_value_1"), _assessed("longest_value_2"), _assessed("longest_value_3"))


def client_summary(report: DataFrame) -> DataFrame:
    """Per dataset: readiness, HIGH and MEDIUM issue columns, and fixed next steps."""
    status = dataset_rows(report).groupBy("retailer_id", "dataset_id").agg(
        F.max(_rank(F.col("severity"))).alias("_r"),
        F.array_sort(F.collect_set("dataset_name")).alias("_names"))
    fields = field_rows(report).groupBy("retailer_id", "dataset_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("severity") == model.HIGH, F.col("column_name")))).alias("_high"),
        F.array_sort(F.collect_set(F.when(F.col("severity") == model.MEDIUM, F.col("column_name")))).alias("_medium"))
    out = status.join(fields, ["retailer_id", "dataset_id"], "left")
    return out.select(
        "retailer_id", "dataset_id",
        F.array_join("_names", " / ").alias("dataset_names"),
        _unrank(F.col("_r")).alias("readiness"),
        F.array_join(F.coalesce("_high", F.array()), ", ").alias("high_issues"),
        F.array_join(F.coalesce("_medium", F.array()), ", ").alias("medium_issues"),
        F.lit(" ".join(f"{i + 1}. {s}" for i, s in enumerate(NEXT_STEPS))).alias("next_steps"))


def dataset_summary_table(report: DataFrame) -> DataFrame:
    """One line per dataset summary record: name, readiness and issue summary."""
    return dataset_rows(report).select(
        "retailer_id", "dataset_id", "dataset_name",
        F.col("severity").alias("readiness_status"), F.col("issue_reason").alias("issue_summary"))


def one_line(value: Column) -> Column:
    r"""Line breaks in a value written as \\n and \\r, so that it stays on its line."""
    return F.replace(F.replace(value, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def report_sections(report: DataFrame, retailers: DataFrame) -> DataFrame:
    """The stakeholder report as ordered text lines per retailer.

    Sections: 1 executive summary, 2 issues by dataset, 3 client summary,
    4 dataset table.  `line_no` orders lines within a section.
    """
    na = F.lit(model.NOT_ASSESSED)
    execs = executive_summary(report, retailers).select(
        "retailer_id", F.lit(1).alias("section_no"), F.lit("Executive summary").alias("section"),
        F.lit("").alias("_key"),
        F.format_string("%s (%s): %s. %s", F.coalesce("retailer_name", na),
                        F.col("retailer_id").cast("string"), "readiness", "summary").alias("text"))
    issues = issues_by_dataset(report).select(
        "retailer_id", F.lit(2).alias("section_no"), F.lit("Issues by dataset").alias("section"),
        F.format_string("%020d|%s|%s|%s", "dataset_id", "dataset_name", "column_name", "type_guess").alias("_key"),
        F.format_string("dataset %s (%s) | %s | declared %s | recommended %s | %s | %s | shape %s | %s cells, %s distinct | sample %s from product %s",
                        F.col("dataset_id").cast("string"), "dataset_name", "column_name", "column_type",
                        "recommended_type", "severity", "issue_reason", "type_guess",
                        F.col("k").cast("string"), F.col("approx_distinct_values").cast("string"),
                        "sample_value", "sample_product_id").alias("text"))
    clients = client_summary(report).select(
        "retailer_id", F.lit(3).alias("section_no"), F.lit("Client summary").alias("section"),
        F.format_string("%020d", "dataset_id").alias("_key"),
        F.format_string("dataset %s (%s): %s. HIGH: %s. MEDIUM: %s. Next steps: %s",
                        F.col("dataset_id").cast("string"), "dataset_names", "readiness",
                        F.when(F.col("high_issues") == "", F.lit("none")).otherwise(F.col("high_issues")),
                        F.when(F.col("medium_issues") == "", F.lit("none")).otherwise(F.col("medium_issues")),
                        "next_steps").alias("text"))
    table = dataset_summary_table(report).select(
        "retailer_id", F.lit(4).alias("section_no"), F.lit("Dataset table").alias("section"),
        F.format_string("%020d|%s", "dataset_id", F.coalesce("dataset_name", F.lit(""))).alias("_key"),
        F.format_string("%s | %s | %s", F.coalesce("dataset_name", na), "readiness_status",
                        "issue_summary").alias("text"))
    lines = execs.unionByName(issues).unionByName(clients).unionByName(table)
    w = Window.partitionBy("retailer_id", "section_no").orderBy("_key", "text")
    return lines.withColumn("line_no", F.row_number().over(w).cast("long")).select(
        "retailer_id", "section_no", "section", "line_no", one_line(F.col("text")).alias("text"))


def write_report_sections(sections: DataFrame, path: str) -> None:
    """Write one folder of text files per retailer, lines in section order."""
    (sections.repartition("retailer_id")
     .sortWithinPartitions("retailer_id", "section_no", "line_no")
     .select("retailer_id", F.concat_ws(": ", "section", "text").alias("value"))
     .write.mode("overwrite").partitionBy("retailer_id").text(path))


def retailers_of(report: DataFrame) -> DataFrame:
    """(retailer_id, retailer_name) of the run rows: one per requested retailer."""
    return maybe_broadcast(run_rows(report).select("retailer_id", "retailer_name"))
