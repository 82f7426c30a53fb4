"""Jobs over a folder of catalog tables, one per analysis.

Every job has the signature `(spark, tables_dir, ...)`, reads the six input
tables from `tables_dir` and returns a DataFrame.  Keyword parameters carry
the analysis choices (retailer, dataset, attribute, value lists); their
defaults are the examples this library's tests and documentation use.
Jobs that write files put them in a fresh folder under the session's shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import model
from shelfwise.operators import audit, cells as cell_ops, explore, ingest, profile, quality
from shelfwise.operators import report as rep
from shelfwise.operators import schema, scope, types, views
from shelfwise.session import materialize, new_work_dir
from shelfwise.sources import report_csv, report_table
from shelfwise.sources.tables import read_table, read_tables, scan_catalog

# Example parameters: the largest retailer and its second dataset.
RETAILER = 1001
DATASET = 9002
UNKNOWN_RETAILER = 424242
AUDIT_DENY_LIST = ("dept_path", "pickup_stores", "category_ids", "stock_qty", "review_total")
LOOKUP_IDS = ("00001007", "1007", "SKU-3F1", "90000000000000001007")
LOOKUP_ITEM_GROUP = "G5"
LIKE_PATTERNS = {"quote": '"', "comma": ",", "comma_and": ", and"}

CURRENT_COLUMNS = ("retailer_id", "dataset_id", "id", "update_time", "cutoff_time",
                   "custom", "title", "product_type")
ROW_KEY = ("dataset_id", "id", "update_time")


def _current(spark: SparkSession, tables_dir: str, retailer_id=None) -> DataFrame:
    t = read_tables(spark, tables_dir)
    catalog = scope.scope_catalog(t.catalog, retailer_id) if retailer_id is not None else t.catalog
    return scope.current_catalog(catalog, t.expirations, t.datasets)


def _cells(spark: SparkSession, tables_dir: str, retailer_id=None) -> DataFrame:
    return cell_ops.attribute_cells(_current(spark, tables_dir, retailer_id))


# ---- selection -------------------------------------------------------------

def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog rows with their matched cutoff."""
    return _current(spark, tables_dir).select(*CURRENT_COLUMNS)


def active_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows once per active name of their retailer."""
    t = read_tables(spark, tables_dir)
    rows = scope.active_catalog(scope.current_catalog(t.catalog, t.expirations, t.datasets),
                                scope.active_retailers(t.accounts))
    return rows.select("retailer_id", "retailer_name", "dataset_id", "id", "update_time")


def active_retailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.active_retailers(read_table(spark, tables_dir, "accounts"))


def anchor_retailer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.anchor_retailer_names(read_table(spark, tables_dir, "accounts"))


def find_retailers(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                   extra_names=("no such shop",)) -> DataFrame:
    """Accounts named like one retailer's names (taken from the table) or extra names."""
    accounts = read_table(spark, tables_dir, "accounts")
    names = (accounts.filter((F.col("retailer_id") == retailer_id) & F.col("retailer_name").isNotNull())
             .select("retailer_name"))
    extra = spark.createDataFrame([(n,) for n in extra_names], "retailer_name string")
    return explore.find_retailers(accounts, names.unionByName(extra))


# ---- cells and profiles ----------------------------------------------------

def attribute_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir).select(*cell_ops.CELL_COLUMNS)


def classify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.classify_values(_cells(spark, tables_dir))


def listed_attribute_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.listed_attribute_cells(_current(spark, tables_dir)).select(
        "retailer_id", "dataset_id", "product_id", "column_name", "value_json")


def column_summary_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = profile.value_stats(_cells(spark, tables_dir), with_sample_id=False)
    return profile.column_summary_exact(stats)


def column_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_summary_approx(_cells(spark, tables_dir))


def shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shape_counts(profile.value_stats(_cells(spark, tables_dir), with_sample_id=False))


def sample_per_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sample_per_shape(profile.value_stats(_cells(spark, tables_dir)))


def longest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.longest_values(profile.value_stats(_cells(spark, tables_dir), with_sample_id=False))


def list_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.list_length_profile(_cells(spark, tables_dir))


def retailer_distinct_values_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.retailer_distinct_values_approx(_cells(spark, tables_dir))


def attribute_usage_across_retailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.attribute_usage_across_retailers(_cells(spark, tables_dir))


def product_type_escaping_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_type_escaping_scan(_cells(spark, tables_dir))


def attribute_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.attribute_fill_rates(_current(spark, tables_dir))


# ---- schema ----------------------------------------------------------------

def dataset_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.dataset_names(read_table(spark, tables_dir, "named_columns"))


def dedupe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.dedupe_schema(read_table(spark, tables_dir, "declared_columns"))


def resolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return schema.resolve_schema(t.declared_columns, t.named_columns, t.datasets)


def schema_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_type_conflicts(read_table(spark, tables_dir, "declared_columns"))


def undeclared_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.undeclared_list_columns(_cells(spark, tables_dir),
                                           read_table(spark, tables_dir, "declared_columns"))


def undeclared_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.undeclared_attributes(_cells(spark, tables_dir),
                                         read_table(spark, tables_dir, "declared_columns"))


def declared_attributes_without_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return quality.declared_attributes_without_values(
        cell_ops.attribute_cells(current), current, read_table(spark, tables_dir, "declared_columns"))


# ---- configuration and row quality -----------------------------------------

def retailer_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.retailer_name_conflicts(read_table(spark, tables_dir, "accounts"))


def duplicate_current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_current_products(_current(spark, tables_dir))


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.dataset_freshness(t.catalog, t.expirations, t.datasets)


def whole_row_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.whole_row_duplicates(scan_catalog(spark, tables_dir))


def product_id_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_id_formats(scan_catalog(spark, tables_dir))


def custom_attribute_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_attribute_keys(_current(spark, tables_dir))


def custom_value_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON value types per custom key of the current rows."""
    return quality.custom_value_types(_current(spark, tables_dir))


def custom_key_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_key_case_variants(quality.custom_attribute_keys(_current(spark, tables_dir)))


# ---- drill-down ------------------------------------------------------------

def project_attributes(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    rows = _current(spark, tables_dir, retailer_id)
    return explore.project_attributes(
        rows, ["dataset_id", "id", "update_time", "item_group_id", "title", "brand"],
        {"custom_mpn": "mpn", "custom_brand": "Brand", "custom_colour": "colour"})


def filter_attribute_equals(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                            name: str = "availability", value: str = "in stock") -> DataFrame:
    rows = explore.filter_attribute_equals(_current(spark, tables_dir, retailer_id), name, value)
    return rows.select(*ROW_KEY, explore.attr(rows, name).alias(name))


def filter_attribute_like(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                          name: str = "product_type") -> DataFrame:
    rows = explore.filter_attribute_like(_current(spark, tables_dir, retailer_id), name, LIKE_PATTERNS)
    return rows.select(*ROW_KEY, "product_type", "pattern")


def filter_attribute_present(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                             key: str = "rating_avg") -> DataFrame:
    rows = explore.filter_attribute_present(_current(spark, tables_dir, retailer_id), key)
    return rows.select(*ROW_KEY, "value_json")


def filter_attribute_nonempty(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                              key: str = "notes_blank") -> DataFrame:
    rows = explore.filter_attribute_nonempty(_current(spark, tables_dir, retailer_id), key)
    return rows.select(*ROW_KEY, "value")


def filter_attributes_match(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                            a: str = "fits_models", b: str = "fits_models_alt") -> DataFrame:
    rows = explore.filter_attributes_match(_current(spark, tables_dir, retailer_id), a, b)
    return rows.select(*ROW_KEY, "value")


def filter_attribute_true(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                          key: str = "in_stock") -> DataFrame:
    rows = explore.filter_attribute_true(_current(spark, tables_dir, retailer_id), key)
    return rows.select(*ROW_KEY)


def lookup_products(spark: SparkSession, tables_dir: str, ids=LOOKUP_IDS,
                    item_group_id: str = LOOKUP_ITEM_GROUP) -> DataFrame:
    rows = explore.lookup_products(_current(spark, tables_dir), ids, item_group_id)
    return rows.select("retailer_id", "dataset_id", "id", "update_time", "item_group_id")


def distinct_products(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    """Distinct current rows of a retailer that has an active name."""
    t = read_tables(spark, tables_dir)
    rows = scope.with_active_retailer(_current(spark, tables_dir, retailer_id), t.accounts)
    return explore.distinct_products(rows).select(
        "retailer_id", "dataset_id", "id", "update_time", "title", "price", "custom")


def attribute_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.attribute_cardinality(_current(spark, tables_dir))


def browse_catalog(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                   dataset_id: int = DATASET, limit: int = 1000) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return explore.browse_catalog(t, retailer_id, dataset_id,
                                  F.col("product_type").contains(","), limit=limit)


def _named_rows(spark: SparkSession, tables_dir: str, retailer_id: int) -> DataFrame:
    t = read_tables(spark, tables_dir)
    names = scope.scope_catalog(scope.active_retailers(t.accounts), retailer_id)
    return scope.active_catalog(_current(spark, tables_dir, retailer_id), names)


def list_length_histogram(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                          name: str = "color") -> DataFrame:
    return explore.list_length_histogram(_named_rows(spark, tables_dir, retailer_id), name)


def list_length_mean(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                     name: str = "color") -> DataFrame:
    return explore.list_length_mean(_named_rows(spark, tables_dir, retailer_id), name)


# ---- attribute audit -------------------------------------------------------

def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return audit.value_frequencies(audit.audit_cells(t), scope.active_retailers(t.accounts))


def distinct_value_shapes(spark: SparkSession, tables_dir: str, retailer_id=None) -> DataFrame:
    """Distinct values per shape for retailers with an active name."""
    t = read_tables(spark, tables_dir)
    cells = audit.audit_cells(t, retailer_id)
    return audit.distinct_value_shapes(audit.value_groups(cells))


def attach_schema_exact(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    shapes = distinct_value_shapes(spark, tables_dir, retailer_id)
    out = schema.attach_schema_exact(shapes, read_table(spark, tables_dir, "named_columns"))
    return out.select("retailer_id", "dataset_id", "dataset_name", "column_name", "column_type",
                      "type_guess", "k")


def attribute_audit(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return audit.attribute_audit(read_tables(spark, tables_dir), retailer_id)


def attribute_audit_excluding(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                              exclude=AUDIT_DENY_LIST) -> DataFrame:
    return audit.attribute_audit(read_tables(spark, tables_dir), retailer_id, exclude)


def attribute_audit_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.attribute_audit(read_tables(spark, tables_dir), None)


# ---- validation report -----------------------------------------------------

def _parts(spark: SparkSession, tables_dir: str, retailer_id=RETAILER, requested=None):
    return rep.report_parts(read_tables(spark, tables_dir), retailer_id, requested=requested)


def field_profile(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return _parts(spark, tables_dir, retailer_id).profile


def label_fields(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return _parts(spark, tables_dir, retailer_id).fields.select(*rep.LABEL_COLUMNS)


def dataset_summary(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return _parts(spark, tables_dir, retailer_id).datasets


def run_summary(spark: SparkSession, tables_dir: str,
                retailer_ids=(RETAILER, UNKNOWN_RETAILER)) -> DataFrame:
    return _parts(spark, tables_dir, list(retailer_ids)).runs


def validation_report(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return rep.validation_report(read_tables(spark, tables_dir), retailer_id)


def validation_report_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.validation_report(read_tables(spark, tables_dir), None)


def order_report(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    parts = _parts(spark, tables_dir, retailer_id)
    return rep.order_report(rep.stack_report(parts.runs, parts.datasets, parts.fields))


def readiness_all_retailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.report_parts(read_tables(spark, tables_dir), None, sample_ids=False).datasets


def _report(spark: SparkSession, tables_dir: str, retailer_id=RETAILER) -> DataFrame:
    return rep.validation_report(read_tables(spark, tables_dir), retailer_id, ordered=False)


# ---- report views ----------------------------------------------------------

def issue_rows(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return views.issue_rows(_report(spark, tables_dir, retailer_id)).select(*rep.LABEL_COLUMNS)


def issues_by_dataset(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return views.issues_by_dataset(_report(spark, tables_dir, retailer_id)).drop("retailer_id")


def dataset_summary_table(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER) -> DataFrame:
    return views.dataset_summary_table(_report(spark, tables_dir, retailer_id)).drop("retailer_id")


def overall_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = _report(spark, tables_dir, None)
    return views.overall_readiness(report, views.retailers_of(report))


def cross_dataset_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.cross_dataset_issues(_report(spark, tables_dir, None))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = _report(spark, tables_dir, None)
    return views.executive_summary(report, views.retailers_of(report))


def client_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.client_summary(_report(spark, tables_dir, None))


def run_completeness(spark: SparkSession, tables_dir: str,
                     extra_ids=(UNKNOWN_RETAILER,)) -> DataFrame:
    """Run-row counts for every retailer with an active name plus `extra_ids`."""
    t = read_tables(spark, tables_dir)
    anchor = scope.anchor_retailer_names(t.accounts).select("retailer_id")
    requested = anchor.unionByName(rep.requested_ids(spark, list(extra_ids)))
    parts = rep.report_parts(t, None, requested=requested)
    return views.run_completeness(rep.stack_report(parts.runs, parts.datasets, parts.fields))


def report_sections(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stakeholder report lines for every retailer, also written as text per retailer."""
    report = _report(spark, tables_dir, None)
    # Written as text and returned as rows: computed once, read twice.
    sections = materialize(views.report_sections(report, views.retailers_of(report)), "report-lines")
    path = out_path or new_work_dir(spark, "report-sections")
    views.write_report_sections(sections, path)
    return sections


# ---- files and tables ------------------------------------------------------

CSV_COLUMNS = ("record_type", "retailer_id", "dataset_id", "dataset_name", "column_name",
               "column_type", "type_guess", "k", "sample_product_id", "sample_value",
               "longest_value_1", "longest_value_2", "longest_value_3", "recommended_type",
               "severity", "issue_reason")


def report_csv_roundtrip(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                         out_path: str | None = None) -> DataFrame:
    """Field rows written as CSV and read back with the declared types."""
    rows = _parts(spark, tables_dir, retailer_id).fields.select(*CSV_COLUMNS)
    path = out_path or new_work_dir(spark, "report-csv")
    report_csv.export_report_csv(rows, path)
    csv_schema = T.StructType([model.REPORT_SCHEMA[c] for c in CSV_COLUMNS])
    return report_csv.read_report_csv(spark, path, csv_schema)


def catalog_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate raw rows; write passing rows by retailer and return the quarantine."""
    path = out_path or new_work_dir(spark, "ingest")
    ingest.write_ingest(scan_catalog(spark, tables_dir), path)
    return ingest.read_quarantine(spark, path)


def report_table_upsert(spark: SparkSession, tables_dir: str, retailer_id: int = RETAILER,
                        out_path: str | None = None) -> DataFrame:
    """Merge one retailer's report, then every retailer's twice, into one table.

    Each merge replaces the rows of the retailers it carries, so the final
    table holds each retailer's latest report once.
    """
    path = out_path or new_work_dir(spark, "report-table")
    t = read_tables(spark, tables_dir)
    one = rep.validation_report(t, retailer_id, ordered=False)
    everyone = rep.validation_report(t, None, ordered=False)
    for rows in (one, everyone, everyone):
        report_table.merge_by_retailer(rows, path)
    table = report_table.read_report_table(spark, path)
    return views.field_rows(table).select(*rep.LABEL_COLUMNS)


# ---- types -----------------------------------------------------------------

def _raw_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.raw_cells(_current(spark, tables_dir))


def infer_attribute_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return types.infer_attribute_types(_raw_cells(spark, tables_dir))


def compare_declared_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    observed = types.infer_attribute_types(_raw_cells(spark, tables_dir))
    return types.compare_declared_types(observed, read_table(spark, tables_dir, "declared_columns"))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return types.value_domains(_raw_cells(spark, tables_dir))
