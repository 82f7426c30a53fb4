"""Physical plans: filters reach the scan, scans read only needed columns, no
Python runs per row, top-k is partial before the shuffle, config is broadcast."""

from __future__ import annotations

import re

import pytest

from shelfwise.plans import follow_up, jobs
from tests.conftest import tables_dir

PURE_JOBS = [
    "current_catalog", "attribute_cells", "classify_values", "listed_attribute_cells",
    "column_summary_exact", "shape_counts", "sample_per_shape", "longest_values",
    "validation_report", "validation_report_all", "attribute_audit", "value_frequencies",
    "browse_catalog", "list_length_histogram", "infer_attribute_types", "value_domains",
    "attribute_fill_rates", "whole_row_duplicates", "cross_dataset_issues", "executive_summary",
]


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_retailer_filter_reaches_the_catalog_scan(spark):
    from shelfwise.operators import scope
    from shelfwise.operators.cells import attribute_cells
    from shelfwise.sources.tables import read_tables
    t = read_tables(spark, tables_dir("sf0.001"))
    cells = attribute_cells(scope.current_catalog(scope.scope_catalog(t.catalog, 1001),
                                                  t.expirations, t.datasets))
    for df in (cells, jobs.list_length_histogram(spark, tables_dir("sf0.001"))):
        plan = plan_text(df)
        pushed = re.findall(r"Location: [^\n]*product_catalog\.parquet[^\n]*|PushedFilters: [^\n]*", plan)
        assert any("EqualTo(retailer_id,1001)" in p for p in pushed), plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.list_length_histogram(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    catalog = [s for s in schemas if "update_time" in s]
    assert catalog and all("description" not in s and "custom" not in s for s in catalog)


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_text(jobs.sample_per_shape(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_configuration_side_is_broadcast(spark):
    plan = plan_text(jobs.current_catalog(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_readiness_does_not_sort_the_cells(spark, monkeypatch):
    from shelfwise.operators import report
    plans, write = {}, report.materialize

    def watch(df, name="stage"):
        plans[name] = plan_text(df)
        return write(df, name)

    monkeypatch.setattr(report, "materialize", watch)
    jobs.readiness_all_retailers(spark, tables_dir("sf0.001"))
    assert "HashAggregate" in plans["value-stats"] and "SortAggregate" not in plans["value-stats"]


def test_cells_of_attributes_that_stay_are_not_shuffled(spark):
    plan = plan_text(follow_up.multi_string_migration_impact(spark, tables_dir("sf0.001")))
    assert "SortMergeJoin" not in plan
    assert len(re.findall(r"Location: [^\n]*product_catalog\.parquet", plan)) == 2  # standard columns and custom keys
