"""Laws the jobs must keep on the bundled tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import report as rep
from shelfwise.plans import jobs
from shelfwise.sources.tables import read_tables
from tests.conftest import normalize, tables_dir


@pytest.fixture(scope="module")
def all_report(spark):
    return rep.validation_report(read_tables(spark, tables_dir("sf0.001")), None, ordered=False).cache()


def test_all_retailer_report_is_the_union_of_single_reports(spark, all_report):
    t = read_tables(spark, tables_dir("sf0.001"))
    ids = [r.retailer_id for r in all_report.filter("record_type = 'RUN_SUMMARY'").collect()]
    for rid in sorted(ids)[:4] + [1001]:
        one = rep.validation_report(t, rid, ordered=False)
        assert normalize(one.collect()) == normalize(all_report.filter(F.col("retailer_id") == rid).collect())


def test_one_run_row_per_retailer(all_report):
    runs = all_report.filter("record_type = 'RUN_SUMMARY'").groupBy("retailer_id").count()
    assert runs.filter("count <> 1").count() == 0


def test_shape_counts_sum_to_column_totals_and_flags_exclude_each_other(all_report):
    fields = all_report.filter("record_type = 'FIELD'")
    # Two info rows of a dataset repeat its field rows; the law holds per distinct row.
    distinct = fields.select("retailer_id", "dataset_id", "dataset_name", "column_name", "column_type",
                             "type_guess", "k", "total_rows_with_value").distinct()
    per_col = distinct.groupBy("retailer_id", "dataset_id", "dataset_name", "column_name", "column_type").agg(
        F.sum("k").alias("s"), F.max("total_rows_with_value").alias("t"))
    assert per_col.filter("s <> t").count() == 0
    assert fields.filter("issue_flag_product_type_escaping = 1 AND issue_flag_multistring_misuse = 1").count() == 0


def test_report_does_not_depend_on_partitioning(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    a = rep.validation_report(t, 1001, ordered=False)
    t2 = t.__class__(t.catalog.repartition(7, "id"), t.accounts, t.expirations, t.datasets,
                     t.declared_columns, t.named_columns)
    b = rep.validation_report(t2, 1001, ordered=False)
    assert normalize(a.collect()) == normalize(b.collect())


def test_audit_of_all_retailers_is_the_union(spark):
    everyone = jobs.attribute_audit_all(spark, tables_dir("sf0.001"))
    one = jobs.attribute_audit(spark, tables_dir("sf0.001"), 1001)
    assert normalize(one.collect()) == normalize(everyone.filter(F.col("retailer_id") == 1001).collect())


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 20 else abs(est - exact) <= 0.15 * exact


def test_approximate_distinct_counts_stay_within_tolerance(spark):
    folder = tables_dir("sf0.01")
    exact = {(r.retailer_id, r.dataset_id, r.column_name): r.distinct_values
             for r in jobs.column_summary_exact(spark, folder).collect()}
    for r in jobs.column_summary_approx(spark, folder).collect():
        assert _within(r.approx_distinct_values, exact[(r.retailer_id, r.dataset_id, r.column_name)])
    cells = jobs.attribute_cells(spark, folder)
    per_retailer = {(r.retailer_id, r.column_name): r.n for r in cells.groupBy("retailer_id", "column_name").agg(
        F.count_distinct("column_value").alias("n")).collect()}
    for r in jobs.retailer_distinct_values_approx(spark, folder).collect():
        assert _within(r.approx_distinct_values, per_retailer[(r.retailer_id, r.column_name)])


def test_views_cover_every_retailer(spark, all_report):
    folder = tables_dir("sf0.001")
    n = all_report.filter("record_type = 'RUN_SUMMARY'").count()
    summary = jobs.executive_summary(spark, folder).collect()
    assert len(summary) == n and all(r.summary for r in summary)
    blocked = [r for r in summary if r.readiness == "NOT_READY"]
    assert blocked and all("Blocking:" in r.summary for r in blocked)
    calm = [r for r in summary if r.readiness in ("READY", "READY_WITH_FIXES")]
    assert all("Nothing blocks" in r.summary for r in calm)
    clients = jobs.client_summary(spark, folder)
    assert clients.filter(F.col("next_steps").isNull()).count() == 0


def test_bounded_schema_match_equals_the_joined_schema(spark):
    from shelfwise.operators import profile, schema, scope
    from shelfwise.operators.cells import attribute_cells
    t = read_tables(spark, tables_dir("odd"))
    cells = attribute_cells(scope.current_catalog(t.catalog, t.expirations, t.datasets))
    shapes = profile.shape_counts(profile.value_stats(cells, with_sample_id=False))
    joined = schema.attach_schema_folded(
        shapes, schema.resolve_schema(t.declared_columns, t.named_columns, t.datasets))
    bounded = schema.attach_declarations(shapes, t.declared_columns, t.named_columns, t.datasets)
    cols = sorted(joined.columns)
    assert normalize(bounded.select(*cols).collect()) == normalize(joined.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_profile_equals_the_separate_operators(spark, folder):
    from shelfwise.operators import profile, scope
    from shelfwise.operators.cells import attribute_cells
    t = read_tables(spark, tables_dir(folder))
    stats = profile.value_stats(attribute_cells(scope.current_catalog(t.catalog, t.expirations, t.datasets)))
    shape, col = ["retailer_id", "dataset_id", "column_name", "type_guess"], ["retailer_id", "dataset_id",
                                                                            "column_name"]
    separate = (profile.shape_counts(stats)
                .join(profile.column_summary_exact(stats), col)
                .join(profile.sample_per_shape(stats), shape)
                .join(profile.longest_values(stats), col))
    together = profile.shape_profile(stats).join(profile.shape_extremes(stats), shape)
    names = ["k", "total_rows_with_value", "distinct_values", "sample_product_id", "sample_value",
             "longest_value_1", "longest_value_2", "longest_value_3"]
    assert normalize(separate.select(*shape, *names).collect()) == \
        normalize(together.select(*shape, *names).collect())


def test_longest_cells_repeat_a_value_with_many_cells(spark):
    from shelfwise.operators import profile
    rows = [(1, 2, "p1", "A", "zzzz"), (1, 2, "p4", "A", "zzzz"), (1, 2, "p2", "A", "yy, y"),
            (1, 2, "p3", "A", "x")]
    stats = profile.value_stats(spark.createDataFrame(
        rows, "retailer_id long, dataset_id long, product_id string, column_name string, column_value string"))
    got = {r.type_guess: r for r in profile.shape_extremes(stats).collect()}
    assert set(got) == {"has-comma-space", "no-comma"}
    # "yy, y" is the longest cell; "zzzz" fills the next two slots, as it has two cells.
    assert [got["no-comma"][f"longest_value_{i}"] for i in (1, 2, 3)] == ["yy, y", "zzzz", "zzzz"]
    assert got["no-comma"].sample_value == "zzzz" and got["no-comma"].sample_product_id == "p1"
    assert got["has-comma-space"].sample_value == "yy, y"
    counts = {r.type_guess: r for r in profile.shape_profile(stats).collect()}
    assert counts["no-comma"].k == 3 and counts["no-comma"].total_rows_with_value == 4
    assert counts["no-comma"].distinct_values == 3
