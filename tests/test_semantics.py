"""Hand-built cases for each reading of the catalog rules that is easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions import text
from shelfwise.operators import audit, profile, scope
from shelfwise.operators import report as rep
from shelfwise.operators.cells import attribute_cells, listed_attribute_cells
from tests.conftest import make_tables

CUT = dt.datetime(2024, 1, 1)
LATER = dt.datetime(2024, 6, 1)
R = 7


def base(spark, rows, accounts=None, declared=(), named=(), expirations=None, datasets=None):
    return make_tables(
        spark,
        catalog=rows,
        accounts=accounts if accounts is not None else [
            {"retailer_id": R, "retailer_name": "Shop", "archived": False}],
        expirations=expirations if expirations is not None else [{"dataset_id": 1, "cutoff_time": CUT}],
        datasets=datasets if datasets is not None else [{"dataset_id": 1, "archive_time": None}],
        declared=declared, named=named)


def row(pid, **kw):
    out = {"retailer_id": R, "dataset_id": 1, "id": pid, "update_time": LATER}
    out.update(kw)
    return out


def report_fields(t, retailer=R):
    return rep.report_parts(t, retailer).fields


@pytest.mark.parametrize("value,shape,length", [
    ("red", "no-comma", 1),
    ("red,blue", "has-comma", 2),
    ("red, blue", "has-comma-space", 2),
    ("red, blue, and green", "has-comma-space-and", 3),
    ("ios, android", "has-comma-space-and", 2),
    ("a, And b", "has-comma-space", 2),
    ("a,,", "has-comma", 3),
    ('"a,b",c', "has-comma", 3),
])
def test_shape_and_list_length(spark, value, shape, length):
    got = spark.createDataFrame([(value,)], "v string").select(
        text.type_guess(F.col("v")), text.list_length(F.col("v"))).first()
    assert tuple(got) == (shape, length)


def test_blank_values_drop_but_tabs_and_no_break_spaces_stay(spark):
    # Made-up blank-looking values for the test.
    rows = [row("1", color=""), row("2", color="  "), row("3", color="\t"),
            row("4", color=" "), row("5", color=None),
            row("6", custom=json.dumps({"r": None, "x": "  ", "y": "\t", "z": [1, 2]}))]
    cells = attribute_cells(scope.current_catalog(*_cur(base(spark, rows))))
    got = {(r.column_name, r.column_value, r.type_guess)
           for r in cells.filter(F.col("column_name") != "ID").collect()}
    assert got == {("COLOR", "\t", "no-comma"), ("COLOR", " ", "no-comma"),
                   ("y", "\t", "no-comma"), ("z", "[1,2]", "has-comma")}


def _cur(t):
    return t.catalog, t.expirations, t.datasets


def test_every_version_at_or_after_cutoff_stays(spark):
    rows = [row("1", update_time=dt.datetime(2023, 12, 31)), row("1", update_time=CUT),
            row("1", update_time=LATER), row("2", dataset_id=2), row("3", dataset_id=3),
            row("4", dataset_id=4, update_time=None)]
    t = base(spark, rows,
             expirations=[{"dataset_id": 1, "cutoff_time": CUT}, {"dataset_id": 3, "cutoff_time": CUT},
                          {"dataset_id": 3, "cutoff_time": CUT}, {"dataset_id": 4, "cutoff_time": CUT}],
             datasets=[{"dataset_id": 1, "archive_time": None}, {"dataset_id": 2, "archive_time": None},
                       {"dataset_id": 3, "archive_time": None}, {"dataset_id": 4, "archive_time": None}])
    got = sorted((r.dataset_id, r.id, r.update_time) for r in scope.current_catalog(*_cur(t)).collect())
    # Dataset 2 has no cutoff row; dataset 3 has two passing cutoffs; NULL time never matches.
    assert got == [(1, "1", CUT), (1, "1", LATER), (3, "3", LATER), (3, "3", LATER)]


def test_archived_dataset_vanishes(spark):
    t = base(spark, [row("1")], datasets=[{"dataset_id": 1, "archive_time": CUT}])
    assert scope.current_catalog(*_cur(t)).count() == 0


def test_audit_counts_values_report_counts_cells(spark):
    t = base(spark, [row(p, color="red") for p in ("1", "2", "3")])
    aud = audit.attribute_audit(t, R).filter(F.col("column_name") == "color").collect()
    assert [(r.type_guess, r.k) for r in aud] == [("no-comma", 1)]
    f = report_fields(t).filter(F.col("column_name") == "COLOR").first()
    assert f.k == 3 and f.total_rows_with_value == 3
    assert (f.longest_value_1, f.longest_value_2, f.longest_value_3) == ("red", "red", "red")


def test_custom_mpn_merges_in_audit_and_stays_apart_in_report(spark):
    t = base(spark, [row("1", mpn="A", custom=json.dumps({"mpn": "B"}))],
             declared=[{"retailer_id": R, "dataset_id": 1, "column_name": "mpn", "data_type": "STRING"}])
    aud = audit.attribute_audit(t, R).filter(F.lower("column_name") == "mpn").collect()
    assert [(r.column_name, r.k) for r in aud] == [("mpn", 2)]
    f = report_fields(t).filter(F.lower("column_name") == "mpn").collect()
    assert sorted((r.column_name, r.column_type) for r in f) == [("MPN", "STRING"), ("mpn", "STRING")]


def test_undeclared_attribute_gives_an_unnamed_dataset_row(spark):
    t = base(spark, [row("1", color="red")],
             declared=[{"retailer_id": R, "dataset_id": 1, "column_name": "color", "data_type": "STRING"}],
             named=[{"retailer_id": R, "dataset_id": 1, "dataset_name": "feed", "column_name": "color",
                     "column_type": "STRING"}])
    parts = rep.report_parts(t, R)
    names = sorted((r.dataset_name or "") for r in parts.datasets.collect())
    assert names == ["", "feed"]
    assert parts.runs.first().issue_reason == "columns_missing_schema_type=1; datasets_analysed=1"


def test_issue_counts_count_shapes(spark):
    t = base(spark, [row("1", color="a,b"), row("2", color="a, b")],
             declared=[{"retailer_id": R, "dataset_id": 1, "column_name": "color", "data_type": "STRING"},
                       {"retailer_id": R, "dataset_id": 1, "column_name": "id", "data_type": "STRING"}])
    ds = rep.report_parts(t, R).datasets.collect()
    assert [(r.severity, r.issue_reason) for r in ds] == [("READY_WITH_FIXES", "high_issues=0; medium_issues=2")]


def test_unknown_retailer_has_one_run_row_with_null_reason(spark):
    t = base(spark, [row("1", color="red")])
    rows = rep.validation_report(t, 999).collect()
    assert len(rows) == 1
    assert (rows[0].record_type, rows[0].retailer_id, rows[0].retailer_name, rows[0].issue_reason) == \
        ("RUN_SUMMARY", 999, None, None)


@pytest.mark.parametrize("parts", [1, 3])
def test_sample_ties_go_to_the_smaller_value(spark, parts):
    t = base(spark, [row("2", color="bb"), row("1", color="aa"), row("3", color="aa")])
    t = t.__class__(t.catalog.repartition(parts), *[getattr(t, f) for f in
                                                    ("accounts", "expirations", "datasets",
                                                     "declared_columns", "named_columns")])
    f = report_fields(t).filter(F.col("column_name") == "COLOR").first()
    assert (f.sample_value, f.sample_product_id) == ("aa", "1")
    assert (f.longest_value_1, f.longest_value_2, f.longest_value_3) == ("aa", "aa", "bb")


def test_severity_descends_alphabetically(spark):
    base_row = {c: None for c in model.REPORT_COLUMNS}
    rows = [dict(base_row, record_type="FIELD", retailer_id=R, dataset_id=1, dataset_name="d",
                 column_name="c", severity=s, k=1) for s in ("HIGH", "NONE", "MEDIUM")]
    rows.append(dict(base_row, record_type="RUN_SUMMARY", retailer_id=R))
    df = spark.createDataFrame([tuple(r[c] for c in model.REPORT_COLUMNS) for r in rows], model.REPORT_SCHEMA)
    got = [(r.record_type, r.severity) for r in rep.order_report(df).collect()]
    assert got == [("RUN_SUMMARY", None), ("FIELD", "NONE"), ("FIELD", "MEDIUM"), ("FIELD", "HIGH")]


def test_json_number_and_string_differ_in_audit_only(spark):
    t = base(spark, [row("1", custom=json.dumps({"q": 5})), row("2", custom=json.dumps({"q": "5"}))])
    aud = audit.attribute_audit(t, R).filter(F.col("column_name") == "q").collect()
    assert [(r.type_guess, r.k) for r in aud] == [("no-comma", 2)]
    f = report_fields(t).filter(F.col("column_name") == "q").first()
    assert (f.k, f.approx_distinct_values) == (2, 1)


def test_listed_cells_keep_json_null_and_blank_custom_values(spark):
    t = base(spark, [row("1", color="", custom=json.dumps({"r": None, "b": " ", "n": 64.0}))])
    got = {(r.column_name, r.value_json) for r in listed_attribute_cells(scope.current_catalog(*_cur(t))).collect()}
    assert got == {("color", '""'), ("r", "null"), ("b", '" "'), ("n", "64.0")}


# Rule truth table: (column, declared type, sample, shape, quotes, escaping, misuse, recommended, severity).
RULES = [
    ("PRODUCT_TYPE", "STRING", "Tools", "no-comma", 0, 0, 0, "MULTI_STRING", "NONE"),
    ("PRODUCT_TYPE", "MULTI_STRING", "Nuts, Bolts", "has-comma-space", 0, 1, 0, "MULTI_STRING", "HIGH"),
    ("PRODUCT_TYPE", "STRING", '"Nuts, Bolts"', "has-comma-space", 2, 0, 0, "MULTI_STRING", "NONE"),
    ("product_type", None, 'Pipe 12"', "no-comma", 1, 1, 0, "MULTI_STRING", "HIGH"),
    ("TITLE", "STRING", "Soft, warm hat", "has-comma-space", 0, 0, 1, "MULTI_STRING", "MEDIUM"),
    ("tags", "multi_string", "a,b", "has-comma", 0, 0, 0, "MULTI_STRING", "NONE"),
    ("tags", "multi_string", "a", "no-comma", 0, 0, 0, "STRING", "NONE"),
    ("tags", "multistring", "a,b", "has-comma", 0, 0, 1, "MULTI_STRING", "MEDIUM"),
    ("extra", None, "a,b", "has-comma", 0, 0, 0, "MULTI_STRING", "NONE"),
    ("extra", None, "a", "no-comma", 0, 0, 0, "UNKNOWN", "NONE"),
    ("weight", "number", "5", "no-comma", 0, 0, 0, "number", "NONE"),
]


def test_rule_truth_table(spark):
    rows = [(R, "Shop", 1, "d", c, ct, g, 1, 1, 1, "p", s, s, None, None)
            for c, ct, s, g, *_ in RULES]
    schema = ", ".join(f"{c} {t}" for c, t in zip(
        rep.PROFILE_COLUMNS,
        ["long", "string", "long", "string", "string", "string", "string", "long", "long", "long",
         "string", "string", "string", "string", "string"]))
    got = rep.label_fields(spark.createDataFrame(rows, schema)).collect()
    for r, (c, ct, s, g, q, esc, mis, rec, sev) in zip(got, RULES):
        assert (r.sample_quote_count, r.issue_flag_product_type_escaping, r.issue_flag_multistring_misuse,
                r.recommended_type, r.severity) == (q, esc, mis, rec, sev), c
        assert not (r.issue_flag_product_type_escaping and r.issue_flag_multistring_misuse)


def test_value_stats_give_shape_counts_and_exact_distincts(spark):
    t = base(spark, [row(str(i), color=("a,b" if i % 3 == 0 else f"c{i % 4}")) for i in range(20)])
    cells = attribute_cells(scope.current_catalog(*_cur(t)))
    stats = profile.value_stats(cells)
    shapes = {(r.column_name, r.type_guess): r.k for r in profile.shape_counts(stats).collect()}
    assert shapes[("COLOR", "has-comma")] == 7 and shapes[("COLOR", "no-comma")] == 13
    summary = {r.column_name: (r.total_rows_with_value, r.distinct_values)
               for r in profile.column_summary_exact(stats).collect()}
    assert summary["COLOR"] == (20, 5) and summary["ID"] == (20, 20)


def test_audit_can_narrow_to_one_dataset(spark):
    rows = [row("1", color="red"), row("2", dataset_id=2, color="blue")]
    t = base(spark, rows, expirations=[{"dataset_id": d, "cutoff_time": CUT} for d in (1, 2)],
             datasets=[{"dataset_id": d, "archive_time": None} for d in (1, 2)])
    assert {r.dataset_id for r in audit.attribute_audit(t, R).collect()} == {1, 2}
    assert {r.dataset_id for r in audit.attribute_audit(t, R, dataset_id=2).collect()} == {2}


def test_report_can_estimate_distinct_values(spark):
    t = base(spark, [row(str(i), color=f"c{i % 5}") for i in range(30)])
    exact = rep.report_parts(t, R).fields.filter(F.col("column_name") == "COLOR").first()
    approx = rep.report_parts(t, R, exact_distinct=False).fields.filter(F.col("column_name") == "COLOR").first()
    assert exact.approx_distinct_values == 5 and abs(approx.approx_distinct_values - 5) <= 1


def test_value_domains_cap_constant_and_blank(spark):
    from shelfwise.operators import types
    from shelfwise.operators.cells import raw_cells
    rows = ([row(str(i), color=f"c{i}", brand="same ", size=None,
                 custom=json.dumps({"k": None if i == 0 else "v", "w": f"w{i % 10}"})) for i in range(11)]
            + [row("x", brand=" same", color="c0", custom=json.dumps({"w": "  "}))])
    t = base(spark, rows)
    got = {r.column_name: r for r in types.value_domains(raw_cells(scope.current_catalog(*_cur(t)))).collect()}
    assert "COLOR" not in got and "SIZE" not in got          # 11 colours; no size at all
    assert (got["BRAND"].values, got["BRAND"].is_constant, got["BRAND"].has_blank) == (["same"], True, False)
    assert (got["k"].values, got["k"].has_blank) == (["v"], True)   # a JSON null is blank
    assert len(got["w"].values) == 10 and got["w"].has_blank       # spaces only are blank
