"""Histories, corrections and overlaps on small hand-made rows, with the expected rows written out. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import model
from shelfwise.functions.custom import custom_text_map
from shelfwise.operators import cells, corrections, history, overlaps, quality, schema, scope
from shelfwise.operators import report as rep
from shelfwise.plans import follow_up
from shelfwise.sources.change_log import ChangeLog
from tests.conftest import tables_dir
from tests.test_semantics import CUT, R, base, row

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


def current(t):
    return scope.current_catalog(t.catalog, t.expirations, t.datasets)


def rows_of(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=repr)


def runs(spark, *runs_):
    """Stored runs as (time, [(dataset, column, severity)]); each also has its run row."""
    out = []
    for time, fields in runs_:
        out.append((time, model.RUN_SUMMARY, R, None, None, None, None))
        out += [(time, model.FIELD, R, d, c, s, f"{s} reason") for d, c, s in fields]
    return spark.createDataFrame(out, "run_time timestamp_ntz, record_type string, retailer_id long, dataset_id long, column_name string, "
                                      "severity string, issue_reason string")


def at(day, hour=0):
    return dt.datetime.combine(day, dt.time(hour))


def test_an_issue_that_returns_starts_a_new_spell(spark):
    bad, good = [(1, "SIZE", "HIGH")], [(1, "SIZE", "NONE")]
    # The second day's first run is replaced by its later one; dataset 1 is absent on the third day.
    stored = runs(spark, (at(D1), bad), (at(D2), good), (at(D2, 9), bad), (at(D3), [(2, "SIZE", "NONE")]), (at(D4), good), (at(D4) + dt.timedelta(1), bad))
    got = rows_of(history.issue_lifetimes(stored), "opened", "last_seen", "resolved", "n_dates")
    assert got == [(D1, D2, D4, 2), (dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, 1)]


def test_readiness_steps_and_days_without_rows(spark):
    stored = runs(spark, (at(D1), [(1, "A", "HIGH"), (2, "A", "NONE")]), (at(D2), [(1, "A", "HIGH")]), (at(D2, 5), []), (at(D3), [(1, "A", "MEDIUM")]))
    got = rows_of(history.readiness_history(stored), "dataset_id", "run_date", "readiness", "retailer_readiness", "previous_readiness", "trend")
    assert got == [(1, D1, "NOT_READY", "NOT_READY", None, "first"), (1, D3, "READY_WITH_FIXES", "READY_WITH_FIXES", "NOT_READY", "improved"),
                   (2, D1, "READY", "NOT_READY", None, "first")]


def test_the_next_run_finds_all_issues_open(spark):
    work = tempfile.mkdtemp(prefix="shelfwise-test-")
    path = os.path.join(work, "history")
    first = follow_up.daily_validation_run(spark, tables_dir("sf0.001"), out_path=path)
    stored = spark.read.parquet(path)
    parts = rep.report_parts(follow_up.read_tables(spark, tables_dir("sf0.001")))
    report = rep.stack_report(parts.runs, parts.datasets, parts.fields)
    second = history.compare_with_last_run(report, stored, parts.anchor.select("retailer_id"))
    assert rows_of(second, *history.ISSUE, "status") == rows_of(first.where("status IN ('new', 'open')").withColumn("status", F.lit("open")), *history.ISSUE, "status")
    last = stored.where(F.col("run_time") == stored.agg(F.max("run_time")).first()[0])
    assert last.where("record_type = 'RUN_SUMMARY'").count() == parts.anchor.count()


def test_values_hold_until_the_next_version_lacks_them(spark):
    colours = [(at(D1), "red"), (at(D2), "red"), (at(D2), "blue"), (at(D3), "blue"), (at(D4), "red"), (None, "green")]
    t = base(spark, [row("p", update_time=time, color=c) for time, c in colours + colours[:1]])
    got = rows_of(history.product_history(t.catalog).where("column_name = 'COLOR'"), "column_value", "valid_from", "valid_to", "n_versions")
    assert got == [("blue", at(D2), at(D4), 2), ("red", at(D1), at(D3), 2), ("red", at(D4), None, 1)]


def test_drift_swaps_its_words_with_the_sides(spark):
    t = base(spark, [row("a", update_time=at(D1), color="red, blue"), row("b", update_time=at(D3), color="green"), row("c", update_time=at(D3), color="green")])
    got = rows_of(history.attribute_value_drift(t.catalog, t.datasets, at(D1), at(D2)).where("column_name = 'COLOR'"), "kind", "item", "change", "n_cells")
    assert got == [("shape", "has-comma-space", "vanished", 1), ("shape", "no-comma", "appeared", 2),
                   ("value", "green", "appeared", 2), ("value", "red, blue", "vanished", 1)]


def test_attributes_that_repeat_each_other(spark):
    t = base(spark, [row("1", mpn="x", brand="x", size="x", custom='{"Mpn": "x"}'), row("2", mpn="x", custom='{"Mpn": "y"}'), row("3", mpn="z", size="5", custom='{"n": 5}')])
    got = rows_of(overlaps.duplicate_attributes(current(t)), "column_a", "column_b", "n_equal", "n_both", "n_a", "n_b")
    assert got == [("BRAND", "MPN", 1, 1, 1, 3), ("BRAND", "Mpn", 1, 1, 1, 2), ("BRAND", "SIZE", 1, 1, 1, 2), ("MPN", "Mpn", 1, 2, 3, 2),
                   ("MPN", "SIZE", 1, 2, 3, 2), ("Mpn", "SIZE", 1, 1, 2, 2), ("SIZE", "n", 1, 1, 2, 1)]


def test_datasets_that_disagree_about_a_product(spark):
    two = {"expirations": [{"dataset_id": d, "cutoff_time": CUT} for d in (1, 2)], "datasets": [{"dataset_id": d} for d in (1, 2)]}
    t = base(spark, [row("p", color="red", size="L"), row("p", color="blue"), row("p", color="old", update_time=CUT), row("q", color="red"),
                     row("p", dataset_id=2, color="blue", size="M"), row("q", dataset_id=2, color="Red"), row("only here", dataset_id=2, color="red")], **two)
    got = rows_of(overlaps.cross_dataset_value_conflicts(current(t)), "dataset_a", "dataset_b", "column_name", "n_products", "n_conflicts")
    assert got == [(1, 2, "COLOR", 2, 1), (1, 2, "ID", 2, 0), (1, 2, "SIZE", 1, 1)]


def test_custom_keys_find_their_standard_name(spark):
    t = base(spark, [row("1", color="Red, blue"), row("2", custom=json.dumps({"colour": ["RED", 5, None, {"red": 1}], "o": {"red": "red"}, "s": '["red"]'}))])
    got = rows_of(overlaps.standard_names_for_custom_keys(cells.plain_cells(current(t), objects=True)), "custom_key", "standard_name", "n_items", "n_shared", "n_standard_items")
    assert got == [("colour", "COLOR", 2, 1, 2)]


def test_items_with_several_standard_names_count_once_for_their_key(spark, monkeypatch):
    two = {"expirations": [{"dataset_id": d, "cutoff_time": CUT} for d in (1, 2)], "datasets": [{"dataset_id": d} for d in (1, 2)]}
    rows = [row("1", color="red", brand="Red,blue", custom='{"c": "red, green", "unknown": "x"}')] * 2
    t = base(spark, [*rows, row("2", dataset_id=2, color="red", size="red", custom='{"c": "blue", "empty": " , "}'), row("2", color=" , ", custom="[1]"),
                     row("1", retailer_id=None, brand="blue", custom='{"c": "red"}')], **two)
    written, write = [], overlaps.materialize

    def watch(df, name="stage"):
        written.append(write(df, name))
        return written[-1]

    monkeypatch.setattr(overlaps, "materialize", watch)
    got = overlaps.standard_names_for_custom_keys(cells.plain_cells(current(t), objects=True))
    assert rows_of(got, "dataset_id", "custom_key", "standard_name", "n_items", "n_shared", "n_standard_items") == [
        (1, "c", "BRAND", 2, 1, 2), (1, "c", "COLOR", 2, 1, 1), (1, "c", "SIZE", 2, 1, 1), (2, "c", "BRAND", 1, 1, 2)]
    # Both ids, two brands, one colour and one size: items of all feeds are stored once, and those of custom keys not at all.
    assert sum(df.count() for df in written) == 6


def test_corrections_and_the_schema_that_they_lead_to(spark):
    declared = [{"retailer_id": R, "dataset_id": 1, "column_name": n, "data_type": d} for n, d in
                (("color", "string"), ("Size", "Multi_String"), ("gone", "NUMBER"), ("k", None))]
    rows = [row("1", product_type="A, B", color="red,blue", size="L", custom='{"k": "v"}')] * 2 + [row("2", product_type='"A, B"', brand="a,b")]
    t = base(spark, rows, declared=declared)
    made = cells.attribute_cells(current(t))
    got = rows_of(corrections.correction_list(made, t.declared_columns), "product_id", "column_name", "column_type", "severity", "n_cells")
    assert got == [("1", "COLOR", "string", "MEDIUM", 2), ("1", "PRODUCT_TYPE", None, "HIGH", 2)]
    proposed = corrections.corrected_schema(made, t.declared_columns)
    assert rows_of(proposed, "column_name", "declared_type", "proposed_type", "changed", "cells", "comma_cells") == [
        ("BRAND", None, "MULTI_STRING", True, 1, 1), ("COLOR", "string", "MULTI_STRING", True, 2, 2), ("GONE", "NUMBER", "NUMBER", False, 0, 0),
        ("ID", None, "UNKNOWN", False, 3, 0), ("K", None, "UNKNOWN", False, 2, 0), ("PRODUCT_TYPE", None, "MULTI_STRING", True, 3, 3),
        ("SIZE", "Multi_String", "STRING", True, 2, 0)]


def test_values_that_a_move_to_lists_would_match(spark):
    t = base(spark, [row("1", color="red, blue"), row("2", color="red"), row("2", color="red"), row("3", color="red ")])
    made = cells.plain_cells(current(t))
    proposed = corrections.corrected_schema(made, t.declared_columns)
    got = rows_of(corrections.multi_string_migration_impact(made, proposed), "value", "products_now", "products_after")
    assert got == [("blue", 0, 1), ("red ", 1, 0), ("red", 1, 3), ("red, blue", 1, 0)]


def test_a_move_to_lists_with_repeated_and_empty_items(spark):
    t = base(spark, [row("1", color="red,red", size="L"), row("1", color="red"), row("2", color=" , "), row("3", color=None, custom="not JSON")])
    made = cells.plain_cells(current(t))
    got = rows_of(corrections.multi_string_migration_impact(made, corrections.corrected_schema(made, t.declared_columns)), "column_name", "value", "products_now", "products_after")
    assert got == [("COLOR", " , ", 1, 0), ("COLOR", "red,red", 1, 0)]


def test_lists_are_told_from_prose(spark):
    t = base(spark, [row("1", color="red, and blue"), row("2", color="blue,red"), row("3", color="blue,red"), row("4", color="warm, like wool"), row("5", color=","),
                     row("6", custom='{"o": [{"a": "x, y"}], "s": "{x, y"}')])
    got = rows_of(corrections.comma_list_evidence(cells.plain_cells(current(t))), "column_name", "n_values", "n_lists", "n_cells", "n_list_cells")
    assert got == [("COLOR", 4, 2, 5, 3), ("s", 1, 0, 1, 0)]


def test_correction_lists_are_written_per_retailer(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="shelfwise-test-"), "lists")
    wrong = follow_up.correction_list(spark, tables_dir("sf0.001"), out)
    assert {n for n in os.listdir(out) if n.startswith("retailer_id=")} == {f"retailer_id={r[0]}" for r in wrong.select("retailer_id").distinct().collect()}


def test_change_log_keeps_the_newest_row_and_folds_old_changes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="shelfwise-test-"), "log")
    log = ChangeLog(spark, path, ["retailer_id", "name"])
    assert log.read() is None
    for version in range(8):
        for _ in range(1 + (version == 3)):  # the fourth batch runs twice
            log.append(spark.createDataFrame([(1, "a", version), (1, f"b{version}", 0)], "retailer_id long, name string, k long"), version)
    assert rows_of(ChangeLog(spark, path, ["retailer_id", "name"]).read(), "name", "k") == [("a", 7)] + [(f"b{v}", 0) for v in range(8)]
    assert len(os.listdir(path)) < 8


@pytest.mark.parametrize("text", ["#5", "$5", '["#5"]'])
def test_private_characters_in_values_stay(spark, text):
    df = spark.createDataFrame([(json.dumps({"a": text, "b": [text, 1.50]}, ensure_ascii=False),)], "custom string")
    found = df.select(custom_text_map(F.col("custom"))).first()[0]
    assert found["a"] == text and json.loads(found["b"]) == [text, 1.5]


def test_null_in_a_standard_column_is_a_blank_value(spark):
    from shelfwise.operators import types
    t = base(spark, [row("1", color="red"), row("2", color=None)])
    got = {r.column_name: r.has_blank for r in types.value_domains(cells.raw_cells(current(t))).collect()}
    assert got == {"ID": False, "COLOR": True}


def test_catalog_health_checks(spark):
    declared = [{"retailer_id": R, "dataset_id": 1, "column_name": n, "data_type": d} for n, d in
                (("Brand", "STRING"), ("brand", "NUMBER"), ("color", "STRING"), ("unused", None))]
    rows = [row("1", brand="a,b", color="red", custom='{"Key": 1, "key": ""}'), row("2", color="red", custom='{"key": null}'), row("3", update_time=dt.datetime(2023, 1, 1))]
    t = base(spark, rows + rows[:1], declared=declared, expirations=[{"dataset_id": 1, "cutoff_time": CUT}, {"dataset_id": 1, "cutoff_time": None}])
    now, made = current(t), cells.attribute_cells(current(t))
    assert rows_of(schema.dedupe_schema(t.declared_columns), "column_name", "column_type") == [("Brand", "STRING"), ("color", "STRING"), ("unused", None)]
    assert rows_of(quality.dataset_freshness(t.catalog, t.expirations, t.datasets), "n_rows", "n_current", "n_cutoff_rows", "has_cutoff", "n_info_rows", "archived") == [(4, 3, 2, True, 1, False)]
    assert rows_of(quality.whole_row_duplicates(t.catalog), "n_rows", "n_distinct_rows", "n_repeats") == [(4, 3, 1)]
    assert rows_of(quality.undeclared_attributes(made, t.declared_columns), "column_name", "cells") == [("ID", 3), ("Key", 2)]
    assert rows_of(quality.undeclared_list_columns(made, t.declared_columns), "column_name", "comma_cells", "total_cells") == [("BRAND", 2, 2)]
    keys = quality.custom_attribute_keys(now)
    assert rows_of(keys, "key", "rows_with_key", "rows_with_value") == [("Key", 2, 2), ("key", 3, 0)]
    assert rows_of(quality.custom_key_case_variants(keys), "key_folded", "variants", "rows_with_key") == [("key", ["Key", "key"], 5)]
