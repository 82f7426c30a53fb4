"""Drill-down filters and data-quality checks against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import quality, schema
from shelfwise.operators.cells import attribute_cells
from tests.conftest import make_tables

TIME = dt.datetime(2024, 6, 1)


def row(product, **columns):
    return {"retailer_id": 7, "dataset_id": 1, "id": product, "update_time": TIME} | columns


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(
        spark,
        catalog=[
            row("a", brand="Acme", title="say \"hi\", and go", custom='{"fit": "L", "Fit": "L", "sale": true, "note": null}'),
            row("b", brand="acme", title="plain", custom='{"fit": "", "sale": "true", "note": " "}'),
            row("c", title="one, two", custom='{"fit": " ", "Fit": "M", "sale": false}'),
            row("d", brand="Acme"), row("d", brand="Acme"),
            row("e", dataset_id=2, update_time=dt.datetime(2023, 1, 1)),
        ],
        expirations=[{"dataset_id": 1, "cutoff_time": dt.datetime(2024, 1, 1)}, {"dataset_id": 2, "cutoff_time": dt.datetime(2024, 1, 1)}],
        datasets=[{"dataset_id": 1}, {"dataset_id": 1}, {"dataset_id": 2, "archive_time": TIME}],
        declared=[{"retailer_id": 7, "dataset_id": 1, "column_name": name, "data_type": kind} for name, kind in (
            ("brand", "STRING"), ("Brand", None), ("Brand", "MULTI_STRING"), ("TITLE", "STRING"), ("color", "STRING"))])


def ids(rows):
    return sorted(r.id for r in rows.collect())


def values(rows):
    return sorted(map(tuple, rows.collect()))


def test_the_smallest_spelling_and_type_is_the_declaration(tables):
    assert values(schema.dedupe_schema(tables.declared_columns)) == [
        (7, 1, "Brand", "MULTI_STRING"), (7, 1, "TITLE", "STRING"), (7, 1, "color", "STRING")]


def test_attributes_without_declarations_and_declarations_without_values(tables):
    rows = tables.catalog.where("dataset_id = 1").select("retailer_id", "dataset_id", "id", "update_time", "brand", "title", "custom")
    cells = attribute_cells(rows)
    undeclared = {r.column_name: r.cells for r in quality.undeclared_attributes(cells, tables.declared_columns).collect()}
    assert {k: undeclared.get(k) for k in ("fit", "Fit", "sale", "note", "BRAND", "TITLE")} == {
        "fit": 1, "Fit": 2, "sale": 3, "note": None, "BRAND": None, "TITLE": None}
    assert values(quality.declared_attributes_without_values(cells, rows, tables.declared_columns)) == [(7, 1, "color", "STRING")]
    assert values(quality.undeclared_list_columns(cells, tables.declared_columns)) == [(7, 1, "TITLE", "STRING", 2, 3)]


def test_custom_keys_are_counted_and_their_spellings_compared(tables):
    keys = quality.custom_attribute_keys(tables.catalog)
    assert {r.key: (r.rows_with_key, r.rows_with_value) for r in keys.collect()} == {
        "fit": (3, 1), "Fit": (2, 2), "sale": (3, 3), "note": (2, 0)}
    assert [tuple(r) for r in quality.custom_key_case_variants(keys).collect()] == [(7, 1, "fit", ["Fit", "fit"], 5)]


def test_freshness_counts_a_row_once_for_each_live_info_row(tables):
    assert values(quality.dataset_freshness(tables.catalog, tables.expirations, tables.datasets)) == [
        (7, 1, 5, 10, 1, True, 2, False), (7, 2, 1, 0, 1, True, 1, True)]


def test_repeated_rows_are_counted_with_nulls_equal(tables):
    assert values(quality.whole_row_duplicates(tables.catalog)) == [(7, 1, 5, 4, 1), (7, 2, 1, 1, 0)]
