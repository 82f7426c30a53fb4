"""What counts as a custom object, and how its values read. All inputs are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.custom import custom_json_map
from shelfwise.operators.cells import attribute_cells
from shelfwise.operators.ingest import custom_reject_reason
from shelfwise.operators.quality import product_id_formats
from shelfwise.operators.types import infer_attribute_types
from shelfwise.operators.views import one_line
from shelfwise.sources.tables import registered_tables, with_declared_types

REASONS = {
    None: None, "{}": None, ' {"a": 1} ': None, '{"a":{"b":1,"b":2}}': None, '{"a":"' + "x\\n 1" * 20000 + '"}': None,
    "": "not_json", '{"a":1} junk': "not_json", '{"a":1}{"b":2}': "not_json", '{"a":1},"b":2': "not_json", "{'a':1,'a':2}": "not_json",
    '{"a":012}': "not_json", '{"a":1.}': "not_json", '{"a":NaN}': "not_json", '{"a":1': "not_json", '{5:1}': "not_json",
    "null": "not_object", "[1]": "not_object", "5": "not_object", '"s"': "not_object", '{"a":1,"a":2}': "duplicate_key",
}
VALUES = {
    "12.50": ("12.50", "12.50"), "12345678.5": ("12345678.5", "12345678.5"), "0.0005": ("0.0005", "0.0005"), "1e7": ("1e7", "1e7"),
    "12345678901234567890.5": ("12345678901234567890.5",) * 2, '"5"': ("5", '"5"'), "null": (None, "null"), "true": ("true", "true"),
    '"true"': ("true", '"true"'), '"a: \\"b\\" 12"': ('a: "b" 12', '"a: \\"b\\" 12"'), '[1.10, "q", {"z": "5 6"}]': ('[1.10,"q",{"z":"5 6"}]',) * 2,
}


def test_reject_reasons(spark):
    df = spark.createDataFrame([(c,) for c in REASONS], "custom string")
    assert {r[0]: r[1] for r in df.select("custom", custom_reject_reason(F.col("custom"))).collect()} == REASONS


@pytest.mark.parametrize("written", VALUES)
def test_values_read_as_written(spark, written):
    found = spark.createDataFrame([(f'{{"Key":{written}}}',)], "custom string").select(custom_json_map(F.col("custom"))).first()[0]
    assert {k: tuple(v) for k, v in found.items()} == {"Key": VALUES[written]}


def test_columns_that_no_schema_names_are_profiled(spark):
    rows = spark.createDataFrame([(1, 2, "p", "red, blue", "{}")], "retailer_id long, dataset_id long, id string, frame_colour string, custom string")
    cells = attribute_cells(with_declared_types(rows, "catalog")).select("column_name", "column_value", "type_guess").collect()
    assert {tuple(c) for c in cells} == {("ID", "p", "no-comma"), ("FRAME_COLOUR", "red, blue", "has-comma-space")}


def test_registered_tables_get_the_declared_types(spark):
    catalog = spark.sql("SELECT 1 retailer_id, 2 dataset_id, 'p' id, named_struct('Size', 4) custom")
    accounts = spark.sql("SELECT 1 retailer_id, 'Shop' retailer_name, 0 archived")
    for name, df in (("catalog", catalog), ("accounts", accounts)):
        df.createOrReplaceTempView(f"own_{name}")
    names = dict.fromkeys(("expirations", "datasets", "declared_columns", "named_columns"), "own_accounts")
    tables = registered_tables(spark, names | {"catalog": "own_catalog", "accounts": "own_accounts"})
    assert tables.catalog.first().custom == '{"Size":4}' and tables.accounts.first().archived is False


def test_patterns_reach_to_the_end_of_a_value(spark):
    raw = spark.createDataFrame([(1, 2, "A", "5\n"), (1, 2, "B", "0.0005"), (1, 2, "B", "12345678.5")],
                                "retailer_id long, dataset_id long, column_name string, column_value string")
    assert {r.column_name: r.observed_type for r in infer_attribute_types(raw).collect()} == {"A": "string", "B": "number"}
    ids = spark.createDataFrame([(1, 2, "0123\n"), (1, 2, "0123")], "retailer_id long, dataset_id long, id string")
    assert product_id_formats(ids).first().leading_zero == 1


def test_a_sample_with_line_breaks_stays_on_its_line(spark):
    assert spark.createDataFrame([("a\r\nb",)], "v string").select(one_line(F.col("v"))).first()[0] == "a\\r\\nb"
