"""CSV round trips, ingestion reasons, per-retailer merges and streaming restarts."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import model
from shelfwise.operators import ingest, scope
from shelfwise.operators import report as rep
from shelfwise.operators.cells import attribute_cells
from shelfwise.operators.history import newest_products
from shelfwise.operators.profile import shape_counts, value_stats
from shelfwise.plans import jobs
from shelfwise.sources import report_csv, report_table
from shelfwise.sources.tables import read_table, read_tables, table_path
from shelfwise.streaming import catalog_stream as cs
from tests.conftest import normalize, tables_dir


def _scratch():
    return tempfile.mkdtemp(prefix="shelfwise-test-")


def test_csv_round_trip_keeps_every_value(spark):
    schema = T.StructType([model.REPORT_SCHEMA[c] for c in jobs.CSV_COLUMNS])
    # Made-up report rows with values that usually break CSV exports.
    odd = ['a,b', 'say "hi"', "tab\there", "two\nlines", "naïve café", "  padded  ", "", '"', "\\", "x\r\ny"]
    rows = []
    for i, v in enumerate(odd + [None]):
        rows.append(("FIELD", 1001, 9001, v, v, v, "no-comma", i,
                     ["00012345", "90000000000000001007", "SKU-1A2B"][i % 3], v, v, v, None, "STRING", "NONE", v))
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_scratch(), "csv")
    report_csv.export_report_csv(df, path)
    back = report_csv.read_report_csv(spark, path, schema)
    assert normalize(back.collect()) == normalize(df.collect())


def test_ingest_reasons(spark):
    # Made-up custom payloads, several deliberately malformed.
    cases = {
        None: None, "{}": None, '{"A": 1, "a": 2}': None, '{"a": [1, {"b": 2}]}': None,
        "": "not_json", '{"a": 1': "not_json", "{'a': 1}": "not_json", "nope": "not_json",
        "[1, 2]": "not_object", "null": "not_object", '"text"': "not_object", "5": "not_object",
        '{"a": 1, "a": 2}': "duplicate_key",
    }
    rows = [(1, 1, str(i), None, c) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "retailer_id long, dataset_id long, id string, update_time timestamp_ntz, custom string")
    got = {r.custom: (r.reason, r.table) for r in ingest.tag_rows(df).collect()}
    assert got == {c: (r, "passing" if r is None else "quarantine") for c, r in cases.items()}


def test_ingest_writes_passing_rows_by_retailer(spark):
    base = _scratch()
    quarantine = jobs.catalog_ingest(spark, tables_dir("sf0.001"), base)
    passing = ingest.read_passing(spark, base)
    catalog = read_table(spark, tables_dir("sf0.001"), "catalog")
    assert passing.count() + quarantine.count() == catalog.count() and set(passing.columns) == set(catalog.columns)
    assert any(n.startswith("retailer_id=") for n in os.listdir(os.path.join(base, "table=passing")))


def test_report_merge_replaces_a_retailers_rows(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    path = os.path.join(_scratch(), "table")
    one = rep.validation_report(t, 1001, ordered=False)
    report_table.merge_by_retailer(one, path)
    report_table.merge_by_retailer(one, path)
    assert report_table.read_report_table(spark, path).count() == one.count()
    everyone = rep.validation_report(t, None, ordered=False)
    report_table.merge_by_retailer(everyone, path)
    report_table.merge_by_retailer(everyone, path)
    merged = report_table.read_report_table(spark, path)
    assert normalize(merged.collect()) == normalize(everyone.collect())


def _split_catalog(spark, folder, parts=3):
    """The catalog as `parts` files in a fresh folder (one file per part)."""
    src = read_table(spark, folder, "catalog").withColumn("_p", F.abs(F.hash("id", "update_time")) % parts)
    staged = os.path.join(_scratch(), "staged")
    src.repartition(parts, "_p").drop("_p").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(files, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_streams_resume_after_restart(spark):
    folder = tables_dir("sf0.001")
    t = read_tables(spark, folder)
    files = _split_catalog(spark, folder)
    work = _scratch()
    inbox = os.path.join(work, "inbox")
    current_out, shapes_out = os.path.join(work, "current"), os.path.join(work, "shapes")
    ingested, products = os.path.join(work, "ingested"), os.path.join(work, "products")
    for upto in (1, 1, len(files)):  # a first run, a restart with nothing new, then late files
        _arrive(files, inbox, upto)
        stream = lambda: cs.read_catalog_stream(spark, inbox)
        cs.stream_current_catalog(stream(), t.expirations, t.datasets, current_out,
                                  os.path.join(work, "ck-current"))
        cs.stream_shape_counts(stream(), t.expirations, t.datasets, shapes_out,
                               os.path.join(work, "ck-shapes"))
        cs.stream_catalog_ingest(stream(), ingested, os.path.join(work, "ck-ingest"))
        cs.stream_newest_products(stream(), t.expirations, t.datasets, products, os.path.join(work, "ck-products"))
    want_current = scope.current_catalog(t.catalog, t.expirations, t.datasets).select(*cs.CURRENT_COLUMNS)
    assert normalize(spark.read.parquet(current_out).select(*cs.CURRENT_COLUMNS).collect()) == \
        normalize(want_current.collect())
    want_shapes = shape_counts(value_stats(attribute_cells(
        scope.current_catalog(t.catalog, t.expirations, t.datasets)), with_sample_id=False))
    assert normalize(cs.read_counts(spark, shapes_out).collect()) == \
        normalize(want_shapes.collect())
    failing = ingest.tag_rows(t.catalog).where("reason IS NOT NULL")
    assert normalize(ingest.read_quarantine(spark, ingested).collect()) == normalize(failing.select(*ingest.QUARANTINE_COLUMNS).collect())
    want_products = newest_products(scope.current_catalog(t.catalog, t.expirations, t.datasets).drop("cutoff_time"))
    assert normalize(report_table.read_current(spark, products).select(*want_products.columns).collect()) == normalize(want_products.collect())


def test_streamed_report_equals_batch_report(spark):
    folder = tables_dir("sf0.001")
    t = read_tables(spark, folder)
    files = _split_catalog(spark, folder)
    work = _scratch()
    inbox = os.path.join(work, "inbox")
    for upto in (2, len(files)):
        _arrive(files, inbox, upto)
        cs.stream_validation_report(cs.read_catalog_stream(spark, inbox), t, work,
                                    os.path.join(work, "ck"))
    got = report_table.read_report_table(spark, os.path.join(work, "report"))
    want = rep.validation_report(t, None, ordered=False)
    assert normalize(got.collect()) == normalize(want.collect())


def test_report_sections_are_written_per_retailer(spark):
    out = os.path.join(_scratch(), "sections")
    sections = jobs.report_sections(spark, tables_dir("sf0.001"), out)
    lines = sections.collect()
    retailers = {r.retailer_id for r in lines}
    folders = {n for n in os.listdir(out) if n.startswith("retailer_id=")}
    assert folders == {f"retailer_id={r}" for r in retailers}
    firsts = {(r.retailer_id, r.section_no) for r in lines if r.line_no == 1}
    assert all((r, 1) in firsts for r in retailers)
    sample = os.path.join(out, sorted(folders)[0])
    text = "".join(open(os.path.join(sample, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(sample)) if f.startswith("part-"))
    assert text.startswith("Executive summary: ")


def test_an_unfinished_merge_is_invisible(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    path = os.path.join(_scratch(), "table")
    one = rep.validation_report(t, 1001, ordered=False)
    assert report_table.merge_by_retailer(one, path) == 0
    before = normalize(report_table.read_report_table(spark, path).collect())
    # A merge that wrote its rows but died before its manifest: made-up rows for the test.
    stray = one.withColumn("issue_reason", F.lit("stray"))
    stray.write.partitionBy("retailer_id").parquet(os.path.join(path, "data", "version=1"))
    assert normalize(report_table.read_report_table(spark, path).collect()) == before
    assert report_table.merge_by_retailer(one, path) == 1
    assert normalize(report_table.read_report_table(spark, path).collect()) == before


def test_the_first_products_are_written_once(spark, monkeypatch):
    folder, work, written = tables_dir("sf0.001"), _scratch(), []
    monkeypatch.setattr(cs, "materialize", lambda df, name="stage": written.append(name) or df)
    t = read_tables(spark, folder)
    cs.stream_newest_products(cs.read_catalog_stream(spark, table_path(folder, "catalog")), t.expirations, t.datasets,
                              os.path.join(work, "products"), os.path.join(work, "ck"))
    assert not written and report_table.read_current(spark, os.path.join(work, "products")).count() > 0
