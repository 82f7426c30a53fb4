"""The files of report tables and change logs."""

from __future__ import annotations

import os
import tempfile

from shelfwise.sources import report_table
from shelfwise.sources.change_log import ChangeLog


def test_files_do_not_grow_with_the_number_of_retailers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="shelfwise-test-"), "table")
    rows = spark.range(0, 3000, 1, 4).selectExpr("id % 300 AS retailer_id", "id AS k")
    report_table.merge_by_retailer(rows, path)
    report_table.merge_by_retailer(rows.where("retailer_id < 10").selectExpr("retailer_id", "-k AS k"), path)
    files = [name for _, _, names in os.walk(os.path.join(path, "data")) for name in names if name.endswith(".parquet")]
    assert len(files) <= 8
    got = sorted((r.retailer_id, r.k) for r in report_table.read_current(spark, path).collect())
    assert got == sorted((k % 300, -k if k % 300 < 10 else k) for k in range(3000))


def test_a_single_batch_of_changes_is_read_as_written(spark):
    log = ChangeLog(spark, os.path.join(tempfile.mkdtemp(prefix="shelfwise-test-"), "log"), ["retailer_id"])
    added = log.append(spark.range(5).selectExpr("id AS retailer_id", "id AS k"), 0)
    assert "Aggregate" not in log.read()._jdf.queryExecution().toString()
    assert sorted(added.collect()) == sorted(log.read().select("retailer_id", "k").collect()) == [(k, k) for k in range(5)]
    log.append(spark.range(2).selectExpr("id AS retailer_id", "-1L AS k"), 1)
    assert sorted((r.retailer_id, r.k) for r in log.read().collect()) == [(0, -1), (1, -1), (2, 2), (3, 3), (4, 4)]
