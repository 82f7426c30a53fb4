"""Shared fixtures: one local Spark session, table folders and a DuckDB oracle."""

from __future__ import annotations

import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from shelfwise.sources.tables import TABLE_FILES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file_name in (*TABLE_FILES.values(), "report_history"):
        path = os.path.join(folder, f"{file_name}.parquet")
        con.execute(f"CREATE VIEW {file_name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return int(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str, label: str = "") -> None:
    """The Spark frame and the SQL result hold the same rows as multisets."""
    got = normalize(df.collect())
    want = normalize(con.execute(sql).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")


def make_tables(spark, catalog=(), accounts=(), expirations=(), datasets=(),
                declared=(), named=()):
    """CatalogTables from small row dicts; omitted catalog columns are NULL."""
    from shelfwise import model
    from shelfwise.sources.tables import CatalogTables

    def frame(rows, schema):
        names = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    return CatalogTables(
        frame(catalog, model.CATALOG_SCHEMA), frame(accounts, model.ACCOUNTS_SCHEMA),
        frame(expirations, model.EXPIRATIONS_SCHEMA), frame(datasets, model.DATASET_INFO_SCHEMA),
        frame(declared, model.DECLARED_COLUMNS_SCHEMA), frame(named, model.NAMED_COLUMNS_SCHEMA))
