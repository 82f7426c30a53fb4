"""Every job with a SQL statement of its result matches DuckDB on the same tables.

The `odd` tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from shelfwise.plans import follow_up, jobs
from shelfwise.plans.sql_checks import load_sql_checks
from shelfwise.streaming import jobs as streaming_jobs
from tests.conftest import assert_same_rows, duck_for, tables_dir

CHECKS = load_sql_checks()
_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(tables_dir(folder))
    return _DUCKS[folder]


def _job(name):
    return next(getattr(m, name) for m in (jobs, follow_up, streaming_jobs) if hasattr(m, name))


def test_every_check_names_a_job():
    assert CHECKS
    for name in CHECKS:
        assert callable(_job(name)), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, folder, name):
    df = _job(name)(spark, tables_dir(folder))
    assert_same_rows(df, _duck(folder), CHECKS[name], f"{name}@{folder}")
