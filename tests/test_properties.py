"""Random small catalogs: the Spark profile and audit equal a brute-force reading."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import audit
from shelfwise.operators import report as rep
from tests.conftest import make_tables

R = 5
WHEN = dt.datetime(2024, 3, 1)
TEXT = st.sampled_from(["a", "b", "a,b", "a, b", "x, and y", "", "  ", "\t", '"q"', 'p"', "é, ü", None])
CUSTOM_VALUE = st.one_of(TEXT.filter(lambda v: v is not None), st.integers(0, 3),
                         st.just(None), st.lists(st.integers(0, 2), max_size=2))
CUSTOM = st.one_of(st.none(), st.dictionaries(st.sampled_from(["k", "K", "mpn", "tags"]), CUSTOM_VALUE, max_size=3))
ROW = st.fixed_dictionaries({"id": st.sampled_from(["001", "1", "SKU-2", "9" * 20]), "color": TEXT,
                             "product_type": TEXT, "mpn": TEXT, "custom": CUSTOM})


def shape(v: str) -> str:
    if ", and" in v:
        return "has-comma-space-and"
    if ", " in v:
        return "has-comma-space"
    return "has-comma" if "," in v else "no-comma"


def custom_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def brute_cells(rows):
    for r in rows:
        for name in ("id", "product_type", "mpn", "color"):
            yield r["id"], name.upper(), r[name]
        for k, v in (r["custom"] or {}).items():
            yield r["id"], k, custom_text(v)


def brute_profile(rows):
    by_col = defaultdict(list)
    for pid, name, v in brute_cells(rows):
        if v is not None and v.strip(" ") != "":
            by_col[name].append((pid, v))
    out = {}
    for name, cells in by_col.items():
        longest = sorted(cells, key=lambda c: (-len(c[1]), c[1]))[:3]
        tops = [c[1] for c in longest] + [None] * (3 - len(longest))
        for g in {shape(v) for _, v in cells}:
            mine = [c for c in cells if shape(c[1]) == g]
            pid, value = sorted(mine, key=lambda c: (-len(c[1]), c[1], c[0]))[0]
            out[(name, g)] = (len(mine), len(cells), len({v for _, v in cells}), pid, value, *tops)
    return out


def brute_audit(rows):
    groups = defaultdict(set)
    for r in rows:
        for name in ("product_type", "mpn", "color"):
            if r[name] is not None:
                groups[name].add((json.dumps(r[name], ensure_ascii=False), r[name]))
        for k, v in (r["custom"] or {}).items():
            text = custom_text(v)
            groups[k].add((json.dumps(v, separators=(",", ":"), ensure_ascii=False), text))
    counts = defaultdict(int)
    for name, values in groups.items():
        for _, text in values:
            counts[(name, shape(text) if text is not None else "no-comma")] += 1
    return dict(counts)


def tables_for(spark, rows):
    catalog = [{"retailer_id": R, "dataset_id": 1, "update_time": WHEN, **r,
                "custom": None if r["custom"] is None else json.dumps(r["custom"], ensure_ascii=False)}
               for r in rows]
    return make_tables(spark, catalog=catalog,
                       accounts=[{"retailer_id": R, "retailer_name": "Shop", "archived": False}],
                       expirations=[{"dataset_id": 1, "cutoff_time": dt.datetime(2024, 1, 1)}],
                       datasets=[{"dataset_id": 1, "archive_time": None}])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=6))
def test_profile_and_audit_match_brute_force(spark, rows):
    t = tables_for(spark, rows)
    got = {(r.column_name, r.type_guess): (r.k, r.total_rows_with_value, r.approx_distinct_values,
                                           r.sample_product_id, r.sample_value, r.longest_value_1,
                                           r.longest_value_2, r.longest_value_3)
           for r in rep.report_parts(t, R).profile.collect()}
    assert got == brute_profile(rows)
    audited = {(r.column_name, r.type_guess): r.k for r in audit.attribute_audit(t, R).collect()}
    assert audited == brute_audit(rows)
