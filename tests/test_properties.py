"""Property tests: the statement landing against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlake.operators import statements as ops
from tests.helpers import statement_rows, ts

PERIODS = [ts(2023, 3, 31), ts(2023, 6, 30)]
FETCHES = [ts(2024, 1, 1), ts(2024, 2, 1)]
VALUES = st.sampled_from([None, 1.0, 2.0, float("nan"), float("inf"), -float("inf")])
CELLS = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["m1", "m2"]), st.sampled_from(PERIODS), VALUES, st.sampled_from(FETCHES)),
    min_size=1,
    max_size=14,
)


def brute_force(rows):
    latest = {}
    for t, _, _, _, f in rows:
        latest[t] = max(latest.get(t, f), f)
    cells = {}
    for t, m, p, v, f in rows:
        if f != latest[t]:
            continue
        clean = v if v is not None and math.isfinite(v) else None
        cells.setdefault((t, p.date(), m), set()).add(clean)
    out = {}
    for (t, d, m), values in cells.items():
        metrics, dup = out.setdefault((t, d), ({}, False))
        conflict = len(values) > 1
        metrics[m] = None if conflict else next(iter(values))
        out[(t, d)] = (metrics, dup or conflict)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=CELLS)
def test_statement_landing_matches_its_rules(spark, rows):
    landing = ops.statement_landing_rows(statement_rows(spark, rows))
    got = {(r.ticker, r.report_date): (dict(r.metrics), r.duplicated) for r in landing.collect()}
    assert got == brute_force(rows)
    assert all(isinstance(d, dt.date) for _, d in got)
