"""Gap-bucket sessions and pane-based sliding windows against brute force on random times."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators import windows as W
from tests import models

GAP = 100
SIZE, SLIDE = 50, 10

times = st.lists(st.tuples(st.sampled_from(["a", "b"]),
                           st.one_of(st.integers(-400, 400), st.sampled_from([0, 100, 200, 201, -100]))),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=times)
def test_sessions_and_sliding_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t bigint")
    sessions = W.sessions(df, ["k"], "t", GAP, [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")])
    got = sorted((r.k, r.session_start, r.session_end, r.n) for r in sessions.collect())
    want = []
    for key in {k for k, _ in rows}:
        for s, e, n in models.sessions(sorted(t for k, t in rows if k == key), GAP):
            want.append((key, s, e, n))
    assert got == sorted(want)

    sliding = W.sliding(df, ["k"], "t", SIZE, SLIDE, [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")])
    got_w = {(r.k, r.window_start): r.n for r in sliding.collect()}
    want_w = {}
    for key, t in rows:
        first = t - t % SLIDE - (SIZE - SLIDE)
        for start in range(first, t + 1, SLIDE):
            if start <= t < start + SIZE:
                want_w[(key, start)] = want_w.get((key, start), 0) + 1
    assert got_w == want_w


def _all_windows(rows):
    """Rows and panes of every window; windows without a start that fits into 64 bits are one."""
    counts, panes = {}, {}
    for key, t in rows:
        pane = None if t is None or t - t % SLIDE < -2**63 else t - t % SLIDE
        for k in range(SIZE // SLIDE):
            start = None if pane is None or pane - k * SLIDE < -2**63 else pane - k * SLIDE
            counts[key, start] = counts.get((key, start), 0) + 1
            panes.setdefault((key, start), set()).add((pane, k))
    return {w: (counts[w], len(panes[w])) for w in counts}


def test_sliding_windows_of_missing_and_extreme_times_and_long_runs(spark):
    ends = [-2**63, -2**63 + 9, -2**63 + 57, -2**63 + 431, 2**63 - 1, 2**63 - 30]
    times = [None, None, *ends, *range(-900, 900, 7), *range(0, 5000, 130), 40, 40, 90]
    rows = [(key, t) for key in ("a", "", None) for t in times]
    out = W.sliding(spark.createDataFrame(rows, "k string, t bigint"), ["k"], "t", SIZE, SLIDE,
                    [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n"), F.count(F.lit(1)).alias("panes")])
    got = [((r.k, r.window_start), (r.n, r.panes)) for r in out.collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == _all_windows(rows)


def test_sliding_windows_are_listed_after_the_last_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id * 40 AS t")
    out = W.sliding(df, ["k"], "t", SIZE, SLIDE, [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    dealt_by = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt_by) == 2
    assert not [line for line in dealt_by if "window_start" in line]
