"""The windowed minimum over random inputs cut into random micro-batches equals the record model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators import lateness as L
from tests import models


@st.composite
def feeds(draw):
    """Readings on a moving clock with small disorder, late and too-late rows, and ties."""
    n = draw(st.integers(min_value=1, max_value=40))
    clock, seq, rows = 100_000, 0, []
    for _ in range(n):
        clock += draw(st.integers(min_value=0, max_value=9_000))
        seq += draw(st.integers(min_value=1, max_value=5))
        delay = draw(st.sampled_from([0, 500, 2_500, 3_000, 20_000, 40_000, 90_000, -8_000]))
        rows.append((seq, draw(st.sampled_from(["a", "b", "tarvo"])), draw(st.integers(-3, 3)), clock - delay))
    cuts = draw(st.lists(st.integers(min_value=1, max_value=max(1, n - 1)), max_size=4, unique=True))
    return rows, sorted(c for c in cuts if c < n)


def _run_in_batches(spark, rows, cuts):
    schema = "seq bigint, word string, cnt bigint, ts_ms bigint"
    bounds = [0, *cuts, len(rows)]
    state, prior_max, out = None, None, []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = spark.createDataFrame(rows[lo:hi], schema)
        classified = L.classify(batch, prior_max=prior_max)
        final = i == len(bounds) - 2
        step = L.window_min_step(classified, state, final=final, prior_max=prior_max)
        out += [tuple(r) for r in step.emissions.collect()]
        top = batch.agg(F.max("ts_ms")).first()[0]
        prior_max = top if prior_max is None else max(prior_max, top)
        state = spark.createDataFrame(step.state.collect(), L.STATE_SCHEMA)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds())
def test_batches_equal_model(spark, feed):
    rows, cuts = feed
    got = _run_in_batches(spark, rows, cuts)
    assert sorted(got, key=_order) == sorted(models.window_min_emissions(rows), key=_order)


def _order(t):
    return tuple((x is None, x) for x in t)
