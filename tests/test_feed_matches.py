"""Matching readings across feeds: against a comparison of all pairs, and as a stream."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from eddy.operators.matches import MATCH_COLUMNS, feed_matches
from eddy.plans import readings as plans
from eddy.streaming.jobs import match_feeds
from tests.test_late_windows import _rows

SCHEMA = "seq bigint, feed string, word string, cnt bigint, ts_ms bigint"


def _all_pairs(rows, distance):
    out = []
    for seq, feed, word, cnt, ts in rows:
        near = [(abs(t - ts), s, c) for s, f, w, c, t in rows if w == word and f != feed and abs(t - ts) <= distance]
        out.append((seq, feed, word, cnt, ts, len(near), *(min(near)[1:] if near else (None, None))))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed, distance, span", [(0, 1, 60), (1, 7, 300), (2, 50, 400), (3, 1000, 300)])
def test_equals_comparison_of_all_pairs(spark, seed, distance, span):
    """Made-up readings: one word in most rows, one feed in most rows, equal times, times before 1970, a null feed."""
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a"] * 12 + ["b", "c", None]), rng.choice(["hot", "hot", "hot", "", "w"]), rng.randint(-2, 2),
             rng.randint(-span, span)) for i in range(700)]
    rows += [(9000 + i, feed, "edge", i, ts) for i, (feed, ts) in enumerate(
        [("a", 2**63 - 1), ("b", 2**63 - 1 - distance), ("a", -2**63), ("b", -2**63 + distance), ("c", -2**63 + distance + 1)])]
    found = feed_matches(spark.createDataFrame(rows, SCHEMA), distance)
    assert found.columns == MATCH_COLUMNS
    assert _rows(found) == _all_pairs(rows, distance)


def test_distance_must_be_positive(spark):
    with pytest.raises(ValueError):
        feed_matches(spark.createDataFrame([], SCHEMA), 0)


def test_stream_stopped_resumed_and_replayed_equals_batch(spark, tiny_dir, scratch):
    out_dir, drops = f"{scratch}/out", f"{scratch}/drops"
    os.makedirs(drops)
    lines = pq.read_table(os.path.join(tiny_dir, "feed_lines.parquet"))
    # Not in order of arrival: later batches bring matches for earlier readings.
    for i in range(3):
        pq.write_table(lines.take(list(range(i, lines.num_rows, 3))), f"{drops}/{i}.parquet")
        job = match_feeds(spark, drops, out_dir)
    expected = plans.feed_matches(spark, tiny_dir)
    matched, unmatched = _rows(expected.where("n_matches > 0")), _rows(expected.where("n_matches = 0"))
    assert matched and unmatched
    for _ in range(2):
        assert _rows(job.matched().select(MATCH_COLUMNS)) == matched
        assert _rows(job.unmatched().select(MATCH_COLUMNS)) == unmatched
        job.process(spark.createDataFrame(lines.take(list(range(2, lines.num_rows, 3))).to_pandas()), 2)
