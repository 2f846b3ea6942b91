"""Sessions, sliding windows and several feeds with late readings: against models, and as streams."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from eddy.operators.late_sessions import SESSION_SCHEMA, SessionRules, closed_before, update_sessions
from eddy.plans import readings as plans
from eddy.streaming.jobs import late_windows
from eddy.streaming.late_windows import FeedsMinJob, SessionMinJob, SlidingMinJob
from tests import models

SCHEMA = "seq bigint, word string, cnt bigint, ts_ms bigint"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _feed(seed: int, rules: SessionRules) -> list[tuple]:
    """A made-up feed with quiet times, and readings behind it by the distances where their treatment changes."""
    rng, clock, rows = random.Random(seed), 0, []
    gap, disorder, allowance = rules
    delays = [0, 1, disorder, disorder + allowance, gap, gap + allowance, gap + disorder + allowance, 2 * gap, 3 * gap]
    for i in range(3000):
        clock += rng.choice([5, gap // 2, gap, 3 * gap]) if rng.random() < 0.03 else rng.choice([0, 1, 2])
        late = rng.choice(delays) if rng.random() < 0.4 else rng.choice([0, 1])
        rows.append((3 * i, f"w{int(60 * rng.random() ** 2)}", rng.randint(-3, 3), clock - late))
    return rows


@pytest.mark.parametrize("seed, rules", [(0, SessionRules(50, 3, 10)), (1, SessionRules(30, 5, 40))])
def test_sessions_equal_model_in_one_batch_and_in_three(spark, seed, rules):
    rows = _feed(seed, rules)
    sessions, too_late = models.late_sessions(rows, *rules)
    whole = update_sessions(spark.createDataFrame(rows, SCHEMA), rules=rules)
    assert _rows(whole.sessions) == sorted(sessions, key=str)
    assert _rows(whole.too_late) == sorted(too_late, key=str)
    state, top, closed, side = None, None, [], []
    for low, high in ((0, 700), (700, 2000), (2000, 3000)):
        step = update_sessions(spark.createDataFrame(rows[low:high], SCHEMA), state, rules, top)
        top = max(ts for *_, ts in rows[:high])
        closed += step.sessions.where(closed_before(top, rules)).collect()
        side += step.too_late.collect()
        state = spark.createDataFrame(step.sessions.where(~closed_before(top, rules)).collect(), SESSION_SCHEMA)
    assert sorted([tuple(r) for r in [*closed, *state.collect()]], key=str) == sorted(sessions, key=str)
    assert sorted(map(tuple, side), key=str) == sorted(too_late, key=str)


def test_session_query_equals_model(spark, tiny_dir):
    lines = pq.read_table(os.path.join(tiny_dir, "reading_lines.parquet")).sort_by("seq").to_pylist()
    parsed = [(r["seq"], *models.parse_reading(r["line"])) for r in lines]
    expected, _ = models.late_sessions([r[:4] for r in parsed if r[4] is None], 1_800_000, 3_000, 30_000)
    assert _rows(plans.stream_session_min_by(spark, tiny_dir)) == sorted(expected, key=str)


def _jobs(spark, out_dir):
    return {
        "sessions": (SessionMinJob(spark, out_dir, SessionRules(60_000)), "reading_lines",
                     lambda d: plans.stream_session_min_by(spark, d, SessionRules(60_000))),
        "sliding": (SlidingMinJob(spark, out_dir), "reading_lines", lambda d: plans.stream_sliding_min_by(spark, d)),
        "feeds": (FeedsMinJob(spark, out_dir, plans.FEEDS), "feed_lines", lambda d: plans.multi_feed_window_min(spark, d)),
    }


@pytest.mark.parametrize("kind", ["sessions", "sliding", "feeds"])
def test_stream_stopped_resumed_and_replayed_equals_batch(spark, tiny_dir, scratch, kind):
    out_dir, drops = f"{scratch}/out", f"{scratch}/drops"
    os.makedirs(drops)
    job, name, batch = _jobs(spark, out_dir)[kind]
    lines = pq.read_table(os.path.join(tiny_dir, f"{name}.parquet")).sort_by("seq")
    third = lines.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(lines.slice(i * third, third), f"{drops}/{i}.parquet")
        # A new job each time, as after a stop.
        job = _jobs(spark, out_dir)[kind][0]
        late_windows(job, drops, f"{out_dir}/_checkpoint")
    expected, side = _rows(batch(tiny_dir)), _rows(job.side_output())
    assert _rows(job.windows().select(*batch(tiny_dir).columns)) == expected
    assert job.rejected().count() == sum(models.parse_reading(line)[3] is not None for line in lines["line"].to_pylist())
    job.process(spark.createDataFrame(lines.slice(2 * third).to_pandas()), 2)
    assert _rows(job.windows().select(*batch(tiny_dir).columns)) == expected
    assert _rows(job.side_output()) == side


def test_folders_of_state_do_not_pile_up(spark, scratch):
    job = SlidingMinJob(spark, f"{scratch}/out", 1000, 100)
    for i in range(5):
        job.process(spark.createDataFrame([(i, f"a,{i},{i * 500}")], "seq bigint, line string"), i)
    assert len(os.listdir(f"{scratch}/out/state")) == 2
    assert job.windows().count() == 10 + 4 * 5
