"""Too-late readings brought back into a stored table, and the history of cells."""

import os

import pyarrow.parquet as pq
import pytest

from eddy.plans import cells as cell_plans
from eddy.plans import readings as plans
from eddy.streaming.window_min import WindowMinJob
from tests import models

WINNER = ["word", "window_start", "cnt", "ts_ms", "winner_seq"]


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_backfilled_table_equals_batch_minimum(spark, tiny_dir, scratch):
    job = WindowMinJob(spark, f"{scratch}/out")
    job.process(spark.read.parquet(os.path.join(tiny_dir, "reading_lines.parquet")), 0)
    job.flush()
    before = {(r.word, r.window_start): r.cnt for r in job.upsert_table().collect()}
    for row in plans.window_min_backfill(spark, tiny_dir).collect():
        assert (row.change, row.old_cnt) == (("update", before[row.word, row.window_start])
                                             if (row.word, row.window_start) in before else ("insert", None))
    expected = _rows(plans.window_min_by(spark, tiny_dir).select(WINNER))
    for _ in range(2):
        job.backfill()
        assert _rows(job.upsert_table().select(WINNER)) == expected


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_periods_hold_what_each_version_saw(spark, request, which):
    folder = request.getfixturevalue(which)
    cells = pq.read_table(os.path.join(folder, "cells.parquet")).to_pylist()
    periods = cell_plans.cell_history(spark, folder).collect()
    versions = sorted({c["version"] for c in cells})
    for at in [versions[0] - 1, *versions[::max(1, len(versions) // 8)], versions[-1]]:
        seen = [((p.row_key, p.family, p.qualifier), bytes(p.value)) for p in periods
                if p.valid_from <= at and (p.valid_to is None or p.valid_to > at)]
        live = {key: value for key, (_, value) in models.live_cells(cells, as_of=at).items()}
        assert len(seen) == len(live) and dict(seen) == live
    follows = {(p.row_key, p.family, p.qualifier, p.valid_from): bytes(p.value) for p in periods}
    assert all(follows.get((p.row_key, p.family, p.qualifier, p.valid_to)) != bytes(p.value) for p in periods)
