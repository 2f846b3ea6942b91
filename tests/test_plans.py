"""Plan checks: pushdown reaches the scan, built-in jobs stay in the JVM, and nothing
funnels a whole input into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from eddy.plans import cells, files, readings, topics

# Jobs whose work is user-supplied Python by design.
PYTHON_JOBS = {"custom_reduce"}

JOBS = {
    **{n: getattr(readings, n) for n in (
        "load_readings", "rejected_readings", "reading_lateness", "late_side_output", "lateness_summary",
        "delay_histogram", "watermark_progress", "lateness_by_minute", "window_min_by", "tumbling_window_stats",
        "sliding_window_sum", "sliding_window_min_by", "session_window_stats", "session_window_min_by",
        "reading_count_totals", "reading_running_sum", "approx_reading_quantiles", "hourly_top_words")},
    **{n: getattr(cells, n) for n in (
        "range_value_counts", "cell_scan", "row_key_range", "cell_column_select", "cell_scan_as_of",
        "cell_row_view", "cell_compact", "multi_range_value_counts", "row_key_prefix_scan",
        "cell_version_counts", "cell_decode_errors", "slot_assign", "cell_upsert",
        "upsert_and_range_counts", "word_count_upsert_table")},
    **{n: getattr(files, n) for n in (
        "line_ingest", "line_decode_errors", "tokenize", "stream_word_count", "running_sum",
        "file_word_counts", "redelivered_files", "top_words", "sliding_word_count", "session_word_count",
        "approx_distinct_words", "approx_heavy_hitters")},
    **{n: getattr(topics, n) for n in (
        "topic_ingest", "topic_word_count", "topic_invalid_utf8", "topic_word_count_updates",
        "topic_compacted_view", "topic_partition_stats", "topic_windowed_word_count",
        "topic_duplicate_values", "topic_key_counts", "topic_approx_distinct_keys", "combined_word_count")},
}

PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")
# Operators that bound their output before a single-partition exchange.
BOUNDED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject",
           "GlobalLimit", "LocalLimit")


def physical_plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_range_bounds_reach_the_scan(spark, tiny_dir):
    plan = physical_plan(cells.range_value_counts(spark, tiny_dir), "formatted")
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for f in ("EqualTo(family,cf)", "EqualTo(qualifier,key)", "GreaterThanOrEqual(row_key,1001)",
              "LessThan(row_key,1006)"):
        assert f in pushed
    assert "StringStartsWith(row_key,1001)" in physical_plan(cells.row_key_prefix_scan(spark, tiny_dir), "formatted")
    assert "LessThanOrEqual(version," in physical_plan(cells.cell_scan_as_of(spark, tiny_dir), "formatted")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_stays_in_the_jvm(spark, tiny_dir, name):
    plan = physical_plan(JOBS[name](spark, tiny_dir))
    assert not PYTHON_NODES.search(plan), name


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_partition_only_after_a_bound(spark, tiny_dir, name):
    """A single-partition exchange may only sit on an aggregate or a top-k, never on raw input."""
    lines = physical_plan(JOBS[name](spark, tiny_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        child = next(c for c in lines[i + 1:] if c.strip())
        node = re.sub(r"^[\s:+\-*]*(\(\d+\)\s*)?", "", child)
        assert node.startswith(BOUNDED), (name, child)
