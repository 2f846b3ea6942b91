"""Jobs compared with their reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from eddy.plans import cells, readings, topics
from tests.sqlcheck import assert_same

CASES = [
    (readings.load_readings, readings.LOAD_READINGS_SQL),
    (readings.rejected_readings, readings.REJECTED_READINGS_SQL),
    (readings.reading_lateness, readings.READING_LATENESS_SQL),
    (readings.late_side_output, readings.LATE_SIDE_OUTPUT_SQL),
    (readings.lateness_summary, readings.LATENESS_SUMMARY_SQL),
    (readings.delay_histogram, readings.DELAY_HISTOGRAM_SQL),
    (readings.watermark_progress, readings.WATERMARK_PROGRESS_SQL),
    (readings.lateness_by_minute, readings.LATENESS_BY_MINUTE_SQL),
    (readings.window_min_by, readings.WINDOW_MIN_BY_SQL),
    (readings.stream_window_min_by, readings.STREAM_WINDOW_MIN_BY_SQL),
    (readings.tumbling_window_stats, readings.TUMBLING_WINDOW_STATS_SQL),
    (readings.sliding_window_sum, readings.SLIDING_WINDOW_SUM_SQL),
    (readings.session_window_stats, readings.SESSION_WINDOW_STATS_SQL),
    (readings.sliding_window_min_by, readings.SLIDING_WINDOW_MIN_BY_SQL),
    (readings.session_window_min_by, readings.SESSION_WINDOW_MIN_BY_SQL),
    (readings.reading_count_totals, readings.READING_COUNT_TOTALS_SQL),
    (readings.reading_running_sum, readings.READING_RUNNING_SUM_SQL),
    (readings.hourly_top_words, readings.HOURLY_TOP_WORDS_SQL),
    (readings.multi_feed_window_min, readings.MULTI_FEED_WINDOW_MIN_SQL),
    (readings.feed_matches, readings.FEED_MATCHES_SQL),
    (readings.stream_sliding_min_by, readings.STREAM_SLIDING_MIN_BY_SQL),
    (cells.cell_change_feed, cells.CELL_CHANGE_FEED_SQL),
    (topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topics.topic_key_counts, topics.TOPIC_KEY_COUNTS_SQL),
    (topics.topic_compacted_view, topics.TOPIC_COMPACTED_VIEW_SQL),
    (topics.topic_duplicate_values, topics.TOPIC_DUPLICATE_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
