"""Point-in-time word history, the change feed of cells, and running counts of a word in every file."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eddy.operators.cells import apply_changes, change_feed, live_cells
from eddy.operators.history import with_occurrences
from eddy.operators.text import file_lines, running_file_counts, with_lines_before
from eddy.plans import topics


def test_history_matches_a_search_in_sorted_times(spark, odd_dir, tiny_dir):
    for folder in (odd_dir, tiny_dir):
        times = defaultdict(list)
        for r in topics._topic_tokens(spark, folder).select("token", F.unix_micros("timestamp").alias("us")).collect():
            times[r.token].append(r.us)
        for found in times.values():
            found.sort()
        rows = topics.reading_topic_history(spark, folder) \
            .select("seq", "word", "ts_ms", "n_seen", F.unix_micros("last_seen").alias("last")).collect()
        assert len(rows) == topics.readings_of(spark, folder).count()
        for r in rows:
            n = bisect_right(times[r.word], r.ts_ms * 1000)
            assert (r.n_seen, r.last) == (n, times[r.word][n - 1] if n else None), r


def test_history_of_missing_words_and_times_in_few_shuffles(spark):
    tokens = spark.sql("""SELECT word, timestamp_micros(us) AS timestamp FROM VALUES ('a', 1000), ('a', 1000), ('a', 1001),
                          ('a', -1), ('', 5000), (NULL, 0), ('b', NULL), ('a', 4000000000000) AS t(word, us)""")
    rows = [(1, "a", 1), (2, "a", 1), (3, "a", 2), (4, "a", -1), (5, "", 5), (6, None, 9), (7, "b", 9), (8, "a", None),
            (9, "A", 9), (10, "a", 2**63 - 1), (11, "a", -2**63), (12, "a", 0)]
    out = with_occurrences(spark.createDataFrame(rows, "seq int, word string, ts_ms bigint"), tokens)
    got = {r.seq: (r.n_seen, r.us) for r in out.select("seq", "n_seen", F.unix_micros("last_seen").alias("us")).collect()}
    assert got == {1: (3, 1000), 2: (3, 1000), 3: (4, 1001), 4: (0, None), 5: (1, 5000), 6: (0, None), 7: (1, None),
                   8: (0, None), 9: (0, None), 10: (5, 4000000000000), 11: (0, None), 12: (1, -1)}

    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    # The occurrences are shuffled to be counted and to be summed up; the rest are answers, questions and totals of blocks.
    assert len([line for line in plan.splitlines() if " Exchange hashpartitioning" in line and "Reused" not in line]) <= 7
    assert "ReusedExchange" in plan


def test_changes_bring_a_copy_up_to_date(spark, odd_dir):
    cells = spark.read.parquet(f"{odd_dir}/cells.parquet")
    since = cells.agg(F.expr("percentile(version, 0.5)").cast("bigint")).first()[0]
    changes = change_feed(cells, since)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update", "delete"}

    def values(df):
        return sorted((r.row_key, r.family, r.qualifier, bytes(r.value)) for r in df.collect())

    once = apply_changes(live_cells(cells, since), changes)
    assert values(once) == values(live_cells(cells))
    assert values(apply_changes(once, changes)) == values(once)


@pytest.mark.parametrize("block_bits", [1, 16])
def test_running_counts_go_on_from_file_to_file(spark, block_bits):
    """Few lines in many files and many lines in one, cut into blocks that end inside files."""
    texts = {1: "b a a\nb a a\n", 2: "", 3: "\n", 2**21: "b a a\n" * 50 + "b", 2**40: "b a a"}
    files = [(f, bytearray(text.encode())) for f, text in texts.items()] + [(5, None)]
    got = running_file_counts(spark.createDataFrame(files, "file_id bigint, body binary"), block_bits)
    seen, want = defaultdict(int), []
    for f, text in texts.items():
        for line_no, line in enumerate(text.splitlines(), 1):
            for pos, word in enumerate(line.split(" ")):
                seen[word] += 1
                want.append((f, line_no, pos, word, seen[word]))
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("block_bits", [1, 16])
def test_running_counts_of_repeated_and_missing_files(spark, block_bits):
    texts = [(1, "a a"), (1, "a a"), (None, "a"), (3, "a  b"), (-2, "a\n\n\na"), (4, None)]
    files = [(f, None if text is None else bytearray(text.encode())) for f, text in texts]
    got = running_file_counts(spark.createDataFrame(files, "file_id bigint, body binary"), block_bits)
    assert sorted(map(tuple, got.collect())) == [
        (-2, 1, 0, "a", 1), (-2, 2, 0, "", 1), (-2, 3, 0, "", 2), (-2, 4, 0, "a", 2),
        (1, 1, 0, "a", 3), (1, 1, 0, "a", 4), (1, 1, 1, "a", 5), (1, 1, 1, "a", 6),
        (3, 1, 0, "a", 7), (3, 1, 1, "", 3), (3, 1, 2, "b", 1)]


def test_running_counts_shuffle_lines_and_not_tokens(spark):
    files = spark.createDataFrame([(1, bytearray(b"a b"))], "file_id bigint, body binary")
    plan = running_file_counts(files)._jdf.queryExecution().executedPlan().toString()
    last = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "hashpartitioning(block" in last
    assert "Join" not in plan.partition(last)[0]


def test_places_of_lines_rise_without_wide_gaps(spark):
    """So a block of places holds a bounded number of lines, also within one large file."""
    files = spark.createDataFrame([(7, bytearray(b"a\n" * 9000)), (9, bytearray(b"a"))], "file_id bigint, body binary")
    places = [r[0] for r in file_lines(with_lines_before(files), keep=["lines_before"])
              .selectExpr("lines_before + line_no AS place").orderBy("file_id", "line_no").collect()]
    assert len(places) == 9001
    assert {b - a for a, b in zip(places, places[1:])} <= {1, 2}
