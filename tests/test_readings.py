"""Readings: parsing, lateness and the windowed minimum against record-by-record models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.operators import lateness as L
from eddy.operators.readings import load_readings, rejected_readings
from eddy.plans import readings as jobs
from eddy.sources.tables import read_table
from tests import models

FIXTURE_LINES = [
    (1, "a,5,1000", ("a", 5, 1000, None)),
    (2, "a,-5,+1000", ("a", -5, 1000, None)),
    (3, "a,007,1000,extra", ("a", 7, 1000, None)),
    (4, ",5,1000", ("", 5, 1000, None)),
    (5, "a,5", (None, None, None, "missing_field")),
    (6, "a,,1000", (None, None, None, "bad_count")),
    (7, "a, 5,1000", (None, None, None, "bad_count")),
    (8, "a,5.0,1000", (None, None, None, "bad_count")),
    (9, "a,9223372036854775808,1000", (None, None, None, "bad_count")),
    (10, "", (None, None, None, "missing_field")),
    (11, "a,5,1000,,", ("a", 5, 1000, None)),
    (12, "a,5,,,", (None, None, None, "missing_field")),
    (13, "a,5,1000\r", (None, None, None, "bad_timestamp")),
    (14, "a,５,1000", (None, None, None, "bad_count")),
    (15, "a;5;1000", (None, None, None, "missing_field")),
    (16, "a,0x1F,1000", (None, None, None, "bad_count")),
    (17, "a,-9223372036854775808,-1", ("a", -9223372036854775808, -1, None)),
]

# Out-of-order readings with ties, late and too-late rows (seq, word, cnt, ts_ms).
F3 = [(1, "a", 5, 1000), (2, "a", 3, 14999), (3, "b", 7, 15000), (4, "a", 3, 2000),
      (5, "b", 9, 17998), (6, "a", 4, 3000), (7, "b", 8, 17999), (8, "a", 2, 4000),
      (9, "a", 6, 5000), (10, "c", 4, 6000), (11, "b", 1, 47998), (12, "a", 1, 7000),
      (13, "b", 2, 47999), (14, "a", 0, 8000), (15, "b", 6, 16000)]


def test_parse_fixture(spark):
    df = spark.createDataFrame([(s, line) for s, line, _ in FIXTURE_LINES], "seq bigint, line string")
    ok = {r.seq: (r.word, r.cnt, r.ts_ms, None) for r in load_readings(df).collect()}
    bad = {r.seq: (None, None, None, r.reason) for r in rejected_readings(df).collect()}
    assert not set(ok) & set(bad)
    got = {**ok, **bad}
    for seq, line, expected in FIXTURE_LINES:
        assert got[seq] == expected, line
        assert models.parse_reading(line) == expected, line


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_parse_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = read_table(spark, folder, "reading_lines")
    rows = lines.collect()
    ok = {r.seq: (r.word, r.cnt, r.ts_ms) for r in load_readings(lines).collect()}
    bad = {r.seq: r.reason for r in rejected_readings(lines).collect()}
    for r in rows:
        word, cnt, ts, reason = models.parse_reading(r.line)
        if reason is None:
            assert ok[r.seq] == (word, cnt, ts)
        else:
            assert bad[r.seq] == reason
    assert len(ok) + len(bad) == len(rows)


def test_fixture_emissions(spark):
    df = spark.createDataFrame(F3, "seq bigint, word string, cnt bigint, ts_ms bigint")
    step = L.window_min_step(L.classify(df), None, final=True)
    got = sorted(tuple(r) for r in step.emissions.collect())
    assert got == sorted(models.window_min_emissions(F3))
    assert [r.seq for r in step.side_output.collect()] == [14]
    assert len(got) == 8


def _model_input(spark, folder):
    readings = load_readings(read_table(spark, folder, "reading_lines"))
    rows = sorted((r.seq, r.word, r.cnt, r.ts_ms) for r in readings.collect())
    return readings, rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_lateness_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    readings, rows = _model_input(spark, folder)
    expected = {m["seq"]: (m["window_start"], m["watermark"], m["status"])
                for m in models.lateness(rows)}
    got = {r.seq: (r.window_start, r.watermark, r.status)
           for r in L.reading_lateness(readings).collect()}
    assert got == expected
    statuses = {s for _, _, s in got.values()}
    assert statuses == {"on_time", "late", "too_late"}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_window_min_emissions_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = _model_input(spark, folder)
    got = sorted(tuple(r) for r in jobs.stream_window_min_by(spark, folder).collect())
    want = sorted(models.window_min_emissions(rows), key=lambda t: tuple((x is None, x) for x in t))
    got = sorted(got, key=lambda t: tuple((x is None, x) for x in t))
    assert got == want


def test_upsert_table_law(spark, tiny_dir):
    """Each window's final winner is the arg-min of its readings that are not too late."""
    table = jobs.window_min_upsert_table(spark, tiny_dir)
    readings = load_readings(read_table(spark, tiny_dir, "reading_lines"))
    accepted = L.classify(readings).where(F.col("status") != "too_late")
    expected = L.window_min_by(accepted.drop("window_start"))
    a = {(r.word, r.window_start): (r.cnt, r.ts_ms, r.winner_seq) for r in table.collect()}
    b = {(r.word, r.window_start): (r.cnt, r.ts_ms, r.winner_seq) for r in expected.collect()}
    assert a == b


def test_delay_histogram_law(spark, tiny_dir):
    readings = load_readings(read_table(spark, tiny_dir, "reading_lines"))
    hist = L.delay_histogram(readings)
    assert hist.agg(F.sum("n")).collect()[0][0] == readings.count() - 1
    _, rows = _model_input(spark, tiny_dir)
    expected = {}
    for m in models.lateness(rows)[1:]:
        b = (m["max_before"] - m["ts_ms"]) // 1000
        expected[b] = expected.get(b, 0) + 1
    assert {r.bucket_s: r.n for r in hist.collect()} == expected


def test_labelled_lines_match_model(spark, tiny_dir):
    _, rows = _model_input(spark, tiny_dir)
    main = [f"count> {e[0]} : {e[3]}" for e in models.window_min_emissions(rows)]
    side = [f"outputTag> {m['word']} : {m['cnt']}" for m in models.lateness(rows) if m["status"] == "too_late"]
    got = [(r.label, r.line) for r in jobs.labelled_output(spark, tiny_dir).collect()]
    assert sorted(got) == sorted([("count", x) for x in main] + [("outputTag", x) for x in side])


def test_extreme_timestamps_do_not_fail(spark):
    # made-up readings at the edges of the 64-bit range
    lines = [(1, "a,1,-9223372036854775808"), (2, "a,2,9223372036854775807"), (3, "a,3,0"),
             (4, "b,4,-9223372036854770000"), (5, "b,5,9223372036854770000")]
    df = spark.createDataFrame(lines, "seq bigint, line string")
    readings = load_readings(df)
    assert readings.count() == 5
    L.reading_lateness(readings).collect()
    L.window_min_step(L.classify(readings), None, final=True).emissions.collect()
    L.delay_histogram(readings).collect()
    from eddy.operators import windows as W
    W.tumbling(readings, ["word"], "ts_ms", 15000, [F.count(F.lit(1)).alias("n")]).collect()
    W.sliding(readings, ["word"], "ts_ms", 300000, 10000, [F.count(F.lit(1)).alias("n")],
              [F.sum("n").alias("n")]).collect()
    sessions = W.sessions(readings, ["word"], "ts_ms", 1800000, [F.count(F.lit(1)).alias("n")],
                          [F.sum("n").alias("n")]).collect()
    assert sum(r.n for r in sessions) == 5


def test_hours_are_utc_whatever_the_session_zone(spark, tiny_dir):
    utc = sorted(tuple(r) for r in jobs.hourly_top_words(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(tuple(r) for r in jobs.hourly_top_words(spark, tiny_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
