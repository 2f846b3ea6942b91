"""Landed files and topic messages against plain-Python models."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import body_lines, tokens
from eddy.plans import files, readings, topics
from eddy.sources.tables import read_table
from tests import models

# Made-up lines covering each tokenising rule, with the tokens they must give.
LINES = [("a b a", ["a", "b", "a"]), ("b  c", ["b", "", "c"]), (" a", ["", "a"]), ("c  ", ["c"]),
         ("", [""]), ("   ", []), ("A a,", ["A", "a,"]), ("a\tb", ["a\tb"]), ("\t ", ["\t"])]


def test_token_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in LINES], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [t for _, t in LINES]
    assert [models.java_tokens(s) for s, _ in LINES] == [t for _, t in LINES]


def test_body_rule(spark):
    bodies = [b"", b"\n", b"a\r\nb", b"a\rb\r", b"a\n\n", b"x\xffy\n", b"\r", b"a\r\r\n", b"\xe2\x82a"]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "body binary")
    got = [r.l for r in df.select(body_lines("body").alias("l")).collect()]
    assert got == [models.body_lines(b) for b in bodies]
    assert got[-1] == ["��a"]


def _files(spark, folder):
    return [(r.file_id, r.path, r.arrived_at, bytes(r.body)) for r in read_table(spark, folder, "line_files").collect()]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_file_jobs_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = sorted(_files(spark, folder))
    lines = [(fid, i + 1, line) for fid, _, _, body in rows for i, line in enumerate(models.body_lines(body))]
    got_lines = sorted(tuple(r) for r in files.line_ingest(spark, folder).collect())
    assert got_lines == sorted(lines)
    toks = [(fid, no, pos, t) for fid, no, line in lines for pos, t in enumerate(models.java_tokens(line))]
    assert sorted(tuple(r) for r in files.tokenize(spark, folder).collect()) == sorted(toks)
    totals = Counter(t for *_, t in toks)
    assert {r.word: r.cnt for r in files.stream_word_count(spark, folder).collect()} == totals
    seen = Counter()
    running = {}
    for fid, no, pos, t in sorted(toks):
        seen[t] += 1
        running[(fid, no, pos)] = (t, seen[t])
    got_running = {(r.file_id, r.line_no, r.pos): (r.word, r.cnt) for r in files.running_sum(spark, folder).collect()}
    assert got_running == running
    per_file = Counter((fid, t) for fid, _, _, t in toks)
    assert {(r.file_id, r.word): r.cnt for r in files.file_word_counts(spark, folder).collect()} == per_file
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got_top = [(r.rank, r.word, r.cnt) for r in files.top_words(spark, folder).orderBy("rank").collect()]
    assert got_top == [(i + 1, w, c) for i, (w, c) in enumerate(top)]
    first = {}
    redelivered = set()
    for fid, path, _, body in rows:
        key = (path, body)
        if key in first:
            redelivered.add((fid, path, first[key]))
        else:
            first[key] = fid
    assert {tuple(r) for r in files.redelivered_files(spark, folder).collect()} == redelivered
    bad = set()
    for fid, path, _, body in rows:
        try:
            body.decode("utf-8")
        except UnicodeDecodeError:
            bad.add((fid, path))
    assert {tuple(r) for r in files.line_decode_errors(spark, folder).collect()} == bad
    n = len(toks)
    hitters = {r.word: r.est_cnt for r in files.approx_heavy_hitters(spark, folder).collect()}
    for w, c in totals.items():
        if c >= 0.001 * n:
            assert abs(hitters[w] - c) <= 0.0001 * n
        if c < 0.0009 * n:
            assert w not in hitters
    est = files.approx_distinct_words(spark, folder).collect()[0].approx_distinct
    assert abs(est - len(totals)) <= 0.05 * len(totals)


def test_timed_file_windows(spark, tiny_dir):
    rows = _files(spark, tiny_dir)
    times = {}
    for fid, _, at, body in rows:
        for line in models.body_lines(body):
            for t in models.java_tokens(line):
                times.setdefault(t, []).append(at)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def us(x):
        x = x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)
        return (x - epoch) // dt.timedelta(microseconds=1)
    want_sessions = set()
    want_sliding = Counter()
    for w, ts in times.items():
        pts = sorted(us(t) for t in ts)
        for s, e, n in models.sessions(pts, 1_800_000_000):
            want_sessions.add((w, s, e, n))
        for p in pts:
            pane = p - p % 10_000_000
            for k in range(30):
                want_sliding[(w, pane - k * 10_000_000)] += 1
    got_sessions = {(r.word, us(r.session_start), us(r.session_end), r.cnt)
                    for r in files.session_word_count(spark, tiny_dir).collect()}
    assert got_sessions == want_sessions
    got_sliding = {(r.word, us(r.window_start)): r.cnt for r in files.sliding_word_count(spark, tiny_dir).collect()}
    assert got_sliding == dict(want_sliding)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_topic_jobs_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    msgs = [r for r in read_table(spark, folder, "topic_messages").collect() if r.topic == "text-feed"]
    lines = {(m.partition, m.offset): models.decode_per_byte(bytes(m.value)) for m in msgs if m.value is not None}
    got = {(r.partition, r.offset): r.line for r in topics.topic_ingest(spark, folder).collect()}
    assert got == lines
    totals = Counter(t for line in lines.values() for t in models.java_tokens(line))
    assert {r.word: r.cnt for r in topics.topic_word_count(spark, folder).collect()} == totals
    bad = set()
    for m in msgs:
        if m.value is None:
            continue
        try:
            bytes(m.value).decode("utf-8")
        except UnicodeDecodeError:
            bad.add((m.partition, m.offset, None if m.key is None else bytes(m.key)))
    got_bad = {(r.partition, r.offset, None if r.key is None else bytes(r.key))
               for r in topics.topic_invalid_utf8(spark, folder).collect()}
    assert got_bad == bad
    file_totals = {r.word: r.cnt for r in files.stream_word_count(spark, folder).collect()}
    combined = {r.word: (r.cnt_files, r.cnt_topic, r.cnt_total)
                for r in topics.combined_word_count(spark, folder).collect()}
    words = set(file_totals) | set(totals)
    assert combined == {w: (file_totals.get(w, 0), totals.get(w, 0), file_totals.get(w, 0) + totals.get(w, 0))
                        for w in words}
    updates = topics.topic_word_count_updates(spark, folder)
    last = updates.groupBy("word").agg(F.max("cnt").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.word: r.m for r in last} == totals
    assert all(r.m == r.n for r in last)
    keys = {bytes(r.key) for r in read_table(spark, folder, "topic_messages").collect() if r.key is not None}
    est = topics.topic_approx_distinct_keys(spark, folder).collect()[0].approx_distinct
    assert abs(est - len(keys)) <= 0.05 * len(keys)


def test_topic_windows(spark, tiny_dir):
    msgs = [r for r in read_table(spark, tiny_dir, "topic_messages").collect()
            if r.topic == "text-feed" and r.value is not None]
    want = Counter()
    for m in msgs:
        t = m.timestamp.replace(tzinfo=None)
        start = dt.datetime(1970, 1, 1) + dt.timedelta(
            seconds=((t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=15)) * 15)
        for tok in models.java_tokens(models.decode_per_byte(bytes(m.value))):
            want[(tok, start)] += 1
    got = {(r.word, r.window_start.replace(tzinfo=None)): r.cnt
           for r in topics.topic_windowed_word_count(spark, tiny_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_reading_windows_min_by_and_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.seq, r.word, r.cnt, r.ts_ms) for r in readings.readings_of(spark, folder).collect()]
    by_word = {}
    for r in rows:
        by_word.setdefault(r[1], []).append(r)
    sliding = {}
    for seq, w, c, t in rows:
        pane = t - t % 10000
        for k in range(30):
            key = (w, pane - k * 10000)
            best, n = sliding.get(key, ((c, seq, t), 0))
            sliding[key] = (min(best, (c, seq, t)), n + 1)
    got = {(r.word, r.window_start): ((r.cnt, r.winner_seq, r.ts_ms), r.n_readings)
           for r in readings.sliding_window_min_by(spark, folder).collect()}
    assert got == sliding
    want_sessions = {}
    for w, rs in by_word.items():
        rs = sorted(rs, key=lambda r: (r[3], r[0]))
        cur = None
        for seq, _, c, t in rs:
            if cur is None or t - cur["last"] > 1_800_000:
                cur = {"start": t, "last": t, "best": (c, seq, t), "n": 0}
                want_sessions[(w, t)] = cur
            cur["last"] = t
            cur["best"] = min(cur["best"], (c, seq, t))
            cur["n"] += 1
    got_s = {(r.word, r.session_start): ((r.cnt, r.winner_seq, r.ts_ms), r.n_readings)
             for r in readings.session_window_min_by(spark, folder).collect()}
    assert got_s == {k: (v["best"], v["n"]) for k, v in want_sessions.items()}
    for r in readings.approx_reading_quantiles(spark, folder).collect():
        values = sorted(c for _, _, c, _ in by_word[r.word])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_flat_map_matches_builtin_tokens(spark):
    from eddy.operators.flat_map import flat_map

    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(LINES)], "id bigint, line string")

    def split_tokens(rec):
        for pos, tok in enumerate(models.java_tokens(rec["line"])):
            yield {"id": rec["id"], "pos": pos, "token": tok}

    got = sorted(tuple(r) for r in flat_map(df, split_tokens, "id bigint, pos int, token string").collect())
    want = sorted((i, p, t) for i, (_, toks) in enumerate(LINES) for p, t in enumerate(toks))
    assert got == want
