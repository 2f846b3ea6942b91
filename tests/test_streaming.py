"""Streams equal batches: chunked input, restarts from the checkpoint and replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eddy.plans import cells as cell_jobs
from eddy.plans import files as file_jobs
from eddy.plans import readings as reading_jobs
from eddy.plans import topics as topic_jobs
from eddy.sources import streams
from eddy.sources.tables import read_table
from eddy.streaming import totals as T
from eddy.streaming.window_min import WindowMinJob


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def _drop_chunks(table, order_col, n_chunks):
    """Split a table into ``n_chunks`` ranges of ``order_col``, in order."""
    bounds = table.approxQuantile(order_col, [i / n_chunks for i in range(1, n_chunks)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        yield table.where(cond)


def test_window_min_stream_equals_batch(spark, tiny_dir, scratch):
    lines = read_table(spark, tiny_dir, "reading_lines")
    drop, out, ckpt = (os.path.join(scratch, d) for d in ("drop", "out", "ckpt"))
    job = WindowMinJob(spark, out, compact_every=2)
    chunks = list(_drop_chunks(lines, "seq", 4))
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(drop)
        # a fresh query each time: the job resumes from its checkpoint
        q = job.start(streams.table_drops(spark, drop, "reading_lines", max_files_per_trigger=1), ckpt)
        q.awaitTermination()
    # replaying the first batch again must change nothing
    before = _sorted(job.emissions())
    job.process(chunks[0], 0)
    job.process(chunks[1], 1)
    assert _sorted(job.emissions()) == before
    job.flush()
    assert _sorted(job.emissions()) == _sorted(reading_jobs.stream_window_min_by(spark, tiny_dir))
    assert _sorted(job.side_output()) == _sorted(reading_jobs.late_side_output(spark, tiny_dir))
    assert _sorted(job.rejected()) == _sorted(reading_jobs.rejected_readings(spark, tiny_dir))
    assert _sorted(job.upsert_table()) == _sorted(reading_jobs.window_min_upsert_table(spark, tiny_dir))
    job.write_labelled(os.path.join(scratch, "labelled"))
    text = spark.read.text(os.path.join(scratch, "labelled"))
    assert _sorted(text.select("label", F.col("value").alias("line"))) == \
        _sorted(reading_jobs.labelled_output(spark, tiny_dir))


def test_file_word_count_stream(spark, odd_dir, scratch):
    files = read_table(spark, odd_dir, "line_files")
    drop, out, ckpt = (os.path.join(scratch, d) for d in ("drop", "out", "ckpt"))
    for chunk in _drop_chunks(files, "file_id", 3):
        chunk.coalesce(1).write.mode("append").parquet(drop)
        q = T.start_file_word_count(streams.table_drops(spark, drop, "line_files", 1), out, ckpt,
                                    compact_every=2)
        q.awaitTermination()
    got = T.totals_table(spark, out).read()
    assert _sorted(got) == _sorted(file_jobs.stream_word_count(spark, odd_dir))
    T.write_text(T.totals_text(got), os.path.join(scratch, "text"))
    # tokens may hold a lone carriage return, so lines are split at newlines only
    back = spark.read.option("lineSep", "\n").text(os.path.join(scratch, "text"))
    assert _sorted(back) == _sorted(T.totals_text(got))


def test_landing_folder_source(spark, odd_dir, scratch):
    """Real files in a folder, read by the file source, give the same totals as the table."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = read_table(spark, odd_dir, "line_files").select("file_id", "body").collect()
    for r in rows:
        with open(os.path.join(landing, f"file-{r.file_id:012d}.txt"), "wb") as fh:
            fh.write(bytes(r.body))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    T.start_file_word_count(streams.landing_files(spark, landing, 50), out, ckpt).awaitTermination()
    # a restart finds no new file and counts nothing twice
    T.start_file_word_count(streams.landing_files(spark, landing, 50), out, ckpt).awaitTermination()
    assert _sorted(T.totals_table(spark, out).read()) == _sorted(file_jobs.stream_word_count(spark, odd_dir))


def test_topic_word_count_stream(spark, odd_dir, scratch):
    msgs = read_table(spark, odd_dir, "topic_messages")
    drop, out, ckpt = (os.path.join(scratch, d) for d in ("drop", "out", "ckpt"))
    for chunk in _drop_chunks(msgs, "offset", 3):
        chunk.coalesce(1).write.mode("append").parquet(drop)
        q = T.start_topic_word_count(streams.table_drops(spark, drop, "topic_messages", 1), out, ckpt,
                                     topic="text-feed")
        q.awaitTermination()
    assert _sorted(T.totals_table(spark, out).read()) == _sorted(topic_jobs.topic_word_count(spark, odd_dir))


def test_reading_totals_and_latest_counts_streams(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "reading_lines")
    updates = read_table(spark, odd_dir, "count_updates")
    for name, table, col in (("lines", lines, "seq"), ("updates", updates, "seq")):
        drop = os.path.join(scratch, name)
        for chunk in _drop_chunks(table, col, 3):
            chunk.coalesce(1).write.mode("append").parquet(drop)
    # the count updates arrive again, resent, after all of them
    updates.where(F.col("seq") < 1000).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "updates"))
    out = os.path.join(scratch, "out")
    T.start_reading_totals(streams.table_drops(spark, os.path.join(scratch, "lines"), "reading_lines", 1),
                           out, os.path.join(scratch, "c1")).awaitTermination()
    T.start_latest_counts(streams.table_drops(spark, os.path.join(scratch, "updates"), "count_updates", 1),
                          out, os.path.join(scratch, "c2")).awaitTermination()
    assert _sorted(T.reading_totals_table(spark, out).read()) == \
        _sorted(reading_jobs.reading_count_totals(spark, odd_dir))
    latest = T.latest_counts_table(spark, out).read().select("word", "cnt", "seq")
    assert _sorted(latest) == _sorted(cell_jobs.word_count_upsert_table(spark, odd_dir))


def test_compacted_view_stream(spark, odd_dir, scratch):
    msgs = read_table(spark, odd_dir, "topic_messages")
    drop = os.path.join(scratch, "drop")
    for chunk in _drop_chunks(msgs, "offset", 3):
        chunk.coalesce(1).write.mode("append").parquet(drop)
    out = os.path.join(scratch, "out")
    T.start_compacted_view(streams.table_drops(spark, drop, "topic_messages", 1), out,
                           os.path.join(scratch, "ckpt")).awaitTermination()
    got = T.compacted_view_table(spark, out).read().select("partition", "key", "offset", "value", "timestamp")
    assert _sorted(got) == _sorted(topic_jobs.topic_compacted_view(spark, odd_dir))


def test_cell_writer_stream(spark, odd_dir, scratch):
    from eddy.operators.cells import range_value_counts
    from eddy.sources.cellstore import CellStore

    store = CellStore(spark, os.path.join(scratch, "cells"), files_per_write=2)
    store.create(read_table(spark, odd_dir, "cells"))
    updates = read_table(spark, odd_dir, "count_updates")
    drop = os.path.join(scratch, "drop")
    for chunk in _drop_chunks(updates, "seq", 3):
        chunk.coalesce(1).write.mode("append").parquet(drop)
    ckpt = os.path.join(scratch, "ckpt")
    T.start_cell_writer(streams.table_drops(spark, drop, "count_updates", 1), store, ckpt).awaitTermination()
    T.start_cell_writer(streams.table_drops(spark, drop, "count_updates", 1), store, ckpt).awaitTermination()
    got = range_value_counts(store.read(), "cf", "key", "1001", "1006")
    assert _sorted(got) == _sorted(cell_jobs.upsert_and_range_counts(spark, odd_dir))
    lines = T.value_counts_text(got).collect()
    assert all(r.value.startswith("(") and r.value.endswith(")") for r in lines)


def test_running_counts_stream(spark, tiny_dir, scratch):
    from eddy.operators.text import file_lines, line_tokens

    files = read_table(spark, tiny_dir, "line_files")
    drop = os.path.join(scratch, "drop")
    for chunk in _drop_chunks(files, "file_id", 3):
        chunk.coalesce(1).write.mode("append").parquet(drop)
    stream = streams.table_drops(spark, drop, "line_files", 1)
    # micro-batches of one file each: counts continue across batches
    toks = line_tokens(file_lines(stream), keep=["file_id", "line_no"])
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    T.start_running_counts(toks, ["file_id", "line_no", "pos"], out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "running")).select("file_id", "line_no", "pos", "word", "cnt")
    assert _sorted(got) == _sorted(file_jobs.running_sum(spark, tiny_dir))


def test_keyed_table_compaction(spark, scratch):
    from eddy.streaming.tables import KeyedTable

    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], ["v"])
    rows = "k string, v bigint, gone boolean"
    table.upsert(spark.createDataFrame([("a", 1, False), ("b", 2, False), ("c", 3, False)], rows), 0, "gone")
    table.upsert(spark.createDataFrame([("a", 10, False), ("c", None, True)], rows), 1, "gone")
    before = _sorted(table.read())
    assert before == [("a", 10), ("b", 2)]
    assert table.compact() == 1
    assert _sorted(table.read()) == before
    table.upsert(spark.createDataFrame([("b", 20, False), ("c", 30, False)], rows), 2, "gone")
    table.upsert(spark.createDataFrame([("b", 20, False), ("c", 30, False)], rows), 2, "gone")  # replay
    assert _sorted(table.read()) == [("a", 10), ("b", 20), ("c", 30)]


def test_stream_windows_equal_batch_windows(spark, tiny_dir, scratch):
    """Chunks arrive out of order and one batch is replayed; late rows and open windows are all there."""
    from eddy.streaming import windows as SW

    drop, out = os.path.join(scratch, "drop"), os.path.join(scratch, "panes")
    chunks = list(_drop_chunks(read_table(spark, tiny_dir, "reading_lines"), "seq", 4))
    for chunk in (chunks[i] for i in (2, 0, 3, 1)):
        chunk.coalesce(1).write.mode("append").parquet(drop)
    checkpoint = os.path.join(scratch, "ckpt")

    def run():
        SW.start_reading_panes(streams.table_drops(spark, drop, "reading_lines", 1), out, checkpoint).awaitTermination()

    run()
    # Without its commit mark the last batch runs again.
    for mark in ("3", ".3.crc"):
        os.remove(os.path.join(checkpoint, "commits", mark))
    run()
    winner = ["word", "window_start", "cnt", "ts_ms", "winner_seq", "n_readings"]
    sliding = SW.sliding_windows(spark, out, 300_000, 10_000)
    assert _sorted(sliding.select("word", "window_start", "window_end", "n", "sum_cnt")) == \
        _sorted(reading_jobs.sliding_window_sum(spark, tiny_dir))
    assert _sorted(sliding.withColumnRenamed("n", "n_readings").select(*winner)) == \
        _sorted(reading_jobs.sliding_window_min_by(spark, tiny_dir))
    assert _sorted(SW.sliding_windows(spark, out, 15_000, 15_000).withColumnRenamed("n", "n_readings").select(*winner)) == \
        _sorted(reading_jobs.window_min_by(spark, tiny_dir))
    sessions = SW.session_windows(spark, out, 1_800_000)
    assert _sorted(sessions.select("word", "session_start", "session_end", "n", "sum_cnt")) == \
        _sorted(reading_jobs.session_window_stats(spark, tiny_dir))
    winner[1] = "session_start"
    assert _sorted(sessions.withColumnRenamed("n", "n_readings").select(*winner)) == \
        _sorted(reading_jobs.session_window_min_by(spark, tiny_dir))


def test_stream_token_windows_equal_batch_windows(spark, odd_dir, scratch):
    from eddy.streaming import windows as SW

    drop, out = os.path.join(scratch, "files"), os.path.join(scratch, "panes")
    for chunk in reversed(list(_drop_chunks(read_table(spark, odd_dir, "line_files"), "file_id", 3))):
        chunk.coalesce(1).write.mode("append").parquet(drop)
    SW.start_token_panes(streams.table_drops(spark, drop, "line_files", 1), out,
                         os.path.join(scratch, "ckpt")).awaitTermination()
    for got, want, start, end in (
            (SW.sliding_windows(spark, out, 300_000_000, 10_000_000), file_jobs.sliding_word_count, "window_start", "window_end"),
            (SW.session_windows(spark, out, 1_800_000_000), file_jobs.session_word_count, "session_start", "session_end")):
        got = got.select("word", F.timestamp_micros(start).alias(start), F.timestamp_micros(end).alias(end), "n")
        assert _sorted(got) == _sorted(want(spark, odd_dir))


def test_ingest_streams(spark, odd_dir, scratch):
    from eddy.streaming import ingest

    files = read_table(spark, odd_dir, "line_files")
    msgs = read_table(spark, odd_dir, "topic_messages")
    fdrop, mdrop = os.path.join(scratch, "files"), os.path.join(scratch, "msgs")
    for chunk in _drop_chunks(files, "file_id", 3):
        chunk.coalesce(1).write.mode("append").parquet(fdrop)
    for chunk in _drop_chunks(msgs, "offset", 3):
        chunk.coalesce(1).write.mode("append").parquet(mdrop)
    lines_out, topic_out = (os.path.join(scratch, d) for d in ("lines", "topic"))
    ingest.start_line_ingest(streams.table_drops(spark, fdrop, "line_files", 1), lines_out,
                             os.path.join(scratch, "c1"), id_col="file_id").awaitTermination()
    assert _sorted(ingest.read_batches(spark, lines_out)) == _sorted(file_jobs.line_ingest(spark, odd_dir))
    ingest.start_topic_ingest(streams.table_drops(spark, mdrop, "topic_messages", 1), topic_out,
                              os.path.join(scratch, "c2"), topic="text-feed").awaitTermination()
    assert _sorted(ingest.read_batches(spark, topic_out)) == _sorted(topic_jobs.topic_ingest(spark, odd_dir))


def test_load_readings_job(spark, odd_dir, scratch):
    from eddy.sources.tables import table_path
    from eddy.streaming.jobs import load_readings_to

    out = os.path.join(scratch, "load")
    load_readings_to(spark, table_path(odd_dir, "reading_lines"), out)
    assert _sorted(spark.read.parquet(os.path.join(out, "readings"))) == \
        _sorted(reading_jobs.load_readings(spark, odd_dir))
    assert _sorted(spark.read.parquet(os.path.join(out, "rejected"))) == \
        _sorted(reading_jobs.rejected_readings(spark, odd_dir))


def test_text_sink_parallelism(spark, tiny_dir, scratch):
    totals = file_jobs.stream_word_count(spark, tiny_dir)
    path = os.path.join(scratch, "one")
    T.write_text(T.totals_text(totals), path, n_files=1)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert spark.read.option("lineSep", "\n").text(path).count() == totals.count()
