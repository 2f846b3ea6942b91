"""The ready-to-run jobs: inputs in, checkpointed outputs and text lines out."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from eddy.plans import cells as cell_jobs
from eddy.plans import files as file_jobs
from eddy.plans import readings as reading_jobs
from eddy.plans import topics as topic_jobs
from eddy.sources import streams
from eddy.sources.tables import read_table, table_path
from eddy.streaming import jobs
from eddy.streaming.tables import KeyedTable
from eddy.streaming.totals import totals_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_line_word_count_job(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for r in read_table(spark, odd_dir, "line_files").select("file_id", "body").collect():
        with open(os.path.join(landing, f"f{r.file_id:010d}.txt"), "wb") as fh:
            fh.write(bytes(r.body))
    out = os.path.join(scratch, "out")
    totals = jobs.line_word_count(spark, landing, out)
    assert _rows(totals) == _rows(file_jobs.stream_word_count(spark, odd_dir))
    again = jobs.line_word_count(spark, landing, out)  # resumes: nothing new, nothing twice
    assert _rows(again) == _rows(totals)
    text = spark.read.option("lineSep", "\n").text(os.path.join(out, "text"))
    assert text.count() == totals.count()


def test_topic_word_count_job(spark, tiny_dir, scratch):
    drop = os.path.join(scratch, "drop")
    read_table(spark, tiny_dir, "topic_messages").write.parquet(drop)
    out = os.path.join(scratch, "out")
    totals = jobs.topic_word_count(spark, streams.table_drops(spark, drop, "topic_messages"), out,
                                   topic="text-feed")
    assert _rows(totals) == _rows(topic_jobs.topic_word_count(spark, tiny_dir))
    lines = spark.read.option("lineSep", "\n").text(os.path.join(out, "text"))
    assert lines.where(~F.col("value").startswith("(")).count() == 0


def test_windowed_minimum_job(spark, tiny_dir, scratch):
    drop = os.path.join(scratch, "drop")
    read_table(spark, tiny_dir, "reading_lines").write.parquet(drop)
    out = os.path.join(scratch, "out")
    job = jobs.windowed_minimum(spark, drop, out, end_of_input=True)
    assert _rows(job.emissions()) == _rows(reading_jobs.stream_window_min_by(spark, tiny_dir))
    text = spark.read.text(os.path.join(out, "text"))
    assert text.count() == reading_jobs.labelled_output(spark, tiny_dir).count()


def test_range_value_count_job(spark, odd_dir, scratch):
    lines = jobs.range_value_count(spark, table_path(odd_dir, "cells"), os.path.join(scratch, "out"))
    counts = cell_jobs.range_value_counts(spark, odd_dir)
    want = sorted(f"({r.value},{r.cnt})" for r in counts.collect())
    assert sorted(r.value for r in lines.collect()) == want


def _until(query, ready):
    """Wait until ``ready`` holds; fail with the query's error or after a minute."""
    end = time.time() + 60
    while not ready():
        assert query.exception() is None and time.time() < end
        time.sleep(0.2)


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f".{name}"), "w") as fh:
        fh.write(text)
    os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_continuous_line_word_count_resumes(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def totals():
        written = os.path.isdir(os.path.join(out, "totals"))
        return dict(_rows(totals_table(spark, out).read())) if written else {}

    _land(landing, "one.txt", "a b a")
    query = jobs.start_line_word_count(spark, landing, out)
    _until(query, lambda: query.recentProgress and totals() == {"a": 2, "b": 1})
    _land(landing, "two.txt", "b c")
    _until(query, lambda: totals() == {"a": 2, "b": 2, "c": 1})
    query.stop()
    _land(landing, "three.txt", "c")
    query = jobs.start_line_word_count(spark, landing, out)
    _until(query, lambda: totals() == {"a": 2, "b": 2, "c": 2})
    _until(query, lambda: os.path.exists(os.path.join(out, "updates", "batch=2", "_SUCCESS")))
    query.stop()
    lines = spark.read.text(os.path.join(out, "updates")).select("batch", "value")
    assert _rows(lines) == [(0, "a : 2"), (0, "b : 1"), (1, "b : 2"), (1, "c : 1"), (2, "c : 2")]


def test_continuous_topic_word_count(spark, tiny_dir, scratch):
    drop, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    read_table(spark, tiny_dir, "topic_messages").write.parquet(drop)
    query = jobs.start_topic_word_count(spark, "unused:9092", "text-feed", out,
                                        streams.table_drops(spark, drop, "topic_messages"))
    _until(query, lambda: os.path.exists(os.path.join(out, "updates", "batch=0", "_SUCCESS")))
    query.stop()
    assert _rows(totals_table(spark, out).read()) == _rows(topic_jobs.topic_word_count(spark, tiny_dir))


def test_compaction_keeps_deleted_keys_deleted(spark, scratch):
    table = KeyedTable(spark, scratch, ["k"], ["v"], ["at"], order_before_batch=True)
    schema = "k string, at int, v string, gone boolean"
    table.upsert(spark.createDataFrame([("a", 1, "x", False), ("b", 1, "y", False)], schema), 0, "gone")
    table.upsert(spark.createDataFrame([("a", 2, None, True)], schema), 1, "gone")
    table.compact()
    table.upsert(spark.createDataFrame([("a", 1, "x", False)], schema), 2, "gone")
    assert _rows(table.read()) == [("b", 1, "y")]


def test_every_topic_is_ingested(spark, tiny_dir, scratch):
    rows = read_table(spark, tiny_dir, "topic_messages")
    both = rows.unionByName(rows.withColumn("topic", F.lit("second")))
    both.write.parquet(os.path.join(scratch, "topic_messages.parquet"))
    for job, times in ((topic_jobs.topic_ingest, 2), (topic_jobs.topic_invalid_utf8, 2), (topic_jobs.topic_word_count, 1)):
        assert job(spark, scratch).count() == times * job(spark, tiny_dir).count()
    counted = [topic_jobs.topic_windowed_word_count(spark, d).agg(F.sum("cnt")).first()[0] for d in (tiny_dir, scratch)]
    assert counted[1] == 2 * counted[0]
