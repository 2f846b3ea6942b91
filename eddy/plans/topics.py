"""Jobs over the messages of a topic (``topic_messages``), plus jobs joining both text sources.

Message values are UTF-8 text lines; tombstones (null values) are skipped.
The totals are the bounded form of the streaming topic count in
:mod:`eddy.streaming.totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import decode_utf8
from eddy.operators import text as T
from eddy.operators import topics as K
from eddy.operators import upserts as U
from eddy.operators import windows as W
from eddy.operators.approx import distinct_estimate
from eddy.operators.history import with_occurrences
from eddy.operators.prefix import prefix_aggregate
from eddy.plans import files as file_jobs
from eddy.plans.readings import readings_of
from eddy.sources.tables import read_table

TOPIC = "text-feed"
WINDOW_US = 15_000_000


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "topic_messages")
    return df.where(F.col("topic") == topic) if topic else df


def topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of all messages decoded as text lines, tombstones skipped."""
    return T.topic_lines(_messages(spark, tables_dir))


def _topic_tokens(spark: SparkSession, tables_dir: str, topic: str | None = TOPIC) -> DataFrame:
    return T.line_tokens(T.topic_lines(_messages(spark, tables_dir, topic)), keep=["partition", "offset", "timestamp"])


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count of every token over all messages of the topic."""
    return T.token_counts(_topic_tokens(spark, tables_dir))


def topic_live_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every token in the topic's current texts: replaced and removed messages no longer count."""
    texts = K.current_texts(_messages(spark, tables_dir)).select(decode_utf8("value").alias("line"))
    return T.token_counts(T.line_tokens(texts))


def reading_topic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, how often and when last its word had occurred in the topic by the reading's time."""
    tokens = _topic_tokens(spark, tables_dir).select(F.col("token").alias("word"), "timestamp")
    readings = readings_of(spark, tables_dir).select("seq", "word", "ts_ms")
    return with_occurrences(readings, tokens).select("seq", "word", "ts_ms", "n_seen", "last_seen")


def topic_invalid_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is not valid UTF-8."""
    return K.invalid_values(_messages(spark, tables_dir))


def topic_word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One updated total per token, in consumption order.

    A topic orders messages only within a partition; the consumer here takes
    them in timestamp order, ties broken by partition and offset, and each
    message's tokens in position order. The result is ``partition, offset,
    pos, word, cnt`` with ``cnt`` that word's total so far.
    """
    return _updates(spark, tables_dir).select("partition", "offset", "pos", "word", "cnt")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _topic_tokens(spark, tables_dir).withColumn("t_us", F.unix_micros("timestamp"))
    return T.running_token_counts(toks, ["t_us", "partition", "offset", "pos"])


def topic_compacted_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per (partition, key); tombstones delete the key."""
    return K.compacted_view(read_table(spark, tables_dir, "topic_messages"))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition volume, offsets, tombstones, keyless messages and time range."""
    return K.partition_stats(read_table(spark, tables_dir, "topic_messages"))


def topic_windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per word in 15 s tumbling windows of message timestamp."""
    toks = _topic_tokens(spark, tables_dir, topic=None).withColumn("t_us", F.unix_micros("timestamp"))
    out = W.tumbling(toks.withColumnRenamed("token", "word"), ["word"], "t_us", WINDOW_US,
                     [F.count(F.lit(1)).alias("cnt")])
    return out.select("word", F.timestamp_micros("window_start").alias("window_start"),
                      F.timestamp_micros("window_end").alias("window_end"), "cnt")


def topic_duplicate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent messages: same partition, key and value as an earlier message."""
    return K.duplicate_values(read_table(spark, tables_dir, "topic_messages"))


def topic_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, tombstones and partitions per key."""
    return K.key_counts(read_table(spark, tables_dir, "topic_messages"))


def topic_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct message keys."""
    return distinct_estimate(read_table(spark, tables_dir, "topic_messages"), "key")


def combined_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of landed files and topic messages side by side."""
    files = file_jobs.stream_word_count(spark, tables_dir).withColumnRenamed("cnt", "cnt_files")
    topic = topic_word_count(spark, tables_dir).withColumnRenamed("cnt", "cnt_topic")
    both = files.join(topic, "word", "full_outer")
    return both.select("word", F.coalesce("cnt_files", F.lit(0)).alias("cnt_files"),
                       F.coalesce("cnt_topic", F.lit(0)).alias("cnt_topic")) \
        .withColumn("cnt_total", F.col("cnt_files") + F.col("cnt_topic"))


def topic_counts_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells the slot-keyed writer stores for every running topic word count.

    Each update of :func:`topic_word_count_updates` gets a send number ``seq``
    (its position in consumption order, counted block-wise without a global
    sort) and is written as the two cells of its slot row, with versions
    above every version already in ``cells``.
    """
    numbered = prefix_aggregate(
        _updates(spark, tables_dir), F.lit(1).cast("bigint"), "sum",
        ["t_us", "partition", "offset", "pos"], out="seq", inclusive=False)
    numbered = numbered.select(F.coalesce("seq", F.lit(0)).alias("seq"), "word", "cnt")
    newest = read_table(spark, tables_dir, "cells").agg(F.max("version")).scalar()
    base = F.coalesce(newest, F.lit(0)) + 1
    cells = U.upsert_cells(numbered, base_version=0)
    return cells.withColumn("version", F.col("version") + base)


# Reference SQL (DuckDB) for the queries that need no UTF-8 decoding.

TOPIC_PARTITION_STATS_SQL = """
SELECT "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS n_tombstones,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM topic_messages GROUP BY "partition"
"""

TOPIC_KEY_COUNTS_SQL = """
SELECT key, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_tombstones,
       count(DISTINCT "partition") AS n_partitions
FROM topic_messages GROUP BY key
"""

TOPIC_COMPACTED_VIEW_SQL = """
WITH latest AS (
  SELECT "partition", key, max("offset") AS "offset" FROM topic_messages
  WHERE key IS NOT NULL GROUP BY "partition", key)
SELECT m."partition", m.key, m."offset", m.value, m."timestamp"
FROM topic_messages m JOIN latest l
  ON m."partition" = l."partition" AND m.key = l.key AND m."offset" = l."offset"
WHERE m.value IS NOT NULL
"""

TOPIC_DUPLICATE_VALUES_SQL = """
WITH firsts AS (
  SELECT "partition", "offset",
         min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset
  FROM topic_messages WHERE value IS NOT NULL)
SELECT "partition", "offset", first_offset FROM firsts WHERE "offset" > first_offset
"""
