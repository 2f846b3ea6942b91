"""Running totals on streams, kept as upsert tables that survive restarts.

Spark's stateful aggregation keeps every key's total in the state store
(RocksDB, without expiry: totals never close) and, in update mode, hands each
micro-batch only the keys whose totals changed. The sink upserts those rows
into a :class:`~eddy.streaming.tables.KeyedTable`, one folder per batch id, so
restarting from the checkpoint neither loses nor double-counts input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import body_lines, tokens
from eddy.operators.prefix import prefix_aggregate
from eddy.operators.readings import load_readings
from eddy.operators.text import topic_lines
from eddy.operators.upserts import latest_per_word
from eddy.streaming.tables import KeyedTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap (set before a query first starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "update",
           processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def file_tokens(files: DataFrame) -> DataFrame:
    """Tokens of every line of every file (``body`` bytes)."""
    lines = files.select(F.explode(body_lines(F.col("body"))).alias("line"))
    return lines.select(F.explode(tokens(F.col("line"))).alias("token"))


def message_tokens(messages: DataFrame) -> DataFrame:
    """Tokens of every non-tombstone message value."""
    return topic_lines(messages).select(F.explode(tokens(F.col("line"))).alias("token"))


def totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The ``word, cnt`` totals table written by :func:`start_token_totals`."""
    return KeyedTable(spark, f"{out_dir}/totals", ["word"], ["cnt"])


def start_token_totals(token_stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True, compact_every: int | None = 50,
                       text_style: str | None = None) -> StreamingQuery:
    """Count every token of a stream into the totals table under ``out_dir``.

    The table is compacted after every ``compact_every`` micro-batches, so
    reading it never has to merge more than that many batch folders. With a
    ``text_style`` (see :func:`totals_text`) each micro-batch also writes the
    totals it changed as text lines to ``<out_dir>/updates/batch=<id>``.
    """
    spark = token_stream.sparkSession
    use_rocksdb_state(spark)
    counts = token_stream.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
    table = totals_table(spark, out_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        table.upsert_and_maybe_compact(df, batch_id, compact_every)
        if text_style:
            changed = spark.read.parquet(f"{table.root}/batch={batch_id}")
            write_text(totals_text(changed, text_style), f"{out_dir}/updates/batch={batch_id}")

    return _start(counts, sink, checkpoint, available_now)


def start_file_word_count(files: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True, compact_every: int | None = 50,
                          text_style: str | None = None) -> StreamingQuery:
    """Running count of every token over all files landing in a folder."""
    return start_token_totals(file_tokens(files), out_dir, checkpoint, available_now, compact_every, text_style)


def start_topic_word_count(messages: DataFrame, out_dir: str, checkpoint: str, topic: str | None = None,
                           available_now: bool = True, compact_every: int | None = 50,
                           text_style: str | None = None) -> StreamingQuery:
    """Running count of every token in the values of a topic's messages."""
    if topic:
        messages = messages.where(F.col("topic") == topic)
    return start_token_totals(message_tokens(messages), out_dir, checkpoint, available_now, compact_every, text_style)


def reading_totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/reading_totals", ["word"], ["n", "total"])


def start_reading_totals(reading_lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True, compact_every: int | None = 50) -> StreamingQuery:
    """Per word, readings and exact sum of counts, upserted after every micro-batch."""
    spark = reading_lines.sparkSession
    use_rocksdb_state(spark)
    totals = load_readings(reading_lines).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("cnt").cast("decimal(38,0)")).alias("total"))
    table = reading_totals_table(spark, out_dir)
    return _start(totals, lambda df, batch_id: table.upsert_and_maybe_compact(df, batch_id, compact_every),
                  checkpoint, available_now)


def latest_counts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/latest_counts", ["word"], ["cnt"], order_cols=["seq"],
                      order_before_batch=True)


def start_latest_counts(updates: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, compact_every: int | None = 50) -> StreamingQuery:
    """Word-to-latest-count table: each micro-batch is merged by word, the larger seq wins.

    No streaming state is needed: every batch is reduced to its newest row per
    word and the table keeps the row with the largest seq across batches, so
    resent older rows never overwrite newer ones.
    """
    spark = updates.sparkSession
    table = latest_counts_table(spark, out_dir)
    return _start(updates,
                  lambda df, batch_id: table.upsert_and_maybe_compact(latest_per_word(df), batch_id, compact_every),
                  checkpoint, available_now, mode="append")


def totals_text(totals: DataFrame, style: str = "colon") -> DataFrame:
    """Render ``word, cnt`` rows as ``word : cnt`` (``colon``) or ``(word,cnt)`` (``tuple``) lines."""
    if style == "colon":
        return totals.select(F.concat(F.col("word"), F.lit(" : "), F.col("cnt").cast("string")).alias("value"))
    return totals.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"),
                                  F.lit(")")).alias("value"))


def write_text(lines: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write one text line per row (a ``value`` column) under ``path``.

    ``n_files`` sets the sink's parallelism (one file per writer); by default
    every partition writes its own file.
    """
    if n_files:
        lines = lines.repartition(n_files)
    lines.write.mode("overwrite").text(path)


def compacted_view_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Latest value per (partition, key) of a topic; tombstones delete the key."""
    return KeyedTable(spark, f"{out_dir}/compacted", ["partition", "key"], ["value", "timestamp"],
                      order_cols=["offset"], order_before_batch=True)


def start_compacted_view(messages: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True, compact_every: int | None = 50) -> StreamingQuery:
    """Keep the compacted view of a topic as an upsert table keyed by partition and key.

    Each micro-batch is reduced to its newest message per key; the table keeps
    the message with the largest offset across batches, and a null value
    (tombstone) removes the key.
    """
    spark = messages.sparkSession
    table = compacted_view_table(spark, out_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        newest = F.max(F.struct(F.col("offset").alias("offset"), F.col("value").alias("value"),
                                F.col("timestamp").alias("timestamp"))).alias("m")
        latest = (df.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(newest)
                  .select("partition", "key", "m.offset", "m.value", "m.timestamp",
                          F.col("m.value").isNull().alias("tombstone")))
        table.upsert_and_maybe_compact(latest, batch_id, compact_every, deleted="tombstone")

    return _start(messages, sink, checkpoint, available_now, mode="append")


def start_cell_writer(updates: DataFrame, store, checkpoint: str, available_now: bool = True,
                      **upsert_options) -> StreamingQuery:
    """Write each micro-batch of ``(seq, word, cnt)`` tuples into a cell store exactly once.

    Batch ``n`` is appended as store batch ``n + 1`` (batch 0 is the initial
    table); a replayed batch rewrites its own files only, and write errors
    fail the query instead of being dropped.
    """
    from eddy.operators.upserts import upsert_cells

    return _start(updates, lambda df, batch_id: store.append(upsert_cells(df, **upsert_options), batch_id + 1),
                  checkpoint, available_now, mode="append")


def value_counts_text(counts: DataFrame) -> DataFrame:
    """Render ``value, cnt`` rows as ``(value,cnt)`` lines."""
    return totals_text(counts.withColumnRenamed("value", "word"), style="tuple")


def running_totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Per word, the count reached after the last processed micro-batch."""
    return KeyedTable(spark, f"{out_dir}/running_totals", ["word"], ["cnt"])


def start_running_counts(token_stream: DataFrame, order_cols: list[str], out_dir: str, checkpoint: str,
                         available_now: bool = True, compact_every: int | None = 50) -> StreamingQuery:
    """Step-by-step counts on a stream: after every token, that token's count so far.

    Each micro-batch numbers its tokens per word in ``order_cols`` order with
    the block-wise prefix count (a hot word is split over many tasks, however
    large the micro-batch), then adds the word's count from earlier batches,
    read from the running-totals table as it stood before this batch. Output
    goes to ``out_dir/running/batch=<id>``; a replayed batch writes the same
    rows. Later batches must come later in ``order_cols``.
    """
    spark = token_stream.sparkSession
    totals = running_totals_table(spark, out_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        tokens = df.withColumnRenamed("token", "word").select(*order_cols, "word").persist()
        try:
            numbered = prefix_aggregate(tokens, F.lit(1).cast("bigint"), "sum", order_cols,
                                        partition_by=["word"], out="n", inclusive=True)
            batch_totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            prior = totals.read(before=batch_id)
            if prior is not None:
                prior = prior.select("word", F.col("cnt").alias("before"))
                numbered = numbered.join(prior, "word", "left")
                batch_totals = batch_totals.join(prior, "word", "left")
            else:
                numbered = numbered.withColumn("before", F.lit(None).cast("bigint"))
                batch_totals = batch_totals.withColumn("before", F.lit(None).cast("bigint"))
            start = F.coalesce(F.col("before"), F.lit(0))
            (numbered.select(*order_cols, "word", (F.col("n") + start).alias("cnt"))
             .write.mode("overwrite").parquet(f"{out_dir}/running/batch={batch_id}"))
            totals.upsert_and_maybe_compact(batch_totals.select("word", (F.col("n") + start).alias("cnt")),
                                            batch_id, compact_every)
        finally:
            tokens.unpersist()

    return _start(token_stream, sink, checkpoint, available_now, mode="append")
