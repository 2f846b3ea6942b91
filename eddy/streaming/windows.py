"""Windows over streams that lose no row, however late it arrives.

Each micro-batch writes what it adds to every word and short pane of event time:
number, sum, smallest count, first and last time. Panes of all batches are combined
when the windows are read, by the same operators as the batch jobs. So no watermark
is needed, late rows still count, and windows open at the end of the input are there.
A replayed batch rewrites its own folder. One pane table serves tumbling, sliding and
session windows, provided that the pane divides their size, slide and gap.

For results that are final once a window's allowance has passed, with a side output
for later readings, use :class:`eddy.streaming.window_min.WindowMinJob`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import body_lines, tokens
from eddy.operators import windows as W
from eddy.operators.readings import load_readings

READING_PANE_MS = 5_000
ARRIVAL_PANE_US = 10_000_000


def _start_panes(stream: DataFrame, rows_of: Callable[[DataFrame], DataFrame], step: int, aggs: Sequence[Column],
                 out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write panes of the rows ``word, t, ...`` that ``rows_of`` makes of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        panes = rows_of(batch).groupBy("word", W.floor_to(F.col("t"), step).alias("pane")) \
            .agg(F.min("t").alias("first"), F.max("t").alias("last"), *aggs)
        panes.drop("pane").withColumn("step", F.lit(step)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_reading_panes(reading_lines: DataFrame, out_dir: str, checkpoint: str, step_ms: int = READING_PANE_MS,
                        available_now: bool = True) -> StreamingQuery:
    """Keep panes of event time for the readings of a line feed."""
    smallest = F.min(F.struct("cnt", "seq", "ts_ms")).alias("w")
    return _start_panes(reading_lines, lambda lines: load_readings(lines).withColumn("t", F.col("ts_ms")), step_ms,
                        [F.count(F.lit(1)).alias("n"), F.sum(F.col("cnt").cast("decimal(38,0)")).alias("s"), smallest],
                        out_dir, checkpoint, available_now)


def start_token_panes(files: DataFrame, out_dir: str, checkpoint: str, step_us: int = ARRIVAL_PANE_US,
                      available_now: bool = True) -> StreamingQuery:
    """Keep panes of arrival time for the tokens of landed files."""
    def words(batch: DataFrame) -> DataFrame:
        return batch.select(F.unix_micros("arrived_at").alias("t"), F.explode(body_lines(F.col("body"))).alias("line")) \
            .select("t", F.explode(tokens(F.col("line"))).alias("word"))

    return _start_panes(files, words, step_us, [F.count(F.lit(1)).alias("n")], out_dir, checkpoint, available_now)


_MERGED = {"n": F.sum, "s": F.sum, "w": F.min}


def _panes(spark: SparkSession, out_dir: str, *lengths: int) -> tuple[DataFrame, list[Column]]:
    """All panes written so far, and the aggregates that combine them; their length must divide ``lengths``."""
    panes = spark.read.parquet(out_dir).drop("batch")
    for row in panes.select("step").distinct().collect():
        if any(length % row["step"] for length in lengths):
            raise ValueError(f"panes of {row['step']} do not divide {lengths}")
    panes = panes.drop("step")
    return panes, [merge(c).alias(c) for c, merge in _MERGED.items() if c in panes.columns]


def _named(windows: DataFrame) -> DataFrame:
    """Readable names: ``n`` rows, ``sum_cnt``, and the reading with the smallest count (ties: smallest ``seq``)."""
    if "w" not in windows.columns:
        return windows
    return windows.select("*", F.col("w.cnt").alias("cnt"), F.col("w.ts_ms").alias("ts_ms"),
                          F.col("w.seq").alias("winner_seq")).withColumnRenamed("s", "sum_cnt").drop("w")


def sliding_windows(spark: SparkSession, out_dir: str, size: int, slide: int) -> DataFrame:
    """Every window of ``size`` each ``slide`` that holds a row; with equal values, tumbling windows.

    Times are in the unit of the panes: milliseconds for readings, microseconds for tokens.
    """
    panes, merged = _panes(spark, out_dir, size, slide)
    return _named(W.sliding(panes, ["word"], "first", size, slide, merged, merged))


def session_windows(spark: SparkSession, out_dir: str, gap: int) -> DataFrame:
    """Every session of a word: rows at most ``gap`` apart, in the unit of the panes."""
    panes, merged = _panes(spark, out_dir, gap)
    return _named(W.sessions(panes, ["word"], "first", gap, merged, merged, last_col="last"))
