"""Streaming ingestion: landed files and topic messages into lines.

Each job writes one folder per micro-batch in overwrite mode under its output
folder, so a replayed batch rewrites the same files, and resumes from its
checkpoint, so a file or message is never ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import body_lines
from eddy.operators.text import topic_lines


def _start(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite")
                            .parquet(f"{out_dir}/batch={batch_id}")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def file_lines_of(files: DataFrame, id_col: str) -> DataFrame:
    """``<id_col>, line_no, line`` for every line of every file (``body`` bytes)."""
    return (files.select(id_col, F.posexplode(body_lines(F.col("body"))).alias("pos", "line"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def start_line_ingest(files: DataFrame, out_dir: str, checkpoint: str, id_col: str = "path",
                      available_now: bool = True) -> StreamingQuery:
    """Turn a stream of landed files into one row per line (files from a folder are named by path)."""
    return _start(file_lines_of(files, id_col), out_dir, checkpoint, available_now)


def start_topic_ingest(messages: DataFrame, out_dir: str, checkpoint: str, topic: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Decode a topic's message values into ``partition, offset, timestamp, line``, skipping tombstones."""
    if topic:
        messages = messages.where(F.col("topic") == topic)
    return _start(topic_lines(messages), out_dir, checkpoint, available_now)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the job has written so far."""
    return spark.read.parquet(out_dir).drop("batch")
