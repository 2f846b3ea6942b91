"""Streaming sources: a landing folder of text files, a topic, and Parquet drops of raw tables.

Every source yields the same columns as the batch table of the same name, so
the operators run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import stream_table

# Row layout of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  glob: str = "*") -> DataFrame:
    """New files of a landing folder as ``path, arrived_at, body`` rows, one per file.

    The file source records every file it has handed out in its checkpoint,
    so after a restart no file is processed twice. ``arrived_at`` is the
    file's modification time.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path", F.col("modificationTime").alias("arrived_at"),
                                      F.col("content").alias("body"))


def topic_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest") -> DataFrame:
    """A topic subscribed as a stream, in the source's row layout.

    Needs the Spark Kafka connector on the classpath. Offsets are tracked in
    the query checkpoint; ``starting_offsets`` only applies to a new query.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .withColumnRenamed("timestampType", "timestamp_type"))


def table_drops(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw table ``name`` dropped into ``folder``, read as a stream."""
    return stream_table(spark, folder, name, max_files_per_trigger)
