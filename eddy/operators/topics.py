"""Views over topic messages in the source's row layout.

Messages carry ``key, value, topic, partition, offset, timestamp,
timestamp_type``; a null value is a tombstone for its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import is_valid_utf8
from eddy.operators.prefix import prefix_aggregate


def compacted_view(messages: DataFrame) -> DataFrame:
    """Latest message per (partition, key) as log compaction keeps it; tombstones remove the key."""
    latest = F.max(F.struct(F.col("offset").alias("offset"), F.col("value").alias("value"),
                            F.col("timestamp").alias("timestamp"))).alias("m")
    return (messages.where(F.col("key").isNotNull())
            .groupBy("partition", "key").agg(latest)
            .where(F.col("m.value").isNotNull())
            .select("partition", "key", F.col("m.offset").alias("offset"),
                    F.col("m.value").alias("value"), F.col("m.timestamp").alias("timestamp")))


def current_texts(messages: DataFrame) -> DataFrame:
    """``value`` of every text that still stands: the latest of each key, and all that were sent without a key."""
    keyless = messages.where(F.col("key").isNull() & F.col("value").isNotNull())
    return compacted_view(messages).select("value").unionByName(keyless.select("value"))


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per partition: volume, offset range, tombstones, keyless messages and time range."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_tombstones"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_key"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def invalid_values(messages: DataFrame) -> DataFrame:
    """``partition, offset, key`` of messages whose non-null value is not valid UTF-8."""
    return (messages.where(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value")))
            .select("partition", "offset", "key"))


def duplicate_values(messages: DataFrame) -> DataFrame:
    """Messages repeating the key and value of an earlier message of the same partition.

    Keys (null counts as a key) and values are matched by length and SHA-256
    digest, so only small columns are shuffled; the earliest copy is not listed.
    """
    keyed = (messages.where(F.col("value").isNotNull())
             .select("partition", "offset",
                     F.coalesce(F.sha2(F.col("key"), 256), F.lit("-")).alias("k"),
                     F.octet_length("value").alias("n"), F.sha2(F.col("value"), 256).alias("v")))
    # The copies of one value are split by offset, so a value sent over and over stays in no single task.
    firsts = prefix_aggregate(keyed, "offset", "min", ["offset"], partition_by=["partition", "k", "n", "v"],
                              out="first_offset", levels=1)
    return (firsts.where(F.col("offset") > F.col("first_offset"))
            .select("partition", "offset", "first_offset"))


def key_counts(messages: DataFrame) -> DataFrame:
    """Per key (the null key is one group): messages, tombstones and partitions."""
    return messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_tombstones"),
        F.count_distinct("partition").alias("n_partitions"))
