"""How often a word had occurred by a given time: a point-in-time lookup without a range join.

Occurrences and questions are first reduced, in one shuffle, to one row each per word and
millisecond. A running count over those rows answers every question, and only the answers
are joined back by word and time. Rows that ask for a hot word are therefore never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.prefix import prefix_aggregates


def with_occurrences(readings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``n_seen`` and ``last_seen``: the occurrences of a reading's word at or before its ``ts_ms``.

    ``tokens`` has ``word`` and ``timestamp``, one row per occurrence. A word that had not occurred
    has 0 and null.
    """
    us = F.unix_micros("timestamp")
    # The first whole millisecond at or after the occurrence.
    seen = tokens.select("word", (-F.floor(-us / F.lit(1000).cast("decimal(4,0)"))).cast("bigint").alias("ts_ms"),
                         F.lit(False).alias("asked"), F.lit(1).cast("bigint").alias("n"), F.col("timestamp").alias("last"))
    asked = readings.select("word", "ts_ms", F.lit(True).alias("asked"), F.lit(None).cast("bigint").alias("n"),
                            F.lit(None).cast("timestamp").alias("last"))
    moments = seen.unionByName(asked).groupBy("word", "ts_ms", "asked") \
        .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    # Questions come after the occurrences of their millisecond. A year has some 30,000 blocks of time, so
    # one level of them is enough.
    known = prefix_aggregates(moments, {"n_seen": ("sum", "n"), "last_seen": ("max", "last")}, ["ts_ms", "asked"],
                              partition_by=["word"], levels=1)
    return readings.join(known.where("asked AND n_seen > 0").select("word", "ts_ms", "n_seen", "last_seen"),
                         ["word", "ts_ms"], "left").withColumn("n_seen", F.coalesce("n_seen", F.lit(0)))
