"""The count writer: (word, count) tuples upserted as cells of slot rows, and latest-count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.codec import long_to_be8, utf8_bytes
from eddy.functions.slots import DEFAULT_SLOTS, slot_of

# Version of the first upserted cell, in epoch ms; upserts add their seq so
# every written version is newer than the stored table and rises with send order.
UPSERT_BASE_VERSION = 1772496000000


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``seq``: retried sends repeat a seq with the same word and count."""
    return updates.dropDuplicates(["seq"])


def slot_assign(updates: DataFrame, slots: Sequence[str] = DEFAULT_SLOTS) -> DataFrame:
    """``seq, word, cnt, row_key``: each distinct update's slot row, from a hash of its seq."""
    return distinct_updates(updates).select("seq", "word", "cnt", slot_of(F.col("seq"), slots).alias("row_key"))


def upsert_cells(updates: DataFrame, slots: Sequence[str] = DEFAULT_SLOTS,
                 base_version: int = UPSERT_BASE_VERSION, family: str = "cf") -> DataFrame:
    """The two cells each update writes: ``cf:key`` (UTF-8 word) and ``cf:count`` (8-byte big-endian)."""
    assigned = slot_assign(updates, slots)
    cells = F.array(
        F.struct(F.lit("key").alias("qualifier"), utf8_bytes(F.col("word")).alias("value")),
        F.struct(F.lit("count").alias("qualifier"), long_to_be8(F.col("cnt")).alias("value")))
    return (assigned.select("row_key", F.lit(family).alias("family"),
                            (F.lit(base_version) + F.col("seq")).alias("version"),
                            F.inline(cells))
            .select("row_key", "family", "qualifier", "value", "version"))


def latest_per_word(updates: DataFrame) -> DataFrame:
    """``word, cnt, seq`` of each word's update with the largest seq (newest send wins)."""
    newest = F.max(F.struct(F.col("seq").alias("seq"), F.col("cnt").alias("cnt"))).alias("n")
    return (updates.groupBy("word").agg(newest)
            .select("word", F.col("n.cnt").alias("cnt"), F.col("n.seq").alias("seq")))
