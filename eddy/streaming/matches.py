"""Stream job that matches readings across feeds, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.matches import feed_matches, time_slot
from eddy.operators.readings import load_readings
from eddy.session import materialize, passing_results
from eddy.streaming.folders import BatchFolders
from eddy.streaming.tables import KeyedTable

READING = "seq bigint, word string, cnt bigint, ts_ms bigint, feed string"
_VALUES = ["feed", "word", "cnt", "ts_ms", "n_matches", "match_seq", "match_cnt"]
_LONG = 1 << 63


class FeedMatchesJob:
    """Keeps two tables by ``seq``: ``matched`` readings, and ``unmatched`` ones until a match arrives.

    A micro-batch changes the matches of readings close to its own only. It matches those words and
    times again, from all readings stored so far, and upserts the rows. A batch that runs again writes
    the same files.
    """

    def __init__(self, spark: SparkSession, out_dir: str, distance_ms: int = 15_000, compact_every: int | None = 50):
        self.spark, self.distance_ms, self.compact_every = spark, distance_ms, compact_every
        self.folders = BatchFolders(spark, out_dir)
        self._matched = KeyedTable(spark, f"{out_dir}/matched", ["seq"], _VALUES)
        self._unmatched = KeyedTable(spark, f"{out_dir}/unmatched", ["seq"], _VALUES)

    def _around(self, readings: DataFrame, slots: int) -> DataFrame:
        """Words and time slots of readings, with as many ``slots`` on either side."""
        slot = time_slot("ts_ms", self.distance_ms)
        return readings.select("word", F.explode(F.sequence(slot - slots, slot + slots)).alias("slot")).distinct()

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Run one micro-batch of ``seq, feed, line`` rows."""
        with passing_results(self.spark):
            self.folders.write(load_readings(lines, keep=["feed"]).drop("ts"), "readings", batch_id)
            new = self.folders.one("readings", batch_id, READING)
            first, last = new.agg(F.min("ts_ms"), F.max("ts_ms")).first()
            if first is None:
                return
            reach = 3 * self.distance_ms
            # The plain range lets the scan pass over stored files of other times.
            stored = (self.folders.all("readings", READING)
                      .where(F.col("ts_ms").between(max(first - reach, -_LONG), min(last + reach, _LONG - 1)))
                      .withColumn("slot", time_slot("ts_ms", self.distance_ms)))
            near = stored.join(self._around(new, 2), ["word", "slot"], "left_semi")
            found = (feed_matches(near, self.distance_ms).withColumn("slot", time_slot("ts_ms", self.distance_ms))
                     .join(self._around(new, 1), ["word", "slot"], "left_semi")
                     .withColumn("is_matched", F.col("n_matches") > 0))
            found = materialize(found)
            self._matched.upsert_and_maybe_compact(found.where("is_matched"), batch_id, self.compact_every)
            self._unmatched.upsert_and_maybe_compact(found, batch_id, self.compact_every, deleted="is_matched")

    def matched(self) -> DataFrame:
        """Readings with at least one match so far."""
        return self._matched.read()

    def unmatched(self) -> DataFrame:
        """Readings that no other feed has confirmed so far."""
        return self._unmatched.read()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run on a stream of lines: on what is there, or until the returned query is stopped."""
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
