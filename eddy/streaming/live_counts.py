"""Running word count over the current texts of a topic.

A keyed message replaces the text its key had, so the count takes back the words of the old
text; a tombstone removes them. Messages without a key stay for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import decode_utf8, tokens
from eddy.streaming.tables import KeyedTable


class LiveWordCountJob:
    """Keeps the word totals and the current text of every key, one folder for each micro-batch.

    Both tables are read as they stood before a batch, so a batch that runs again writes the same
    rows. Removed texts stay as rows without a value: an older message that arrives later cannot bring one back.
    """

    def __init__(self, spark: SparkSession, out_dir: str, compact_every: int | None = 50):
        self.spark, self.compact_every = spark, compact_every
        self._texts = KeyedTable(spark, f"{out_dir}/texts", ["partition", "key"], ["value"], ["offset"],
                                 order_before_batch=True)
        self._totals = KeyedTable(spark, f"{out_dir}/totals", ["word"], ["cnt"])

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Run one micro-batch of messages in the topic's row layout."""
        newest = (messages.where(F.col("key").isNotNull()).groupBy("partition", "key")
                  .agg(F.max(F.struct("offset", "value")).alias("m")).select("partition", "key", "m.*"))
        keyless = messages.where(F.col("key").isNull())
        before = self._texts.read(before=batch_id)
        if before is None:
            changed = newest.withColumn("old_value", F.lit(None).cast("binary"))
        else:
            old = before.select("partition", "key", F.col("offset").alias("old_offset"), F.col("value").alias("old_value"))
            changed = (newest.join(old, ["partition", "key"], "left")
                       .where(F.col("old_offset").isNull() | (F.col("offset") > F.col("old_offset"))))
        # A text sent again as it was changes no count.
        changed = changed.where(~F.col("value").eqNullSafe(F.col("old_value")))
        steps = (_words(changed, F.col("value"), 1).unionByName(_words(changed, F.col("old_value"), -1))
                 .unionByName(_words(keyless, F.col("value"), 1))
                 .groupBy("word").agg(F.sum("step").alias("step")).where(F.col("step") != 0))
        totals = self._totals.read(before=batch_id)
        if totals is None:
            counts = steps.withColumnRenamed("step", "cnt")
        else:
            counts = steps.join(totals, "word", "left").select("word", (F.coalesce("cnt", F.lit(0)) + F.col("step")).alias("cnt"))
        self._totals.upsert_and_maybe_compact(counts.withColumn("gone", F.col("cnt") == 0), batch_id,
                                              self.compact_every, deleted="gone")
        self._texts.upsert_and_maybe_compact(newest, batch_id, self.compact_every)

    def totals(self) -> DataFrame:
        """``word, cnt`` over the current texts."""
        return self._totals.read()

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run on a stream of messages: on what is there, or until the returned query is stopped."""
        writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def _words(texts: DataFrame, value: Column, step: int) -> DataFrame:
    """Each token of the texts that are not null, with the ``step`` by which it changes its count."""
    return (texts.where(value.isNotNull()).select(F.explode(tokens(decode_utf8(value))).alias("word"))
            .withColumn("step", F.lit(step).cast("bigint")))
