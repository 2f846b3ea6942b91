"""Windowed minimum with late revisions and a side output, on a stream of reading lines.

Spark's own watermark has one threshold and drops what misses it, with no
side output. This job keeps the exact semantics instead: it runs the batch
operator :func:`eddy.operators.lateness.window_min_step` once per
micro-batch inside ``foreachBatch`` and carries two things between batches,
both written under ``out_dir``:

* ``meta/batch=<id>``: the largest event time seen so far (one row),
* ``state/batch=<id>``: the current winner of every window that can still
  accept readings, and whether its on-time result is still pending (states
  that no batch reads again are deleted).

Batch ``n`` reads the state of the newest earlier batch and writes its own
state and outputs under ``batch=n`` in overwrite mode, so replaying a batch
changes nothing. Readings must arrive with ``seq`` rising across batches.
Outputs:

* ``main/batch=<id>``: emissions (``word, window_start, kind, cnt, ts_ms,
  winner_seq, emitted_after``),
* ``side/batch=<id>``: readings past their window's allowance,
* ``rejected/batch=<id>``: lines that do not parse, with the reason.

* ``table/``: the per-window table, merged after every batch (a
  :class:`~eddy.streaming.tables.KeyedTable` keyed by word and window start,
  holding the last emission and the number of emissions so far).

A bounded input ends with :meth:`WindowMinJob.flush`, which emits every
pending window with a null ``emitted_after``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators import lateness as L
from eddy.operators.readings import load_readings, rejected_readings
from eddy.plans.readings import label_lines, upsert_emissions
from eddy.session import passing_results
from eddy.streaming.folders import END, BatchFolders
from eddy.streaming.tables import KeyedTable

EMISSIONS = ("word string, window_start bigint, kind string, cnt bigint, ts_ms bigint, winner_seq bigint, "
             "emitted_after bigint")


class WindowMinJob:
    """State, outputs and the per-batch step of the streaming windowed minimum."""

    def __init__(self, spark: SparkSession, out_dir: str, params: L.LatenessParams = L.DEFAULT_PARAMS,
                 compact_every: int | None = 50):
        self.spark = spark
        self.compact_every = compact_every
        self.out = out_dir.rstrip("/")
        self.params = params
        self.folders = BatchFolders(spark, out_dir)
        self.query: StreamingQuery | None = None
        self.table = KeyedTable(spark, f"{self.out}/table", ["word", "window_start"],
                                ["cnt", "ts_ms", "winner_seq", "n_emissions"])

    def _merge_table(self, emissions: DataFrame, batch_id: int) -> None:
        """Merge one batch's emissions into the per-window table.

        The batch's rows are its last emission per window plus the count of
        its emissions, added to the count the table held before this batch;
        a replay reads the same earlier table and writes the same rows.
        """
        batch = upsert_emissions(emissions)
        before = self.table.read(before=batch_id)
        if before is not None:
            batch = (batch.join(before.select("word", "window_start",
                                              F.col("n_emissions").alias("n_before")),
                                ["word", "window_start"], "left")
                     .withColumn("n_emissions", F.col("n_emissions") + F.coalesce("n_before", F.lit(0))))
        self.table.upsert_and_maybe_compact(batch, batch_id, self.compact_every)

    # Carried state -------------------------------------------------------

    def _state_of(self, batch: int | None) -> tuple[int | None, DataFrame | None]:
        if batch is None:
            return None, None
        return self.folders.one("meta", batch, "max_ts bigint").first()["max_ts"], \
            self.folders.one("state", batch, L.STATE_SCHEMA)

    # One micro-batch -----------------------------------------------------

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Run one micro-batch of ``seq, line`` rows."""
        lines = lines.persist()
        try:
            with passing_results(self.spark):
                prior_max, state = self._state_of(self.folders.last_before(batch_id))
                readings = load_readings(lines)
                classified = L.classify(readings, self.params, prior_max=prior_max)
                step = L.window_min_step(classified, state, self.params, final=False, prior_max=prior_max)
                self.folders.write(step.emissions, "main", batch_id)
                self._merge_table(self.folders.one("main", batch_id, EMISSIONS), batch_id)
                self.folders.write(step.side_output, "side", batch_id)
                self.folders.write(rejected_readings(lines), "rejected", batch_id)
                self.folders.write(step.state, "state", batch_id)
                new_max = readings.agg(F.max("ts_ms")).first()[0]
                if prior_max is not None and (new_max is None or new_max < prior_max):
                    new_max = prior_max
                self.folders.write(self.spark.createDataFrame([(new_max,)], "max_ts bigint"), "meta", batch_id)
                # A batch that runs again reads the state of the one before it.
                self.folders.forget("state", batch_id - 1)
        finally:
            lines.unpersist()

    def flush(self) -> None:
        """End of a bounded input: emit every still-pending window once, with no ``emitted_after``."""
        _, state = self._state_of(self.folders.last_before(END))
        if state is None:
            return
        pending = state.where(F.col("pending")).select(
            "word", "window_start", F.lit(L.ON_TIME).alias("kind"), "cnt", "ts_ms", "winner_seq",
            F.lit(None).cast("bigint").alias("emitted_after"))
        self.folders.write(pending, "main", END)
        self._merge_table(self.folders.one("main", END, EMISSIONS), END)

    def backfill(self) -> None:
        """Bring the too-late readings of a finished input back into the per-window table, in one upsert.

        Windows that only such readings have count no emissions. Running it again changes nothing.
        """
        stored = self.table.read(before=END + 1)
        if stored is None:
            return
        emitted = stored.select("word", "window_start", "n_emissions")
        changes = L.backfill_changes(stored, self.side_output(), self.params.window_ms) \
            .join(emitted, ["word", "window_start"], "left").fillna(0, ["n_emissions"])
        self.table.upsert(changes, END + 1)

    # Results -------------------------------------------------------------

    def emissions(self) -> DataFrame:
        return self.folders.all("main", EMISSIONS)

    def side_output(self) -> DataFrame:
        return self.folders.all("side", "seq bigint, word string, cnt bigint, ts_ms bigint")

    def rejected(self) -> DataFrame:
        return self.folders.all("rejected", "seq bigint, line string, reason string")

    def upsert_table(self) -> DataFrame:
        """Per window, the last emission and the number of emissions (the merged table)."""
        return self.table.read().select("word", "window_start", "cnt", "ts_ms", "winner_seq", "n_emissions")

    def write_labelled(self, path: str, n_files: int | None = None) -> None:
        """Write the two outputs as labelled text lines, one folder per label (``n_files`` writers each)."""
        lines = label_lines(self.emissions(), self.side_output()).select("line", "label")
        if n_files:
            lines = lines.repartition(n_files, "label")
        lines.write.mode("overwrite").partitionBy("label").text(path)

    def start(self, reading_lines: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Run the job on a stream of ``seq, line`` rows."""
        writer = (reading_lines.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(self.process))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
