"""Stream jobs whose windows and sessions take late readings until their allowance has passed.

Each micro-batch of reading lines updates what is still open, by the same operators as the
batch jobs. Between batches a job carries its open windows and the largest event time of
every feed, so it goes on where it stopped, and a batch that runs again changes nothing.
Lines must arrive with rising ``seq``. Under the output folder are

* ``closed``: windows that no reading can change any more,
* ``state``: the windows that are open after a batch (older ones are deleted),
* ``side``: readings that came too late for every window,
* ``rejected``: lines that do not parse, with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators import late_sessions as S
from eddy.operators import lateness as L
from eddy.operators.readings import load_readings, rejected_readings
from eddy.session import materialize, passing_results
from eddy.streaming.folders import END, BatchFolders

READING = "seq bigint, word string, cnt bigint, ts_ms bigint"
# The largest event time of each feed; a job with one feed has one row without a name.
Clock = Mapping[str, int]


class Update(NamedTuple):
    """Windows after a batch, and the readings that count in none."""

    windows: DataFrame
    too_late: DataFrame


class LateWindowsJob:
    """What all jobs share; a kind of window says how it is updated and when it closes."""

    schema: str
    side_schema = READING
    with_feed = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.folders = BatchFolders(spark, out_dir)

    def update(self, readings: DataFrame, state: DataFrame | None, clock: Clock) -> Update:
        """Windows after ``readings``, given those left open and the clock before them."""
        raise NotImplementedError

    def closed(self, clock: Clock) -> Column:
        """Whether a window is closed for all readings after ``clock``; never null."""
        raise NotImplementedError

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Run one micro-batch."""
        with passing_results(self.spark):
            before = self.folders.last_before(batch_id)
            clock, state = {}, None
            if before is not None:
                clock = {r["feed"]: r["max_ts"] for r in self.folders.one("meta", before, "feed string, max_ts bigint").collect()}
                state = self.folders.one("state", before, self.schema)
            lines = materialize(lines)
            readings = load_readings(lines, keep=["feed"] if self.with_feed else [])
            updated = self.update(readings, state, clock)
            feed = F.col("feed") if self.with_feed else F.lit("")
            newest = {r["feed"]: r["max_ts"] for r in
                      readings.groupBy(feed.alias("feed")).agg(F.max("ts_ms").alias("max_ts")).collect()}
            clock = {f: max(t for t in (clock.get(f), newest.get(f)) if t is not None) for f in {*clock, *newest}}
            windows = materialize(updated.windows)
            self.folders.write(windows.where(self.closed(clock)), "closed", batch_id)
            self.folders.write(windows.where(~self.closed(clock)), "state", batch_id)
            self.folders.write(updated.too_late, "side", batch_id)
            self.folders.write(rejected_readings(lines), "rejected", batch_id)
            meta = self.spark.createDataFrame(list(clock.items()), "feed string, max_ts bigint")
            self.folders.write(meta.coalesce(1), "meta", batch_id)
            # A batch that runs again reads the state of the one before it.
            self.folders.forget("state", batch_id - 1)

    def windows(self) -> DataFrame:
        """All windows so far, closed or open."""
        closed, last = self.folders.all("closed", self.schema), self.folders.last_before(END)
        return closed if last is None else closed.unionByName(self.folders.one("state", last, self.schema))

    def side_output(self) -> DataFrame:
        """Readings that came too late for every window."""
        return self.folders.all("side", self.side_schema)

    def rejected(self) -> DataFrame:
        """Lines that do not parse."""
        return self.folders.all("rejected", "seq bigint, line string, reason string")

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run on a stream of lines: on what is there, or until the returned query is stopped."""
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


class SessionMinJob(LateWindowsJob):
    """The smallest count per word and session; late readings extend and merge open sessions."""

    schema = S.SESSION_SCHEMA

    def __init__(self, spark: SparkSession, out_dir: str, rules: S.SessionRules = S.SessionRules()):
        super().__init__(spark, out_dir)
        self.rules = rules

    def update(self, readings: DataFrame, state: DataFrame | None, clock: Clock) -> Update:
        """Sessions after ``readings``."""
        return Update(*S.update_sessions(readings, state, self.rules, clock.get("")))

    def closed(self, clock: Clock) -> Column:
        """Whether gap and allowance have passed since a session's last reading."""
        return S.closed_before(clock.get(""), self.rules)


def _merged(windows: DataFrame, state: DataFrame | None) -> DataFrame:
    """Add the windows of a batch to those left open: counts and sums add up, the smallest reading wins."""
    if state is None:
        return windows
    added = [c for c in windows.columns if c not in ("word", "window_start", "cnt", "ts_ms", "winner_seq")]
    return (windows.unionByName(state).groupBy("word", "window_start")
            .agg(*[F.sum(c).cast(windows.schema[c].dataType).alias(c) for c in added],
                 F.min(F.struct("cnt", "winner_seq", "ts_ms")).alias("w"))
            .select("word", "window_start", *added, "w.cnt", "w.ts_ms", "w.winner_seq").select(*windows.columns))


def _passed(max_ts: int | None, wait_ms: int) -> Column:
    """Whether event time has come ``wait_ms`` or more beyond the start of a window."""
    since = F.lit(max_ts).cast("decimal(20,0)") - F.col("window_start").cast("decimal(20,0)")
    return F.coalesce(since >= wait_ms, F.lit(False))


class SlidingMinJob(LateWindowsJob):
    """Number, sum and smallest count per word and sliding window; a late reading counts where it still can."""

    schema = ("word string, window_start bigint, n bigint, sum_cnt decimal(38,0), cnt bigint, ts_ms bigint, "
              "winner_seq bigint")

    def __init__(self, spark: SparkSession, out_dir: str, size_ms: int = 300_000, slide_ms: int = 10_000,
                 disorder_ms: int = 3_000, allowance_ms: int = 30_000):
        super().__init__(spark, out_dir)
        self.size_ms, self.slide_ms, self.disorder_ms, self.allowance_ms = size_ms, slide_ms, disorder_ms, allowance_ms

    def update(self, readings: DataFrame, state: DataFrame | None, clock: Clock) -> Update:
        """Sliding windows after ``readings``."""
        opened = materialize(L.with_open_windows(readings, self.size_ms, self.slide_ms, self.disorder_ms,
                                                 self.allowance_ms, clock.get("")))
        return Update(_merged(L.open_sliding_min_by(opened, self.slide_ms), state),
                      opened.where("n_open = 0").select("seq", "word", "cnt", "ts_ms"))

    def closed(self, clock: Clock) -> Column:
        """Whether the watermark has passed a window's end and allowance."""
        return _passed(clock.get(""), self.size_ms - 1 + self.allowance_ms + self.disorder_ms)


class FeedsMinJob(LateWindowsJob):
    """The smallest count per word and window over several feeds, whose event time is that of the slowest."""

    schema = "word string, window_start bigint, cnt bigint, ts_ms bigint, winner_seq bigint, n bigint, n_late bigint"
    side_schema = "seq bigint, feed string, word string, cnt bigint, ts_ms bigint"
    with_feed = True

    def __init__(self, spark: SparkSession, out_dir: str, feeds: Sequence[str],
                 params: L.LatenessParams = L.DEFAULT_PARAMS):
        super().__init__(spark, out_dir)
        self.feeds, self.params = feeds, params

    def update(self, readings: DataFrame, state: DataFrame | None, clock: Clock) -> Update:
        """Windows of all feeds after ``readings``."""
        classified = materialize(L.classify_feeds(readings, self.feeds, self.params, clock))
        return Update(_merged(L.accepted_min_by(classified), state),
                      classified.where(F.col("status") == L.TOO_LATE).select("seq", "feed", "word", "cnt", "ts_ms"))

    def closed(self, clock: Clock) -> Column:
        """Whether the slowest feed has passed a window's end and allowance; never while a feed has sent nothing."""
        slowest = min(clock[f] for f in self.feeds) if all(f in clock for f in self.feeds) else None
        return _passed(slowest, self.params.window_ms - 1 + self.params.allowance_ms + self.params.disorder_ms)
