"""Event-time lateness: bounded-disorder watermark, window status and windowed minimum.

Readings arrive in ``seq`` order. A reading meets the watermark
``max(ts_ms of all earlier readings) - disorder``. Against its tumbling window
``[start, start + size)`` with ``last = start + size - 1`` it is

* ``on_time`` when there is no earlier reading or the watermark is below ``last``,
* ``late`` when ``last <= watermark < last + allowance`` (joins the window, which
  emits a revised result at once),
* ``too_late`` otherwise (goes to the side output and changes no result).

The running maximum over all earlier readings is a global prefix aggregate; it
is computed block-wise by :func:`eddy.operators.prefix.prefix_aggregate`, so
no single task ever holds the input.

The windowed minimum (:func:`window_min_step`) processes one batch of readings
given the state left by earlier batches: the largest event time so far and the
winner of every unexpired window. A table is one batch with empty state and a
final flush; a stream runs the same step once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.prefix import prefix_aggregate, prefix_aggregates
from eddy.session import materialize

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"

# Emission schema of the windowed minimum.
EMISSION_COLUMNS = ["word", "window_start", "kind", "cnt", "ts_ms", "winner_seq", "emitted_after"]
# State carried between batches: one row per open window.
STATE_SCHEMA = ("word string, window_start bigint, cnt bigint, ts_ms bigint, "
                "winner_seq bigint, pending boolean")


@dataclass(frozen=True)
class LatenessParams:
    """Window size, disorder bound and allowed lateness, in milliseconds."""

    window_ms: int = 15_000
    disorder_ms: int = 3_000
    allowance_ms: int = 30_000


DEFAULT_PARAMS = LatenessParams()


def _dec(c):
    return c.cast("decimal(20,0)")


def window_start(ts_ms, size_ms: int):
    """Start of the tumbling window holding ``ts_ms``: ``ts_ms - pmod(ts_ms, size)``.

    Null where that start would fall below the 64-bit range.
    """
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.try_subtract(c, F.pmod(c, F.lit(size_ms)))


def with_max_before(readings: DataFrame, prior_max: int | None = None,
                    out: str = "max_before") -> DataFrame:
    """Add the largest ``ts_ms`` among readings with a smaller ``seq`` (and ``prior_max``)."""
    df = prefix_aggregate(readings, "ts_ms", "max", ["seq"], out=out)
    if prior_max is not None:
        df = df.withColumn(out, F.greatest(F.col(out), F.lit(prior_max).cast("bigint")))
    return df


def classify(readings: DataFrame, params: LatenessParams = DEFAULT_PARAMS,
             prior_max: int | None = None) -> DataFrame:
    """Add ``window_start``, ``max_before``, ``watermark`` and ``status`` to readings.

    ``readings`` needs ``seq`` (unique arrival order) and ``ts_ms``. Comparisons
    are done in DECIMAL so extreme timestamps cannot overflow.
    """
    return _with_status(with_max_before(readings, prior_max), params)


def classify_feeds(readings: DataFrame, feeds: Sequence[str], params: LatenessParams = DEFAULT_PARAMS,
                   prior_max: Mapping[str, int] | None = None) -> DataFrame:
    """As :func:`classify`, for readings of several ``feeds`` that are read together.

    Event time is that of the slowest feed: ``max_before`` is the smallest, over the feeds, of the
    largest ``ts_ms`` a feed has sent before. It is null until every feed has sent a reading.
    ``prior_max`` holds the largest ``ts_ms`` of each feed in earlier batches.
    """
    seen = {f"__feed{i}": ("max", F.when(F.col("feed") == feed, F.col("ts_ms"))) for i, feed in enumerate(feeds)}
    df = prefix_aggregates(readings, seen, ["seq"])
    for name, feed in zip(seen, feeds):
        if feed in (prior_max or {}):
            df = df.withColumn(name, F.greatest(F.col(name), F.lit(prior_max[feed]).cast("bigint")))
    every = F.array(*seen)
    slowest = F.when(F.forall(every, lambda t: t.isNotNull()), F.array_min(every))
    return _with_status(df.withColumn("max_before", slowest).drop(*seen), params)


def _with_status(df: DataFrame, params: LatenessParams) -> DataFrame:
    ws = window_start("ts_ms", params.window_ms)
    wm = _dec(F.col("max_before")) - params.disorder_ms
    last = _dec(F.col("window_start")) + (params.window_ms - 1)
    return (df.withColumn("window_start", ws)
            .withColumn("watermark", F.try_subtract(F.col("max_before"), F.lit(params.disorder_ms)))
            .withColumn("status",
                        F.when(F.col("max_before").isNull() | (wm < last), F.lit(ON_TIME))
                        .when(wm < last + params.allowance_ms, F.lit(LATE))
                        .otherwise(F.lit(TOO_LATE))))


def reading_lateness(readings: DataFrame, params: LatenessParams = DEFAULT_PARAMS) -> DataFrame:
    """Per reading: ``seq, word, ts_ms, window_start, watermark, status``."""
    return classify(readings, params).select(
        "seq", "word", "ts_ms", "window_start", "watermark", "status")


def late_side_output(classified: DataFrame) -> DataFrame:
    """Readings past the allowance, unchanged: ``seq, word, cnt, ts_ms``."""
    return classified.where(F.col("status") == TOO_LATE).select("seq", "word", "cnt", "ts_ms")


def lateness_summary(classified: DataFrame) -> DataFrame:
    """Per word, the number of readings with each status."""
    status = F.col("status")
    return classified.groupBy("word").agg(
        F.count(F.when(status == ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(status == LATE, 1)).alias("n_late"),
        F.count(F.when(status == TOO_LATE, 1)).alias("n_too_late"))


def lateness_by_minute(classified: DataFrame) -> DataFrame:
    """Per event-time minute (epoch ms of its start), readings with each status."""
    status = F.col("status")
    return classified.groupBy(window_start("ts_ms", 60_000).alias("minute_start")).agg(
        F.count(F.when(status == ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(status == LATE, 1)).alias("n_late"),
        F.count(F.when(status == TOO_LATE, 1)).alias("n_too_late"))


def delay_histogram(readings: DataFrame) -> DataFrame:
    """How far readings trail the largest earlier event time, in whole seconds.

    ``lag_ms = max(ts_ms of earlier readings) - ts_ms`` (negative when ahead),
    bucketed with floor division by 1000. The first reading has no lag.
    """
    df = with_max_before(readings)
    lag = _dec(F.col("max_before")) - _dec(F.col("ts_ms"))
    return (df.where(F.col("max_before").isNotNull())
            .groupBy(F.floor(lag / 1000).cast("bigint").alias("bucket_s"))
            .agg(F.count(F.lit(1)).alias("n")))


def _winner(prefix: str = ""):
    return F.struct(F.col(f"{prefix}cnt").alias("cnt"), F.col(f"{prefix}seq").alias("seq"),
                    F.col(f"{prefix}ts_ms").alias("ts_ms"))


def empty_state(spark) -> DataFrame:
    """State before the first batch: no open windows."""
    return spark.createDataFrame([], STATE_SCHEMA)


def _reduced(classified: DataFrame, params: LatenessParams) -> DataFrame:
    """What a batch of readings changes: one row per window for its on-time readings, one for each other reading.

    ``cand`` is the smallest reading. For the time when windows close, ``first_low`` and ``first_high`` hold the
    first ``seq`` whose event time closes windows up to ``closes`` and up to the one after it.
    """
    size = params.window_ms
    reach = size - 1 + params.disorder_ms

    def closed_start(time):
        return window_start((_dec(time) - reach).try_cast("bigint"), size)

    low = closed_start(F.col("window_start"))
    is_low = closed_start(F.col("ts_ms")).eqNullSafe(low)
    own_seq = F.when(F.col("status") != ON_TIME, F.col("seq"))
    return (classified.withColumn("own_seq", own_seq).withColumn("is_low", is_low)
            .groupBy("word", "window_start", "status", "own_seq")
            .agg(F.min(_winner()).alias("cand"), F.max("ts_ms").alias("top"),
                 F.min(F.when(F.col("is_low"), F.col("seq"))).alias("first_low"),
                 F.min(F.when(~F.col("is_low"), F.col("seq"))).alias("first_high"))
            .withColumn("closes", low))


def _closing_seq(reduced: DataFrame, window_starts: DataFrame, params: LatenessParams) -> DataFrame:
    """For each window start, the first reading after which the watermark passes the window's end.

    That is the first reading of the batch with an event time of ``start + size - 1 + disorder`` or more. The
    lookup is a minimum over the firsts of all later windows and the queried starts, ordered by start
    descending; firsts sort before queries of the same start.
    """
    firsts = reduced.select(F.inline(F.array(
        F.struct(F.col("closes").alias("start"), F.col("first_low").alias("val")),
        F.struct(F.try_add("closes", F.lit(params.window_ms)).alias("start"), F.col("first_high").alias("val"))))) \
        .where("start is not null and val is not null").groupBy("start").agg(F.min("val").alias("val")) \
        .select((-F.col("start")).alias("key"), F.lit(0).alias("kind"), "val", F.lit(None).cast("bigint").alias("start"))
    queries = window_starts.select((-F.col("window_start")).alias("key"), F.lit(1).alias("kind"),
                                   F.lit(None).cast("bigint").alias("val"),
                                   F.col("window_start").alias("start"))
    # Both sides hold at most one row per window start, so the table grows with
    # the time span, not the row count: one level of 2**24 ms blocks (about
    # 4.7 hours) leaves a top level of span / 4.7 h rows.
    looked_up = prefix_aggregate(firsts.unionByName(queries), "val", "min",
                                 ["key", "kind"], out="closing_seq", block_bits=24, levels=1)
    return looked_up.where(F.col("kind") == 1).select(
        F.col("start").alias("window_start"), "closing_seq")


@dataclass
class StepResult:
    """Outputs of one batch of the windowed minimum."""

    emissions: DataFrame
    side_output: DataFrame
    state: DataFrame


def window_min_step(classified: DataFrame, state: DataFrame | None,
                    params: LatenessParams = DEFAULT_PARAMS, final: bool = True,
                    prior_max: int | None = None) -> StepResult:
    """Windowed minimum with revisions for one batch of classified readings.

    ``classified`` comes from :func:`classify` (with the prior batches' maximum
    passed as ``prior_max``); ``state`` is the previous batch's state or None.
    With ``final`` the input is bounded and every still-pending window emits
    with a null ``emitted_after``. Of the readings only the late ones and one winner for each
    window are written and read again. ``prior_max`` is the largest event time of
    earlier batches; it keeps the state of a batch without readings.
    """
    reduced = materialize(_reduced(classified, params))
    if state is None:
        state = empty_state(classified.sparkSession)
    carried = state.select("word", "window_start", F.struct(
        F.col("cnt").alias("cnt"), F.col("winner_seq").alias("seq"), F.col("ts_ms").alias("ts_ms")).alias("cand"), "pending")
    on_time_now = reduced.where(F.col("status") == ON_TIME).select("word", "window_start", "cand")
    late_now = reduced.where(F.col("status") == LATE)

    # A late reading emits the winner of its window so far. Carried and on-time readings of a window all come
    # before its late ones, so their winners start a running minimum over the late readings alone. It is
    # block-wise, so a hot word's window is split by seq; a window only takes readings for
    # size + allowance + disorder of event time, so one block level leaves a small top level.
    earlier = carried.select("word", "window_start", "cand").unionByName(on_time_now)
    candidates = earlier.select("*", F.col("cand.seq").alias("seq"), F.lit(False).alias("late")).unionByName(
        late_now.select("word", "window_start", "cand", F.col("own_seq").alias("seq"), F.lit(True).alias("late")))
    late = prefix_aggregate(candidates, "cand", "min", ["seq"], partition_by=["word", "window_start"],
                            out="best", inclusive=True, levels=1).where("late").select(
        "word", "window_start", F.lit(LATE).alias("kind"),
        F.col("best.cnt").alias("cnt"), F.col("best.ts_ms").alias("ts_ms"),
        F.col("best.seq").alias("winner_seq"), F.col("seq").alias("emitted_after"))

    # On-time results: windows with on-time readings here or pending from before.
    pending = on_time_now.unionByName(carried.where("pending").select("word", "window_start", "cand")) \
        .groupBy("word", "window_start").agg(F.min("cand").alias("cand"))
    pending = pending.join(_closing_seq(reduced, pending.select("window_start").distinct(), params), "window_start", "left")
    closed = pending if final else pending.where(F.col("closing_seq").isNotNull())
    on_time = closed.select(
        "word", "window_start", F.lit(ON_TIME).alias("kind"),
        F.col("cand.cnt").alias("cnt"), F.col("cand.ts_ms").alias("ts_ms"),
        F.col("cand.seq").alias("winner_seq"), F.col("closing_seq").alias("emitted_after"))

    emissions = on_time.unionByName(late).select(*EMISSION_COLUMNS)
    side = reduced.where(F.col("status") == TOO_LATE) \
        .select(F.col("own_seq").alias("seq"), "word", "cand.cnt", "cand.ts_ms")

    # State for the next batch: windows that can still accept readings.
    overall_max = F.greatest(reduced.agg(F.max("top")).scalar(), F.lit(prior_max).cast("bigint"))
    still_pending = pending.where(F.col("closing_seq").isNull()).select(
        "word", "window_start", F.lit(True).alias("still_pending"))
    best = candidates.groupBy("word", "window_start").agg(F.min("cand").alias("cand"))
    horizon = _dec(F.col("window_start")) + (params.window_ms - 1 + params.allowance_ms)
    next_state = (best.join(still_pending, ["word", "window_start"], "left")
                  .where(_dec(overall_max) - params.disorder_ms < horizon)
                  .select("word", "window_start", F.col("cand.cnt").alias("cnt"),
                          F.col("cand.ts_ms").alias("ts_ms"), F.col("cand.seq").alias("winner_seq"),
                          F.coalesce(F.col("still_pending"), F.lit(False)).alias("pending")))
    return StepResult(emissions=emissions, side_output=side, state=next_state)


def window_min_by(readings: DataFrame, size_ms: int = 15_000) -> DataFrame:
    """Batch arg-min per word and tumbling window, ignoring arrival order and lateness.

    Ties on ``cnt`` go to the smallest ``seq``. The aggregate is a min over a
    struct, combined map-side, so a hot word is reduced before the shuffle.
    """
    return (readings.withColumn("window_start", window_start("ts_ms", size_ms))
            .groupBy("word", "window_start")
            .agg(F.min(_winner()).alias("w"), F.count(F.lit(1)).alias("n_readings"))
            .select("word", "window_start", F.col("w.cnt").alias("cnt"),
                    F.col("w.ts_ms").alias("ts_ms"), F.col("w.seq").alias("winner_seq"),
                    "n_readings"))


def backfill_changes(stored: DataFrame, too_late: DataFrame, window_ms: int = DEFAULT_PARAMS.window_ms) -> DataFrame:
    """Windows of a ``stored`` windowed minimum that readings from its side output add or change.

    ``change`` is ``insert`` or ``update``; ``n_added`` counts all readings of the window in ``too_late``. Once
    the changes are applied, the same readings change nothing more.
    """
    added = window_min_by(too_late, window_ms).select(
        "word", "window_start", F.struct("cnt", "winner_seq", "ts_ms").alias("new"), F.col("n_readings").alias("n_added"))
    old = stored.select("word", "window_start", F.struct("cnt", "winner_seq", "ts_ms").alias("old"))
    return added.join(old, ["word", "window_start"], "left").where("old is null or new < old").select(
        "word", "window_start", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("old.cnt").alias("old_cnt"), "new.cnt", "new.ts_ms", "new.winner_seq", "n_added")


def accepted_min_by(classified: DataFrame) -> DataFrame:
    """Per word and tumbling window, the smallest count among the readings that were not too late.

    Adds ``n``, the readings that count, and ``n_late``, the late ones among them.
    """
    return (classified.where(F.col("status") != TOO_LATE).groupBy("word", "window_start")
            .agg(F.min(_winner()).alias("w"), F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("status") == LATE, 1)).alias("n_late"))
            .select("word", "window_start", F.col("w.cnt").alias("cnt"), F.col("w.ts_ms").alias("ts_ms"),
                    F.col("w.seq").alias("winner_seq"), "n", "n_late"))


def with_open_windows(readings: DataFrame, size_ms: int, slide_ms: int, disorder_ms: int,
                      allowance_ms: int, prior_max: int | None = None) -> DataFrame:
    """Add ``pane``, the newest sliding window a reading lies in, and ``n_open``, in how many it counts.

    A reading counts in those of its windows whose end and allowance the watermark has not passed.
    These are always its newest ones. With ``n_open`` 0 it belongs to the side output.
    """
    df = with_max_before(readings, prior_max).withColumn("pane", window_start("ts_ms", slide_ms))
    left = _dec(F.col("pane")) + (size_ms - 1 + allowance_ms + disorder_ms) - _dec(F.col("max_before"))
    windows = F.lit(size_ms // slide_ms)
    n_open = F.when(F.col("max_before").isNull(), windows) \
        .otherwise(F.greatest(F.lit(0), F.least(windows, F.ceil(left / slide_ms))))
    return df.withColumn("n_open", n_open.cast("int")).drop("max_before")


def open_sliding_min_by(opened: DataFrame, slide_ms: int) -> DataFrame:
    """Per word and sliding window, the readings that count in it: number, exact sum and smallest count.

    ``opened`` comes from :func:`with_open_windows`. Readings are combined per pane and number of open
    windows first, so only these partial results are spread over the windows.
    """
    panes = (opened.where(F.col("n_open") > 0).groupBy("word", "pane", "n_open")
             .agg(F.min(_winner()).alias("w"), F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("cnt").cast("decimal(38,0)")).alias("s")))
    back = F.explode(F.sequence(F.lit(0), F.col("n_open") - 1))
    spread = panes.withColumn("back", back) \
        .withColumn("window_start", F.try_subtract(F.col("pane"), F.col("back").cast("bigint") * slide_ms))
    return (spread.groupBy("word", "window_start")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("sum_cnt"), F.min("w").alias("w"))
            .select("word", "window_start", "n", "sum_cnt", F.col("w.cnt").alias("cnt"),
                    F.col("w.ts_ms").alias("ts_ms"), F.col("w.seq").alias("winner_seq")))


def watermark_progress(readings: DataFrame, params: LatenessParams = DEFAULT_PARAMS) -> DataFrame:
    """The readings after which the watermark advances: ``seq, ts_ms, watermark``.

    A reading advances the watermark when its event time exceeds every earlier
    one; the new watermark is its ``ts_ms`` minus the disorder bound.
    """
    df = with_max_before(readings)
    return (df.where(F.col("max_before").isNull() | (F.col("ts_ms") > F.col("max_before")))
            .select("seq", "ts_ms", F.try_subtract(F.col("ts_ms"), F.lit(params.disorder_ms)).alias("watermark")))
