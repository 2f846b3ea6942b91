"""Event-time windows: tumbling, sliding and session, over integer or timestamp time.

Sliding windows are computed from panes: rows are first aggregated per
(key, slide-sized pane). Neighbouring windows often hold the same panes, so
each run of such windows is aggregated once and listed window by window only
in the output. A key has at most two runs per pane, however many windows a
pane is in. Panes are dealt by key and stretch of time, so a hot key is spread
over many tasks; a pane whose windows start in two stretches goes to both.

Sessions are computed from gap-sized buckets: all rows of one key within one
bucket ``[k * gap, (k + 1) * gap)`` are less than a gap apart and therefore in
one session. Rows are aggregated per (key, bucket) first; sessions then link
consecutive buckets of a key whose first and last times are at most a gap
apart. The bucket table of a key grows with the time span, not with the
number of rows, so a hot key does not put its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import spread

# Length of the stretches of time by which panes are dealt, in windows: one pane in so many goes to two of them.
STRETCH_WINDOWS = 8


def floor_to(t: Column, step: int) -> Column:
    """The multiple of ``step`` at or below ``t`` (integral ``t``); null below the 64-bit range."""
    return F.try_subtract(t, F.pmod(t, F.lit(step)))


def tumbling(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and window ``[start, start + size)``; adds ``window_start``, ``window_end``."""
    start = floor_to(F.col(time_col), size)
    return (df.groupBy(*keys, start.alias("window_start")).agg(*aggs)
            .withColumn("window_end", F.try_add(F.col("window_start"), F.lit(size))))


def _changes(size: int, slide: int, stretch: int) -> Column:
    """Where, among the windows that hold a pane, the first one starts and the panes held change; then the end.

    Reads the pane's place ``__at`` in its stretch of time and ``__near``, the places of all panes that share
    a window with it. An earlier pane is in none of the windows that start after it; a later one is in those
    that start less than ``size`` before it.
    """
    at = F.col("__at")
    end = F.least(at + slide, F.lit(stretch))
    changes = F.transform("__near", lambda p: F.greatest(F.when(p < at, p + slide).otherwise(p - (size - slide)), F.lit(0)))
    return F.sort_array(F.array_distinct(F.array_append(F.filter(changes, lambda c: c < end), end)))


def sliding(df: DataFrame, keys: Sequence[str], time_col: str, size: int, slide: int,
            pane_aggs: Sequence[Column], window_aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and sliding window of ``size`` every ``slide`` (``size % slide == 0``).

    ``pane_aggs`` aggregate raw rows per pane; ``window_aggs`` combine the pane
    results (columns named as the pane aggregates) per window. Output has
    ``window_start`` and ``window_end``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    stretch = STRETCH_WINDOWS * size
    pane = F.col("__pane")
    panes = df.groupBy(*keys, floor_to(F.col(time_col), slide).cast("bigint").alias("__pane")).agg(*pane_aggs)
    stretches = F.array_distinct(F.array(floor_to(F.try_subtract(pane, F.lit(size - slide)), stretch),
                                         floor_to(pane, stretch)))
    dealt = spread(panes.withColumn("__stretch", F.explode(stretches)), *keys, "__stretch") \
        .withColumn("__at", pane - F.col("__stretch"))
    near = Window.partitionBy(*keys, "__stretch").orderBy("__at").rangeBetween(slide - size, size - slide)
    changing = dealt.withColumn("__near", F.collect_list("__at").over(near)) \
        .withColumn("__changes", _changes(size, slide, stretch))
    begin = F.col("__stretch")
    runs = F.transform(F.slice("__changes", 2, size // slide), lambda c, i: F.struct(
        (begin + F.get("__changes", i)).alias("__from"), (begin + (c - slide)).alias("__to")))
    # Windows without a time, or at the lower end of the 64-bit range, are in no stretch: each is a run of its own.
    starts = F.transform(F.sequence(F.lit(0), F.lit(size // slide - 1)),
                         lambda k: F.try_subtract(pane, k.cast("bigint") * slide))
    single = F.transform(F.filter(starts, lambda s: floor_to(s, stretch).isNull()),
                         lambda s: F.struct(s.alias("__from"), s.alias("__to")))
    combined = (changing.select("*", F.inline(F.when(begin.isNull(), single).otherwise(runs)))
                .groupBy(*keys, "__stretch", "__from", "__to").agg(*window_aggs))
    listed = F.explode_outer(F.sequence("__from", "__to", F.lit(slide).cast("bigint"))).alias("window_start")
    return (combined.select(*keys, listed, *combined.columns[len(keys) + 3:])
            .withColumn("window_end", F.try_add(F.col("window_start"), F.lit(size))))


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
             bucket_aggs: Sequence[Column], session_aggs: Sequence[Column],
             last_col: str | None = None) -> DataFrame:
    """Sessions per key: maximal runs whose consecutive times differ by at most ``gap``.

    ``bucket_aggs`` aggregate raw rows per (key, gap-sized bucket);
    ``session_aggs`` combine bucket results per session. Output has
    ``session_start`` (first time) and ``session_end`` (last time + gap). Rows that
    stand for several times have the last of them in ``last_col``; both lie in one bucket.
    """
    t = F.col(time_col)
    buckets = (df.groupBy(*keys, floor_to(t, gap).alias("__bucket"))
               .agg(F.min(t).alias("__first"), F.max(last_col or time_col).alias("__last"), *bucket_aggs))
    along = Window.partitionBy(*keys).orderBy("__bucket")
    gap_before = (F.col("__first").cast("decimal(20,0)")
                  - F.lag("__last").over(along).cast("decimal(20,0)"))
    starts = F.lag("__last").over(along).isNull() | (gap_before > F.lit(gap))
    numbered = (buckets.withColumn("__starts", starts.cast("int"))
                .withColumn("__session", F.sum("__starts").over(
                    along.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*keys, "__session")
            .agg(F.min("__first").alias("session_start"),
                 F.try_add(F.max("__last"), F.lit(gap)).alias("session_end"), *session_aggs)
            .drop("__session"))
