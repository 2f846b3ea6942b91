"""Readings of the same word that different feeds sent for nearly the same time.

A join of all readings within a distance would make every pair of a busy word. Here equal
(word, feed, time) readings are counted first, and each such spot is dealt to its own time slot,
one distance long, and to the slots on either side. Everything within the distance of a reading then
lies in its slot's group, at most three distances long, where running counts give the number of
matches and the neighbours in time give the nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eddy.session import spread

MATCH_COLUMNS = ["seq", "feed", "word", "cnt", "ts_ms", "n_matches", "match_seq", "match_cnt"]


def time_slot(ts_ms: str, length_ms: int) -> Column:
    """Number of the slot of ``length_ms`` that holds a time; exact for all 64-bit times."""
    return F.expr(f"{ts_ms} div {length_ms}L - if({ts_ms} % {length_ms}L < 0, 1L, 0L)")


def _near_count(group: WindowSpec) -> Column:
    """Readings of a group within the distance: the slot itself, the end of the one before, the start of the next."""
    by_place = group.orderBy("place")

    def count(side: int, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))).over(frame), F.lit(0))

    return (count(0, group) + count(-1, group)
            - count(-1, by_place.rangeBetween(Window.unboundedPreceding, -1))
            + count(1, by_place.rangeBetween(Window.unboundedPreceding, Window.currentRow)))


def _of_other_feed(best: Column, second: Column) -> Column:
    """The first reading at a time that the row's own feed did not send."""
    return F.when(best["feed"].eqNullSafe(F.col("feed")), second).otherwise(best)


def _with_next_other(spots: DataFrame, order: Column, out: str) -> DataFrame:
    """Add the nearest spot in ``order`` before a row where another feed sent something.

    Only times at which a single feed sent readings need one. Consecutive times of the same
    single feed share theirs: the spot right before the first of them.
    """
    along = Window.partitionBy("word", "slot").orderBy(order)
    spot = F.struct("at", "best", "second")
    return (spots.withColumns({"prior": F.lag(spot).over(along), "prior_alone": F.lag("alone").over(along)})
            .withColumn("change", F.when(F.col("alone").isNull() | ~F.col("alone").eqNullSafe(F.col("prior_alone")),
                                         F.col("prior")))
            .withColumn(out, F.last("change", ignorenulls=True)
                        .over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("prior", "prior_alone", "change"))


def feed_matches(readings: DataFrame, distance_ms: int = 15_000) -> DataFrame:
    """Each reading with the number of its matches and the nearest one.

    Two readings match if different feeds sent them, their words are equal and their times differ by
    at most ``distance_ms``. ``match_seq`` and ``match_cnt`` belong to the match nearest in time,
    the smallest ``seq`` among equally near ones; they are null without a match. Equal readings each keep
    their row and each count as a match. A null feed is a feed of its own.
    """
    if distance_ms < 1:
        raise ValueError("distance_ms must be at least 1")
    spots = readings.groupBy("word", "feed", "ts_ms").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "cnt")).alias("own"))
    sides = F.explode(F.array(*[F.lit(side) for side in (-1, 0, 1)])).alias("side")
    dealt = (spots.withColumn("place", F.pmod("ts_ms", F.lit(distance_ms).cast("bigint")))
             .select("*", sides)
             .withColumns({"slot": F.try_subtract(time_slot("ts_ms", distance_ms), F.col("side").cast("bigint")),
                           "at": F.col("place") + F.col("side") * distance_ms}))
    group = Window.partitionBy("word", "slot")
    same_time = Window.partitionBy("word", "slot", "at")
    reading = F.struct("own.seq", "own.cnt", "feed")
    dealt = (spread(dealt, "word", "slot").withColumn("n_all", _near_count(group))
             .withColumn("best", F.min(reading).over(same_time))
             .withColumn("second", F.min(F.when(~F.col("best.feed").eqNullSafe(F.col("feed")), reading)).over(same_time))
             .withColumn("alone", F.when(F.col("second").isNull(), F.struct("feed"))))
    dealt = _with_next_other(dealt, F.col("at").asc(), "earlier")
    dealt = _with_next_other(dealt, F.col("at").desc(), "later")
    dealt = dealt.withColumn("n_same", _near_count(Window.partitionBy("word", "slot", "feed")))

    def candidate(spot: str) -> Column:
        away = F.abs(F.col(f"{spot}.at") - F.col("at"))
        found = _of_other_feed(F.col(f"{spot}.best"), F.col(f"{spot}.second"))
        return F.when(away <= distance_ms, F.struct(away.alias("away"), found["seq"].alias("seq"), found["cnt"].alias("cnt")))

    now = _of_other_feed(F.col("best"), F.col("second"))
    at_once = F.struct(F.lit(0).cast("bigint").alias("away"), now["seq"].alias("seq"), now["cnt"].alias("cnt"))
    nearest = F.when(F.col("alone").isNull(), at_once).otherwise(F.least(candidate("earlier"), candidate("later")))
    found = (dealt.where(F.col("side") == 0).withColumn("nearest", nearest)
             .select(F.col("word").alias("m_word"), F.col("feed").alias("m_feed"), F.col("ts_ms").alias("m_ts"),
                     (F.col("n_all") - F.col("n_same")).alias("n_matches"),
                     F.col("nearest.seq").alias("match_seq"), F.col("nearest.cnt").alias("match_cnt")))
    same = ((F.col("word") == F.col("m_word")) & F.col("feed").eqNullSafe(F.col("m_feed"))
            & (F.col("ts_ms") == F.col("m_ts")))
    return readings.join(found, same).select(*MATCH_COLUMNS)
