"""Sessions that late readings extend and merge while they are open.

A session of a word runs from its first to its last event time. It closes for good once
the watermark has passed its last reading by the gap and the allowance. A reading joins
every open session within a gap of it and makes them one.

Only a reading that is later than the allowance can meet a closed session. All others, the
prompt ones, join whatever is near, so they merge by event time alone: first within short
spans of time, then from span to span. When a later reading arrives, every prompt reading up
to a gap beyond its closing limit is already there. So the finished sessions of prompt
readings tell whether that reading found them open. If it lies inside an open one, it
changes no other session and is only counted. What is left, late readings in a quiet time
of their word, is taken one after the other, against a few sessions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.lateness import with_max_before
from eddy.operators.windows import floor_to
from eddy.session import materialize

SESSION_SCHEMA = ("word string, session_start bigint, session_last bigint, n bigint, sum_cnt decimal(38,0), "
                  "cnt bigint, ts_ms bigint, winner_seq bigint")
_WINNER = ("cnt", "winner_seq", "ts_ms")


class SessionRules(NamedTuple):
    """Gap, disorder bound and allowed lateness, in milliseconds."""

    gap_ms: int = 1_800_000
    disorder_ms: int = 3_000
    allowance_ms: int = 30_000

    @property
    def prompt_ms(self) -> int:
        """How far behind the largest earlier event time a reading may be and still meet open sessions only."""
        return self.disorder_ms + self.allowance_ms - 1


class Sessions(NamedTuple):
    """Sessions after a batch (``SESSION_SCHEMA``), and the readings that came too late for any."""

    sessions: DataFrame
    too_late: DataFrame


def _behind(max_before: Column | str, time: str) -> Column:
    """How far ``time`` lies behind the largest event time that came before a reading."""
    return F.col(max_before).cast("decimal(20,0)") - F.col(time).cast("decimal(20,0)")


def _combined(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum up partial sessions that share ``keys``; of equal counts the smallest ``seq`` wins."""
    return (parts.groupBy(*keys)
            .agg(F.min("session_start").alias("session_start"), F.max("session_last").alias("session_last"),
                 F.sum("n").alias("n"), F.sum("sum_cnt").cast("decimal(38,0)").alias("sum_cnt"),
                 F.min(F.struct(*_WINNER)).alias("w"))
            .select(*keys, "session_start", "session_last", "n", "sum_cnt", "w.cnt", "w.ts_ms", "w.winner_seq"))


def _single(readings: DataFrame, *more: str) -> DataFrame:
    """Each reading as a session of its own."""
    return readings.select("word", F.col("ts_ms").alias("session_start"), F.col("ts_ms").alias("session_last"),
                           F.lit(1).cast("bigint").alias("n"), F.col("cnt").cast("decimal(38,0)").alias("sum_cnt"),
                           "cnt", "ts_ms", F.col("seq").alias("winner_seq"), *more)


def _joined(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Merge partial sessions of a word that are at most a gap apart; there are few for each word."""
    along = Window.partitionBy("word").orderBy("session_start", "session_last")
    reached = F.max("session_last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (_behind("session_start", "reached") > gap_ms)
    numbered = parts.withColumn("reached", reached).withColumn("begins", begins.cast("int")) \
        .withColumn("session", F.sum("begins").over(along))
    return _combined(numbered, "word", "session").drop("session")


def update_sessions(readings: DataFrame, state: DataFrame | None = None, rules: SessionRules = SessionRules(),
                    prior_max: int | None = None) -> Sessions:
    """Add one batch of readings to the sessions that were open before it.

    ``readings`` has ``seq, word, cnt, ts_ms``, all later in ``seq`` than those of earlier batches, whose
    largest event time is ``prior_max``; ``state`` holds the sessions they left open. A reading that finds no
    open session starts one, unless the watermark has passed its own time by gap and allowance: then it is
    among ``too_late``. A table is one batch without a state. Readings of a word that all come later than the
    allowance are taken in order by one task, which holds only the word's sessions in memory.
    """
    timed = with_max_before(readings, prior_max)
    prompt = F.col("max_before").isNull() | (_behind("max_before", "ts_ms") < rules.prompt_ms)
    spans = _combined(_single(timed.where(prompt)).withColumn("span", floor_to(F.col("ts_ms"), rules.gap_ms)),
                      "word", "span").drop("span")
    if state is not None:
        spans = spans.unionByName(state.select(*spans.columns))
    # Written first, so that Spark can split a word that very many late readings look up.
    regular = materialize(_joined(spans, rules.gap_ms))

    gap = F.lit(rules.gap_ms)
    first, last = (F.floor(F.col(c) / gap).cast("bigint") for c in ("session_start", "session_last"))
    places = regular.select("word", F.struct("session_start", "session_last").alias("within"),
                            F.explode(F.sequence(first, last)).alias("place"))
    late = timed.where(~prompt).withColumn("place", F.floor(F.col("ts_ms") / gap).cast("bigint"))
    is_inside = F.col("ts_ms").between(F.col("within.session_start"), F.col("within.session_last")) \
        & (_behind("max_before", "within.session_last") < rules.gap_ms + rules.prompt_ms)
    # At most two sessions of a word reach into one place, and a reading lies inside one of them at most.
    found = late.join(places, ["word", "place"], "left") \
        .withColumn("within", F.when(is_inside, F.col("within"))) \
        .groupBy("word", "seq", "cnt", "ts_ms", "max_before").agg(F.max("within").alias("within"))
    found = materialize(found)

    counted = _single(found.where("within is not null"), "within") \
        .select("word", "within.*", "n", "sum_cnt", "cnt", "ts_ms", "winner_seq")
    regular = _combined(regular.unionByName(counted).withColumn("of", F.col("session_start")), "word", "of").drop("of")
    quiet = _single(found.where("within is null"), "max_before")
    words = quiet.select("word").distinct()
    steps = regular.join(words, "word", "left_semi").withColumn("max_before", F.lit(None).cast("bigint")) \
        .withColumn("late", F.lit(False)).unionByName(quiet.withColumn("late", F.lit(True)))
    taken = materialize(_in_order(steps, rules))
    sessions = regular.join(words, "word", "left_anti").unionByName(taken.where("accepted").drop("accepted"))
    too_late = taken.where("not accepted").select(F.col("winner_seq").alias("seq"), "word", "cnt", "ts_ms")
    return Sessions(sessions, too_late)


def _in_order(steps: DataFrame, rules: SessionRules) -> DataFrame:
    """Let late readings, in order of arrival, find the sessions of their word that are still open."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "decimal(38,0)": pa.decimal128(38, 0), "boolean": pa.bool_()}
    names = [field.split(" ") for field in f"{SESSION_SCHEMA}, accepted boolean".split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in names])
    closes, gap = rules.gap_ms + rules.prompt_ms, rules.gap_ms

    def take(sessions: list[dict], row: dict) -> bool:
        time, top = row["ts_ms"], row["max_before"]
        near = [s for s in sessions if s["session_start"] - gap <= time <= s["session_last"] + gap
                and top - s["session_last"] < closes]
        if not near and top - time >= closes:
            return False
        parts = [*near, row]
        winner = min(parts, key=lambda p: (p["cnt"], p["winner_seq"]))
        sessions[:] = [s for s in sessions if not any(s is n for n in near)]
        sessions.append({"word": row["word"], "session_start": min(p["session_start"] for p in parts),
                         "session_last": max(p["session_last"] for p in parts), "n": sum(p["n"] for p in parts),
                         "sum_cnt": sum(p["sum_cnt"] for p in parts), **{c: winner[c] for c in _WINNER}})
        return True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, sessions = None, []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["word"] != word:
                    done += [s | {"accepted": True} for s in sessions]
                    word, sessions = row["word"], []
                if not row["late"]:
                    sessions.append(row)
                elif not take(sessions, row):
                    done.append(row | {"accepted": False})
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist([s | {"accepted": True} for s in sessions], schema)

    return steps.repartition("word").sortWithinPartitions("word", "late", "winner_seq") \
        .mapInArrow(run, f"{SESSION_SCHEMA}, accepted boolean")


def closed_before(max_ts: int | None, rules: SessionRules = SessionRules()) -> Column:
    """Whether no reading after the largest event time ``max_ts`` can join a session any more."""
    top = F.lit(max_ts).cast("decimal(20,0)")
    return F.coalesce(top - F.col("session_last").cast("decimal(20,0)") >= rules.gap_ms + rules.prompt_ms, F.lit(False))
