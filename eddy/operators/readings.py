"""Typed readings from raw ``word,count,timestamp`` lines, with a rejects output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.readings import millis_to_timestamp, reading_fields


def load_readings(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Accepted lines as ``seq, word, cnt, ts_ms, ts`` and ``keep``; repeated lines stay separate readings."""
    f = reading_fields(F.col(line_col))
    return (lines.where(f["accepted"])
            .select("seq", f["word"].alias("word"), f["cnt"].alias("cnt"), f["ts_ms"].alias("ts_ms"),
                    millis_to_timestamp(f["ts_ms"]).alias("ts"), *keep))


def rejected_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not parse, as ``seq, line, reason`` (first failing check)."""
    f = reading_fields(F.col(line_col))
    return (lines.where(~f["accepted"])
            .select("seq", F.col(line_col).alias("line"), f["reason"].alias("reason")))
