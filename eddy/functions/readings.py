"""Parser for ``word,count,timestamp`` reading lines.

A line is split at every comma and trailing empty fields are dropped. Word is
the first field as is; count and timestamp must each be an optional sign and
ASCII digits within the signed 64-bit range. Fields after the third are
ignored. Lines failing a check get the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_FIELD = "missing_field"
BAD_COUNT = "bad_count"
BAD_TIMESTAMP = "bad_timestamp"

_INTEGER = r"\A[+-]?[0-9]+\z"
# Epoch milliseconds that still fit a microsecond TIMESTAMP.
_MAX_TS_MS = 9223372036854775


def _strict_long(field: Column) -> Column:
    """An optional sign and ASCII digits only, within the signed 64-bit range; else null."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def reading_fields(line: Column | str) -> dict[str, Column]:
    """Column expressions for one reading line: ``word``, ``cnt``, ``ts_ms``, ``accepted``, ``reason``.

    The line is split once, at its first three commas. After trailing empty
    fields are dropped there must be at least three fields, i.e. the line
    without its trailing commas holds two commas. ``accepted`` is a flat
    conjunction, cheap to evaluate in a filter; ``reason`` (the first failing
    check) is meant for rejected lines only.
    """
    s = F.col(line) if isinstance(line, str) else line
    kept = F.rtrim(s, F.lit(","))
    enough = (F.length(kept) - F.length(F.replace(kept, F.lit(","), F.lit("")))) >= 2
    fields = F.split(s, ",", 4)
    cnt = _strict_long(F.get(fields, 1))
    ts_ms = _strict_long(F.get(fields, 2))
    reason = (F.when(~enough, F.lit(MISSING_FIELD))
              .when(cnt.isNull(), F.lit(BAD_COUNT))
              .when(ts_ms.isNull(), F.lit(BAD_TIMESTAMP)))
    return {
        "word": F.get(fields, 0),
        "cnt": cnt,
        "ts_ms": ts_ms,
        "accepted": enough & cnt.isNotNull() & ts_ms.isNotNull(),
        "reason": reason,
    }


def parse_reading(line: Column | str) -> Column:
    """A struct ``(word, cnt, ts_ms, reason)``; ``reason`` is null for an accepted line."""
    f = reading_fields(line)
    return F.struct(f["word"].alias("word"), f["cnt"].alias("cnt"), f["ts_ms"].alias("ts_ms"),
                    F.when(~f["accepted"], f["reason"]).alias("reason"))


def millis_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP; null where the instant is out of range."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.when(c.between(-_MAX_TS_MS, _MAX_TS_MS), F.timestamp_millis(c))
