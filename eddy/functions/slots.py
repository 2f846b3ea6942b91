"""Repeatable slot assignment: spread records over a fixed list of row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five row keys the count writer spreads its tuples over, in slot order.
DEFAULT_SLOTS = ("1001", "1002", "1003", "1004", "1005")


def slot_hash(seq: Column | str) -> Column:
    """First 8 hex digits of MD5 of the decimal text of ``seq``, as an unsigned 32-bit number."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")


def slot_of(seq: Column | str, slots: Sequence[str] = DEFAULT_SLOTS) -> Column:
    """The row key for ``seq``: slot number ``hash mod len(slots)``, counted from 0."""
    index = F.pmod(slot_hash(seq), F.lit(len(slots)))
    return F.element_at(F.array(*[F.lit(s) for s in slots]), (index + 1).cast("int"))
