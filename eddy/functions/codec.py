"""Byte codecs for cell values: UTF-8 text and 8-byte big-endian integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    return F.encode(_col(text), "UTF-8")


def long_to_be8(value: Column | str) -> Column:
    """A 64-bit signed integer as 8 bytes, big-endian two's complement (256 -> 00..0100)."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"))


def be8_to_long(data: Column | str) -> Column:
    """Read exactly 8 bytes as a signed big-endian 64-bit integer; null for any other length."""
    raw = _col(data)
    return F.when(F.octet_length(raw) == 8,
                  F.conv(F.hex(raw), 16, -10).cast("bigint"))
