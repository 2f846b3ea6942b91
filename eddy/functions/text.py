"""Text column expressions: UTF-8 decoding, line splitting and tokenising.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 byte sequences (RFC 3629, table 3-7), written over the
# upper-case hex form of the bytes, one alternative per row of the table.
_VALID_UTF8_HEX = "|".join([
    "[0-7][0-9A-F]",                                # 00-7F
    "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",        # C2-DF 80-BF
    "E0[AB][0-9A-F][89AB][0-9A-F]",                 # E0 A0-BF 80-BF
    "E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]",        # E1-EC 80-BF 80-BF
    "ED[89][0-9A-F][89AB][0-9A-F]",                 # ED 80-9F 80-BF
    "E[EF][89AB][0-9A-F][89AB][0-9A-F]",            # EE-EF 80-BF 80-BF
    "F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}",         # F0 90-BF 80-BF 80-BF
    "F[1-3](?:[89AB][0-9A-F]){3}",                  # F1-F3 80-BF 80-BF 80-BF
    "F48[0-9A-F](?:[89AB][0-9A-F]){2}",             # F4 80-8F 80-BF 80-BF
])
_REPLACEMENT_HEX = "EFBFBD"  # U+FFFD in UTF-8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(data: Column | str) -> Column:
    """True when the bytes form a well-formed UTF-8 sequence (null stays null)."""
    return F.is_valid_utf8(_col(data).cast("string"))


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, turning every byte outside a valid sequence into U+FFFD.

    Valid input is cast directly. Invalid input is repaired byte by byte on its
    hex form: each well-formed sequence is kept, each other byte becomes the
    three bytes of U+FFFD. A truncated three-byte sequence therefore gives two
    replacement characters, one per byte, and the result is always valid UTF-8.
    The repair runs only on rows that fail the validity check.
    """
    raw = _col(data)
    as_text = raw.cast("string")
    marked = F.regexp_replace(F.hex(raw), f"({_VALID_UTF8_HEX})|([0-9A-F]{{2}})", "v$1i$2")
    repaired_hex = F.regexp_replace(
        F.regexp_replace(marked, "vi[0-9A-F]{2}", _REPLACEMENT_HEX), "[vi]", "")
    repaired = F.unhex(repaired_hex).cast("string")
    return F.when(raw.isNull(), F.lit(None).cast("string")) \
        .when(F.is_valid_utf8(as_text), as_text) \
        .otherwise(repaired)


def body_lines(body: Column | str) -> Column:
    """Split a file body (bytes) into its lines, as an array of strings.

    The body is decoded with :func:`decode_utf8` and split at every ``\\n``.
    One ``\\r`` right before a ``\\n`` or at the very end of the body is removed;
    other ``\\r`` characters stay. A final ``\\n`` does not open another line, an
    empty body has no lines and a body of just ``\\n`` has one empty line.
    """
    raw = _col(body)
    text = decode_utf8(raw)
    without_final_newline = F.regexp_replace(text, "\n\\z", "")
    parts = F.split(without_final_newline, "\n", -1)
    lines = F.transform(parts, lambda s: F.regexp_replace(s, "\r\\z", ""))
    return F.when(F.octet_length(raw) == 0, F.array().cast("array<string>")).otherwise(lines)


def tokens(line: Column | str) -> Column:
    """Split a line into tokens on single spaces (U+0020), as an array.

    An empty line gives one empty token; trailing spaces are dropped and a line
    of only spaces gives no tokens; otherwise every single space separates two
    tokens, so doubled and leading spaces yield empty tokens. Tabs, punctuation
    and case stay inside tokens.
    """
    s = _col(line)
    trimmed = F.regexp_replace(s, " +\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
