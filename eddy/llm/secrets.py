"""Find secrets in texts: by their form, and by how badly a vocabulary compresses them.

A byte-pair vocabulary has long tokens for what people write, so words and names take
few tokens. Random strings fall apart into tokens of one or two characters. A long
unbroken string with few characters per token is therefore likely a key or password,
unless it is a known kind of digest or identifier. Where readable words precede a key in
the same string, as in a path, the parts between separators are judged as well.
"""

from __future__ import annotations

import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
FORMS = ("assign", "access", "hex")
KINDS = (*FORMS, "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Digests of 128 to 512 bits in hexadecimal, UUIDs, and numbers with or without separators.
_KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
                    r"|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9+/_=-]+")
_BETWEEN = re.compile(r"[^=]+=*")
_PART = re.compile(r"[A-Za-z0-9]+")
_KEY_LIKE = re.compile(r"[0-9]|[a-z][A-Z]")
# Rare long words take a token for as few as 1.9 letters, so letters in the case of a word need fewer than other strings.
_AS_WORD = 0.925


def formed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind in ``FORMS`` and end of every secret that its form gives away."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def _falls_apart(word: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    if not _KEY_LIKE.search(word):
        chars_per_token *= _AS_WORD
    return len(word) <= chars_per_token * len(encoding.encode_ordinary(word))


def _stretches(word: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int]]:
    """Start and end of the neighbouring parts of a string that are no readable words."""
    found = []
    for field in _BETWEEN.finditer(word):
        start = None
        for part in _PART.finditer(word, *field.span()):
            # Up to three characters are too few to tell; they belong to what surrounds them.
            if len(part[0]) > 3 and not _falls_apart(part[0], encoding, chars_per_token):
                start = None
            elif start is None:
                start = part.start()
                found.append((start, part.end()))
            else:
                found[-1] = start, part.end()
        if start is not None:
            found[-1] = start, field.end()
    return found


def random_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, int]]:
    """Unbroken strings, or parts of them, that take a token for every ``chars_per_token`` characters or fewer."""
    found = []
    for m in _UNBROKEN.finditer(text):
        word = m[0]
        if _KNOWN.fullmatch(word):
            continue
        if any(c.isdigit() for c in word) and not word.isdigit() \
                and len(word) <= chars_per_token * len(encoding.encode_ordinary(word)):
            found.append((m.start(), 3, m.end()))
            continue
        for start, end in _stretches(word, encoding, chars_per_token):
            part = word[start:end]
            # Short words joined by hyphens may fall apart too; without a sign of a key only one long part counts.
            parts = [(start, end)] if _KEY_LIKE.search(part) else [p.span() for p in _PART.finditer(word, start, end)]
            found += [(m.start() + low, 3, m.start() + high) for low, high in parts
                      if high - low >= 16 and not _KNOWN.fullmatch(word[low:high])
                      and _falls_apart(word[low:high], encoding, chars_per_token)]
    return found


def text_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, int]]:
    """All spans in order; a random string is left out where a form already covers part of it."""
    formed = formed_spans(text)
    added = [r for r in random_spans(text, encoding, chars_per_token)
             if not any(r[0] < end and start < r[2] for start, _, end in formed)]
    return sorted(formed + added)


def secret_spans(text: Column, encoding: tiktoken.Encoding, chars_per_token: float = 2.0) -> Column:
    """The secrets of a text as an array of ``kind``, ``start`` and ``end``, in order of start.

    Positions count code points, and ``end`` is exclusive. Kinds are ``assign`` (a password, token or key
    after its name), ``access`` (a cloud access key), ``hex`` (24 or more hexadecimal digits) and ``random``.
    A null or empty text has no spans.
    """
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[kind], "start": start, "end": end}
                 for start, kind, end in text_spans(text or "", encoding, chars_per_token)]
                for text in texts.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return find(text.cast("string"))


def without_secrets(text: Column, encoding: tiktoken.Encoding, chars_per_token: float = 2.0,
                    mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``; null stays null."""
    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for start, _, end in text_spans(text, encoding, chars_per_token):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([clean(text) for text in texts.to_pylist()], pa.string())

    return replace(text.cast("string"))
