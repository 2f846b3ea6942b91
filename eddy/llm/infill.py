"""Rearrange texts for fill-in-the-middle training, and put them back in order.

A text is cut at two line ends into prefix, middle and suffix, which marks then join in
another order. The text is never rearranged in one place: it travels as short pieces,
sorted by text and position, and each task reads its pieces one after the other. A
second sort, inside the same partitions, brings back the first order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}
_RANK = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

# ``key`` is the same for all pieces of a text. The piece at place 0 is empty and says what the text is.
_ABOUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
PIECES = f"key binary, place int, piece string, {_ABOUT}"
_RESTORED = f"key binary, section int, place int, piece string, {_ABOUT}, output_sha256 string"
DIGESTS = f"{_ABOUT}, output_sha256 string, restored_sha256 string"
_ABOUT_NAMES = ("doc_id", "n", "form", "prefix_chars", "middle_chars")


class Choice(NamedTuple):
    """How texts are cut: a seed, and what share of texts is rearranged, and of those suffix first, in percent."""

    seed: int = 7
    rearranged: int = 100
    suffix_first: int = 50


class Cut(NamedTuple):
    """Number of lines, form, and the end of prefix and middle in a text (null if plain)."""

    lines: int
    form: str
    first: int | None
    second: int | None


def cut_of(doc_id: int | None, text: str, choice: Choice) -> Cut:
    """Where to cut a text and how to join it, drawn by the hash of seed and ``doc_id``."""
    lines = text.count("\n") + (not text.endswith("\n") and text != "")
    digest = hashlib.sha256(f"{choice.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in _RANK) or h3 % 100 >= choice.rearranged:
        return Cut(lines, PLAIN, None, None)
    ends = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    first, second = (min(len(text), ends[h]) for h in sorted((h1 % (lines + 1), h2 % (lines + 1))))
    return Cut(lines, SPM if h4 % 100 < choice.suffix_first else PSM, first, second)


def chunks(text: str, start: int, stop: int, chars: int) -> Iterator[str]:
    """``text[start:stop]`` in pieces of whole lines, up to ``chars`` long; a longer line is cut."""
    while start < stop:
        end = min(start + chars, stop)
        if end < stop:
            end = text.rfind("\n", start, end) + 1 or end
        yield text[start:end]
        start = end


def output_pieces(text: str, cut: Cut, chars: int) -> Iterator[str]:
    """The rearranged text, piece by piece; each mark is a piece of its own."""
    if cut.form == PLAIN:
        yield from chunks(text, 0, len(text), chars)
        return
    spans = {PREFIX: (0, cut.first), MIDDLE: (cut.first, cut.second), SUFFIX: (cut.second, len(text))}
    for mark in ORDERS[cut.form]:
        yield mark
        yield from chunks(text, *spans[mark], chars)


def _batches(rows: Iterator[tuple], schema: str, text_at: int, max_chars: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``max_chars`` characters of text."""
    kinds = {"binary": pa.binary(), "int": pa.int32(), "string": pa.string(), "bigint": pa.int64()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])
    waiting: list[tuple] = []
    size = 0

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), fields)], schema=fields)

    for row in rows:
        waiting.append(row)
        size += len(row[text_at] or "") + 100
        if size >= max_chars:
            yield packed()
            waiting, size = [], 0
    if waiting:
        yield packed()


def _mapped(rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[tuple]], schema: str, text_at: int) -> DataFrame:
    """Pass the rows of each partition through ``work``, one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(work(row for batch in batches for row in batch.to_pylist()), schema, text_at)

    return rows.mapInArrow(run, schema)


def rearranged_pieces(docs: DataFrame, choice: Choice = Choice(), chars: int = 1 << 14) -> DataFrame:
    """Every text rearranged for fill-in-the-middle, as pieces in the order of the output.

    Returns ``PIECES``: the pieces of one text share ``key`` and lie in one partition, sorted by ``place``;
    joined, they are the rearranged text. At place 0 stand ``doc_id``, ``n`` (lines), ``form``, and the lengths
    of prefix and middle in code points (null in plain texts). Texts that are empty or hold one of the marks
    stay as they are. A null text counts as empty and a null ``doc_id`` as an id without digits. Rows that repeat
    id and text within a partition of ``docs`` share a key, and each piece of theirs comes as often as the row.
    """
    def cut(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            doc_id, text = row["doc_id"], row["text"] or ""
            found = cut_of(doc_id, text, choice)
            key = hashlib.blake2b(f"{row['part']}:{doc_id}:{text}".encode(), digest_size=16).digest()
            middle = None if found.first is None else found.second - found.first
            yield key, 0, None, doc_id, found.lines, found.form, found.first, middle
            for place, piece in enumerate(output_pieces(text, found, chars), 1):
                yield key, place, piece, *[None] * 5

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.spark_partition_id().alias("part"))
    return _mapped(texts, cut, PIECES, 2).repartition("key").sortWithinPartitions("key", "place")


def _once(rows: Iterator[dict], place: tuple[str, ...]) -> Iterator[tuple[dict, int]]:
    """Rows in order, those at the same place once, with their number."""
    last, count = None, 0
    for row in rows:
        if last is not None and all(row[c] == last[c] for c in place):
            count += 1
            continue
        if last is not None:
            yield last, count
        last, count = row, 1
    if last is not None:
        yield last, count


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`rearranged_pieces` in the order of the original texts, without marks.

    Which part a piece belongs to is read from the marks in the output. Pieces stay in their partition. The row
    that says what a text is now comes last, with ``output_sha256``, the digest of the rearranged text.
    """
    def sort_out(rows: Iterator[dict]) -> Iterator[tuple]:
        about, copies = None, 0

        def closing() -> tuple:
            return about["key"], len(_RANK), 0, None, *(about[c] for c in _ABOUT_NAMES), digest.hexdigest()

        for row, count in _once(rows, ("key", "place")):
            if not row["place"]:
                if about:
                    yield from [closing()] * copies
                about, copies, digest, section = row, count, hashlib.sha256(), 0
                continue
            piece = row["piece"]
            digest.update(piece.encode())
            if about["form"] != PLAIN and piece in _RANK:
                section = _RANK[piece]
            else:
                yield row["key"], section, row["place"], piece, *[None] * 6
        if about:
            yield from [closing()] * copies

    return _mapped(pieces, sort_out, _RESTORED, 3).sortWithinPartitions("key", "section", "place")


def text_digests(restored: DataFrame) -> DataFrame:
    """``DIGESTS``, one row for each text of :func:`restored_pieces`: what it is and the SHA-256 of both its forms."""
    def digest(rows: Iterator[dict]) -> Iterator[tuple]:
        text = hashlib.sha256()
        for row, count in _once(rows, ("key", "section", "place")):
            if row["section"] < len(_RANK):
                text.update(row["piece"].encode())
                continue
            yield from [(*(row[c] for c in (*_ABOUT_NAMES, "output_sha256")), text.hexdigest())] * count
            text = hashlib.sha256()

    return _mapped(restored, digest, DIGESTS, 2)
