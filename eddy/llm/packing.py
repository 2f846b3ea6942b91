"""Pack documents into training sequences of fixed length, apart from their copies.

Documents go to the fullest sequence that still has room (best fit, longest first).
A sequence never holds two documents of one source or two copies of one text: it
carries a bitmap of each, and the search moves on to the next fullest sequence until
one is free of conflicts.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYOUT = "doc_id bigint, piece int, token_start bigint, tokens bigint, sequence bigint, offset bigint"


class Bins:
    """Open sequences ordered by free space, with bitmaps of the sources and copies in each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.free: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.sizes = 0  # bit n is set when some sequence has n tokens free

    def add(self, tokens: int, source: int, copies: int) -> tuple[int, int]:
        """Place an item; ``source`` and ``copies`` have one bit set, or none. Returns sequence and offset."""
        wider = self.sizes >> tokens
        room = tokens
        while wider:
            step = (wider & -wider).bit_length() - 1
            room += step
            for at, (number, sources, held) in enumerate(self.free[room]):
                if not (sources & source or held & copies):
                    self._take(room, at)
                    self._keep(room - tokens, number, sources | source, held | copies)
                    return number, self.capacity - room
            wider >>= step + 1
            room += 1
        self.count += 1
        self._keep(self.capacity - tokens, self.count - 1, source, copies)
        return self.count - 1, 0

    def _take(self, room: int, at: int) -> None:
        bins = self.free[room]
        bins[at] = bins[-1]
        bins.pop()
        if not bins:
            self.sizes &= ~(1 << room)

    def _keep(self, room: int, *one: int) -> None:
        if room:
            self.free[room].append(one)
            self.sizes |= 1 << room


def pack_items(doc_ids: list, tokens: list[int], sources: list, copies: list, capacity: int) -> list[tuple]:
    """Rows of ``doc_id, piece, token_start, tokens, sequence, offset`` for the items of one group."""
    bins = Bins(capacity)
    rows, rests = [], []
    for i, (doc, n) in enumerate(zip(doc_ids, tokens)):
        if not n:
            rows.append((doc, 0, 0, 0, None, None))
        for piece in range(n // capacity):
            rows.append((doc, piece, piece * capacity, capacity, *bins.add(capacity, 0, 0)))
        if n % capacity:
            rests.append((-(n % capacity), i))
    bits: dict = {None: 0}
    for size, i in sorted(rests):
        n = tokens[i]
        source, same = (bits.setdefault((kind, value), 1 << len(bits)) if value is not None else 0
                        for kind, value in (("source", sources[i]), ("copy", copies[i])))
        rows.append((doc_ids[i], n // capacity, n + size, -size, *bins.add(-size, source, same)))
    return rows


def pack(docs: DataFrame, tokens: Column, copy_of: Column, capacity: int = 2048,
         group_rows: int = 4096) -> DataFrame:
    """Lay out all documents in sequences of ``capacity`` tokens.

    ``tokens`` is a document's length and ``copy_of`` a value that its copies share. A document longer
    than a sequence is cut into full sequences and a rest. Returns one row for each piece: ``doc_id``,
    ``piece``, ``token_start``, ``tokens``, ``sequence`` and ``offset`` in it. A document without tokens has
    one row with a null sequence. A null source or ``copy_of`` conflicts with nothing, and rows that repeat
    a document are copies of it.

    Documents are dealt at random into groups of about ``group_rows``, and each group is packed by one
    task, so memory stays the same at any size; a group leaves its last sequences partly empty.
    """
    groups = max(1, -(-docs.count() // group_rows))
    items = docs.select(F.col("doc_id").cast("bigint"), tokens.alias("tokens"),
                        F.xxhash64(F.col("source").cast("string")).alias("source"),
                        F.col("source").isNull().alias("no_source"), copy_of.alias("copy_of"))
    items = items.withColumn("group", F.pmod(F.xxhash64("doc_id", "copy_of"), F.lit(groups)))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("copy_of", "ascending")])
        ids, lengths, sources, unknown, copies, number = (
            group.column(c).to_pylist() for c in ("doc_id", "tokens", "source", "no_source", "copy_of", "group"))
        sources = [None if no else s for s, no in zip(sources, unknown)]
        rows = pack_items(ids, lengths, sources, copies, capacity)
        columns = [list(c) for c in zip(*rows)]
        columns[4] = [None if s is None else (number[0] << 32) + s for s in columns[4]]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        ["doc_id", "piece", "token_start", "tokens", "sequence", "offset"])

    return items.groupBy("group").applyInArrow(run, LAYOUT)
