"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by Hamming distance.

Fingerprints that differ in at most ``max_bits`` bits agree on whole blocks of bits,
so only fingerprints that share blocks meet. Where they meet, each has its distances
to fixed reference fingerprints in a table. By the triangle inequality, two
fingerprints within ``max_bits`` differ by no more than that in every column, which
discards most pairs; the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import text_slices, utf8, word_bounds
from eddy.llm.components import components
from eddy.llm.meetings import in_cells, map_cells
from eddy.llm.storage import stored
from eddy.llm.unions import roots, unite

REFERENCES = np.random.default_rng(64).integers(0, 2**64, 12, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The signed 64-bit fingerprint of each text; 0 where it has no word."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out.view(np.int64)
    # Keep the words and one separator after each, so that a shingle is one slice.
    word = (data != 32) & ((data < 9) | (data > 13))
    keep = word.copy()
    keep[1:] |= word[:-1]
    flat = _LOWER[data[keep]].tobytes()
    at, sizes = np.cumsum(keep)[starts] - 1, ends - starts
    per_text = np.diff(first)
    shingles = np.where(per_text > 0, np.maximum(per_text - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
    end = np.minimum(begin + words, first[owner + 1]) - 1
    # Bit 16 * i + k of a hash is counted in votes[:, i, k]. Four such bits at a time are added up in the
    # 16-bit fields of one integer, which hold the sums of up to 65535 hashes.
    votes = np.zeros((len(texts), 4, 16), np.int64)
    digest, most = xxhash.xxh64_intdigest, (1 << 16) - 1
    for low in range(0, len(owner), most):
        part = slice(low, low + most)
        spans = zip(at[begin[part]].tolist(), (at[end[part]] + sizes[end[part]]).tolist())
        hashes = np.array([digest(flat[a:b], 42) for a, b in spans], np.uint64)
        mine = owner[part]
        edges = np.flatnonzero(np.diff(mine, prepend=-1))
        for k in range(16):
            sums = np.add.reduceat(hashes >> np.uint64(k) & np.uint64(0x0001000100010001), edges)
            votes[mine[edges], :, k] += sums.view(np.uint16).reshape(-1, 4)
    majority = (2 * votes.reshape(-1, 64) > shingles[:, None]).astype(np.uint8)
    out = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out.view(np.int64)


def fingerprint_table(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (BIGINT bits) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(fingerprints(part.column("text"), words))],
                                      ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id bigint, fingerprint bigint")


def block_keys(fingerprint: Column, max_bits: int, shared: int = 2) -> Column:
    """One key for each choice of ``shared`` blocks out of ``max_bits + shared``.

    With at most ``max_bits`` differing bits, at least ``shared`` of the blocks are equal.
    """
    cuts = [64 * i // (max_bits + shared) for i in range(max_bits + shared + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    chosen = [sum(c) for c in combinations(masks, shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m).cast("bigint")))
                     for i, m in enumerate(signed)])


def close_links(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links that join all fingerprints of a cell within ``max_bits`` of each other, one per row at most."""
    cell, ids, prints, side = (table.column(c).to_numpy() for c in ("cell", "first_doc", "fingerprint", "side"))
    prints = prints.view(np.uint64)
    distances = np.bitwise_count(prints[None, :] ^ REFERENCES[:, None]).astype(np.int8)
    stops = np.searchsorted(cell, cell, "right")
    labels = np.arange(len(cell))
    a, step = np.arange(len(cell)), 1
    while True:
        a = a[a + step < stops[a]]
        if not len(a):
            break
        left = a[(side[a] == 0) | (side[a] != side[a + step])]
        for column in distances:
            left = left[np.abs(column[left] - column[left + step]) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        unite(labels, left, left + step)
        step += 1
    top = roots(labels, np.arange(len(cell)))
    linked = np.flatnonzero(top != np.arange(len(cell)))
    return pa.record_batch([pa.array(ids[linked]), pa.array(ids[top[linked]])], ["a", "b"])


def simhash_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked.

    Texts are compared in lower-case ASCII, as shingles of ``words`` words (the whole
    text if it has fewer). Fingerprints link when at most ``max_bits`` bits differ, and
    groups follow links through any number of documents. Null and empty texts have
    fingerprint 0, linked like any other. Returns ``doc_id``, ``fingerprint`` (BIGINT bits) and
    ``component_id`` (the smallest ``doc_id`` of the group), one row per input row;
    a null ``doc_id`` names no group by itself. Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprint_table(docs, words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    keyed = distinct.where("first_doc is not null") \
        .select("first_doc", "fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    links = map_cells(in_cells(keyed, "key", "first_doc"), lambda t: close_links(t, max_bits), "a bigint, b bigint")
    named = distinct.join(components(links), F.col("first_doc") == F.col("node"), "left") \
        .select("fingerprint", F.coalesce("root", "first_doc").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
