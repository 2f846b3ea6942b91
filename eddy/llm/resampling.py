"""Draw documents whose word pairs resemble a target text, by importance weights.

Words and pairs of words are hashed into buckets. A bucket gains by being more frequent in
the target than in all documents, and a document weighs as much as its features gain on
average. The words of a slice of text form an Aho-Corasick automaton; each carries its CRC
and its length, and one scan emits them in order. The CRC of a pair follows from those of
its two words, so that no pair is ever spelled out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.batches import text_slices
from eddy.llm.storage import stored

BUCKETS = 10_000
_SLICE_BYTES = 4 << 20
# Digits, a to z and all bytes outside ASCII are parts of words; everything else separates them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
# A longer word would take as many nodes of the automaton as it has letters.
_LONG_WORD = re.compile(rb"[^ ]{65,}")
_LENGTH_BITS = 31


def _byte_steps() -> np.ndarray:
    """Tables that carry a CRC over 2**k zero bytes: by ``k``, place of the byte in the CRC, and its value."""
    values = np.arange(256, dtype=np.uint32)
    after = values.copy()
    for _ in range(8):
        after = np.where(after & 1, (after >> 1) ^ np.uint32(0xEDB88320), after >> 1)
    step = np.stack([after, *(values << np.uint32(shift) for shift in (0, 8, 16))])
    steps = [step]
    for _ in range(_LENGTH_BITS - 1):
        step = _carried(step, step)
        steps.append(step)
    return np.stack(steps)


def _carried(crcs: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


_STEPS = _byte_steps()


def joined_crcs(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of each left string followed by the right one."""
    left = left.copy()
    for k in range(int(right_bytes.max(initial=0)).bit_length()):
        far = np.flatnonzero(right_bytes >> k & 1)
        left[far] = _carried(left[far], _STEPS[k])
    return left ^ right


class Features(NamedTuple):
    """The text and the CRC-32 of every word and of every two neighbouring words, and the words of each text."""

    owner: np.ndarray
    crc: np.ndarray
    words: np.ndarray


def features(texts: list[str | None]) -> Features:
    """Words and pairs of words of whole texts; a pair is joined by one space. Case counts only outside A to Z."""
    flat = [(text or "").encode().translate(_LETTERS) for text in texts]
    ends = np.cumsum([len(text) + 1 for text in flat])
    joined = b" " + b" ".join(flat) + b" "
    payload = {word: crc32(word) << _LENGTH_BITS | len(word) for word in set(joined.split())}
    long_words = {word for word in payload if len(word) > 64}
    if long_words:
        # A short name with a letter that no word has stands for each of them; blanks keep all places as they are.
        names = {word: b"\x01%d" % i for i, word in enumerate(long_words)}
        joined = _LONG_WORD.sub(lambda m: names[m[0]].ljust(len(m[0])), joined)
        payload |= {names[word]: payload.pop(word) for word in long_words}
    if not payload:
        return Features(np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(len(texts), np.int64))
    known = ahocorasick.Automaton()
    for word, value in payload.items():
        known.add_word(f" {word.decode('latin-1')} ", value)
    known.make_automaton()
    found = np.fromiter(known.iter(joined.decode("latin-1")), np.dtype([("end", np.int64), ("value", np.int64)]))
    crc = (found["value"] >> _LENGTH_BITS).astype(np.uint32)
    length = found["value"] & (1 << _LENGTH_BITS) - 1
    # A match ends with the blank after its word, which for a text's last word is the one after the text.
    owner = np.searchsorted(ends, found["end"])
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    spaced = joined_crcs(crc[second - 1], np.full(len(second), crc32(b" "), np.uint32), np.ones(len(second), np.int64))
    pairs = joined_crcs(spaced, crc[second], length[second])
    return Features(np.concatenate([owner, owner[second]]), np.concatenate([crc, pairs]),
                    np.bincount(owner, minlength=len(texts)))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task counts its own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                total += np.bincount(features(part.column("text").to_pylist()).crc % buckets, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    size = len(source)
    return np.floor(1000 * np.log((target + 1.0) * (source.sum() + size) / ((source + 1.0) * (target.sum() + size)))) \
        .astype(np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``words``, ``n_features`` and ``weight``, the mean gain of a text's features rounded down (none: 0)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                owner, crc, words = features(part.column("text").to_pylist())
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, gains[crc % len(gains)])
                count = words + np.maximum(words - 1, 0)
                yield pa.record_batch([part.column("doc_id"), pa.array(words), pa.array(count),
                                       pa.array(total // np.maximum(count, 1))], ["doc_id", "words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(weigh, "doc_id bigint, words bigint, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn by the hash of seed and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32)))).cast("bigint")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, without replacement, by importance.

    Both tables need ``text``, ``docs`` also ``doc_id``. Returns one row for each row of ``docs``: ``doc_id``,
    ``n_features``, ``weight``, ``score`` (the weight with noise, which makes the largest scores a weighted
    draw) and ``rank`` from 1 in order of score, ties by ``doc_id``; null for what is not drawn. Null and empty
    texts have no features and weight 0. Copies of a document are drawn each for itself.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weights(docs, gains).withColumn("score", F.col("weight") + _noise(seed)))
    return _ranked(scored, percent, least_words)


def _ranked(scored: DataFrame, percent: int, least_words: int, block_bits: int = 20) -> DataFrame:
    """Number the highest scores. No task sorts more than the documents of one score and one range of ids."""
    columns = ["doc_id", "n_features", "weight", "score"]
    fits = F.col("words") >= least_words
    # Rows without an id come first in order, so their range does too.
    block = F.coalesce(F.shiftright("doc_id", block_bits), F.lit(-1 << 62))
    ranked = scored.where(fits).withColumn("block", block)
    drawn = ranked.count() * percent // 100
    blocks = ranked.groupBy("score", "block").agg(F.count("*").alias("rows"))
    # One row for each different score, of which there are no more when documents are.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = blocks.groupBy("score").agg(F.sum("rows").alias("level")) \
        .select("score", F.coalesce(F.sum("level").over(higher), F.lit(0)).alias("above"))
    lower = Window.partitionBy("score").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("score", "block", F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("before")) \
        .join(levels, "score")
    inside = F.row_number().over(Window.partitionBy("score", "block").orderBy("doc_id", "n_features", "weight"))
    ranked = ranked.withColumn("inside", inside).join(before, ["score", "block"]) \
        .withColumn("rank", F.col("above") + F.col("before") + F.col("inside"))
    ranked = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~fits).select(*columns, F.lit(None).cast("bigint").alias("rank")))
