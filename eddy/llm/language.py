"""Language identification with high-dimensional random vectors.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters are
bound into one vector: the first is rotated twice, the second once, and the three are
multiplied. A text is the sum of its three-letter vectors, a language the mean
direction of its texts, and a text gets the language at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import text_slices

UNDETERMINED = "und"
_SYMBOLS = 162
_BLOCK = 2048
# Texts scored together: their counts of one block of n-grams take up to 4 MB.
_TEXT_BYTES, _TEXTS = 1 << 18, 256


class Profiles(NamedTuple):
    """Languages in alphabetical order and one unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


class Letters(NamedTuple):
    """The symbol of every code point, 0 for what is no letter, and the random vector of every symbol."""

    symbols: np.ndarray
    vectors: np.ndarray


def letters(size: int) -> Letters:
    """The same letters and vectors on every run; both cases of a letter share a symbol."""
    symbols = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            # No two letters of the Latin-1 range fall together under this remainder.
            symbols[point] = ord(letter.lower()[0]) % (_SYMBOLS - 1) + 1
    return Letters(symbols, np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (_SYMBOLS, size)))


def _bound(grams: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    first, rest = np.divmod(grams, _SYMBOLS * _SYMBOLS)
    second, third = np.divmod(rest, _SYMBOLS)
    return np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]


def text_vectors(texts: pa.Array, known: Letters) -> np.ndarray:
    """The unit vector of each text, all zero if it has no letter. Runs of other characters count as one gap."""
    values = [text or "" for text in texts.to_pylist()]
    joined = " " + "  ".join(values) + " "
    symbols = known.symbols[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    lengths = np.array([len(text) + 2 for text in values])
    owner = np.repeat(np.arange(len(values)), lengths)
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols, owner = symbols[kept], owner[kept]
    grams = symbols[:-2] * _SYMBOLS * _SYMBOLS + symbols[1:-1] * _SYMBOLS + symbols[2:]
    # The letter in the middle owns the three; without one there the three span a gap.
    own, middle = owner[1:-1], symbols[1:-1] > 0
    grams, own = grams[middle], own[middle]
    present = np.flatnonzero(np.bincount(grams, minlength=1))
    place = np.zeros(present[-1] + 1 if len(present) else 1, np.int64)
    place[present] = np.arange(len(present))
    column = place[grams]
    total = np.zeros((len(values), known.vectors.shape[1]), np.float32)
    for low in range(0, len(present), _BLOCK):
        width = min(_BLOCK, len(present) - low)
        inside = (column >= low) & (column < low + width)
        counts = np.bincount(own[inside] * width + column[inside] - low, minlength=len(values) * width)
        total += counts.reshape(len(values), width).astype(np.float32) \
            @ _bound(present[low:low + width], known.vectors).astype(np.float32)
    norms = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, norms, out=total, where=norms > 0)


def learn_profiles(docs: DataFrame, size: int = 1024, texts_per_language: int = 2000) -> Profiles:
    """Learn a vector for each value of ``lang`` from about ``texts_per_language`` of its texts.

    The sample is drawn by a hash of ``doc_id``, so it is the same on every run; a language with
    fewer texts is learned from all of them. Rows with a null text, language or ``doc_id`` teach nothing.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null") \
        .select(F.col("lang").cast("string"), "doc_id", F.col("text").cast("string"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Profiles([], np.zeros((0, size), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, texts_per_language / n))])[F.col("lang")]
    known = letters(size)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _TEXT_BYTES, _TEXTS):
                vectors = text_vectors(part.column("text"), known)
                langs, which = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
                sums = np.zeros((len(langs), size))
                np.add.at(sums, which, vectors)
                yield pa.record_batch([pa.array(langs, pa.string()), pa.array(list(sums))], ["lang", "vector"])

    sums = drawn.mapInArrow(run, "lang string, vector array<double>") \
        .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect()
    languages = sorted({r["lang"] for r in sums})
    vectors = np.zeros((len(languages), size))
    for r in sums:
        vectors[languages.index(r["lang"]), r["pos"]] = r["value"]
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles(languages, np.divide(vectors, norms, out=vectors, where=norms > 0).astype(np.float32))


def language_of(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` of a text, as a struct.

    ``score`` is the cosine with the language's vector, from 0 to 1. A null text, a text without a letter
    and any text when no language was learned get ``und`` and 0. Equal cosines go to the first language
    in the alphabet.
    """
    languages, vectors = profiles
    known = letters(vectors.shape[1])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(pa.record_batch([texts], ["text"]), "text", _TEXT_BYTES, _TEXTS):
            found = text_vectors(part.column(0), known)
            lettered = found.any(axis=1)
            if not languages:
                lettered[:] = False
            cosines = found @ vectors.T if languages else np.zeros((len(found), 1))
            best = cosines.argmax(axis=1)
            names += [languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, cosines.max(axis=1), 0).clip(0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                          ["lang_pred", "score"])

    return predict(text.cast("string"))
