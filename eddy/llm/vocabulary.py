"""Read byte-pair vocabularies stored as tiktoken rank files."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from eddy.llm.batches import text_slices

# How texts are cut before merging, as the makers of these vocabularies publish it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pairs(path: str | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.

    The file is read where this is called, on the driver, and travels to the executors with the job.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenCounts:
    """Counts the tokens of whole texts, and encodes each different word once for all texts of a call.

    A space begins a new token, so the words of a text add up. Only the vocabulary's tokens with a space further
    in (they are white space) could join two words; texts that hold the bytes of one are encoded whole.
    At most ``limit`` words are encoded at once.
    """

    def __init__(self, encoding: tiktoken.Encoding, limit: int = 100_000):
        self.encoding, self.limit = encoding, limit
        tokens = encoding.token_byte_values()
        self.begins_word = np.zeros(encoding.n_vocab, bool)
        self.begins_word[[encoding.encode_single_token(t) for t in tokens if t.startswith(b" ")]] = True
        self.joining: list[bytes] = []
        for token in sorted((t for t in tokens if b" " in t[1:]), key=len):
            if not any(t in token for t in self.joining):
                self.joining.append(token)

    def of(self, text: str) -> int:
        """How many tokens the whole text has."""
        return int(self.of_each(pa.array([text], pa.string()))[0])

    def of_each(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return np.zeros(0, np.int64)
        whole = np.zeros(len(texts), bool)
        for token in self.joining:
            whole |= pc.match_substring(texts.cast(pa.binary()), token).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        counts[whole] = self._one_by_one(texts.filter(pa.array(whole)))
        if not whole.all():
            counts[~whole] = self._by_words(texts.filter(pa.array(~whole)))
        return counts

    def _one_by_one(self, texts: pa.Array, before: str = "") -> list[int]:
        return [len(self.encoding.encode_ordinary(before + text)) for text in texts.to_pylist()]

    def _by_words(self, texts: pa.Array) -> np.ndarray:
        split = pc.split_pattern(texts, " ")
        words, first = split.flatten(), split.offsets.to_numpy()[:-1]
        spaced = np.ones(len(words), bool)
        spaced[first] = False
        coded = words.filter(pa.array(spaced)).dictionary_encode()
        counts = np.zeros(len(words), np.int64)
        counts[first] = self._one_by_one(words.take(pa.array(first)))
        counts[spaced] = self._after_spaces(coded.dictionary)[coded.indices.to_numpy()]
        return np.add.reduceat(counts, first)

    def _after_spaces(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word with a space before it."""
        counts = [np.zeros(0, np.int64)]
        edges = pa.array([*range(0, len(words), self.limit), len(words)], pa.int32())
        for i, line in enumerate(pc.binary_join(pa.ListArray.from_arrays(edges, words), " ").to_pylist()):
            if any(token in f" {line}".encode() for token in self.joining):
                counts.append(np.array(self._one_by_one(words.slice(i * self.limit, self.limit), " "), np.int64))
            else:
                ids = np.array(self.encoding.encode_ordinary(f" {line}"), np.int64)
                counts.append(np.diff(np.flatnonzero(self.begins_word[ids]), append=len(ids)))
        return np.concatenate(counts)


def token_count(text: Column, encoding: tiktoken.Encoding) -> Column:
    """The number of tokens of the whole text; null counts as empty."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = TokenCounts(encoding)
        for texts in batches:
            parts = text_slices(pa.record_batch([texts], ["text"]), "text", max_bytes=4 << 20)
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counts.of_each(p.column(0)) for p in parts)]))

    return count(text.cast("string"))
