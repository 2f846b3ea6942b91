"""SentencePiece encoding and decoding in numpy, for whole batches of texts.

Texts are cut where no piece of the model spans two neighbouring characters, and each
distinct fragment is encoded once. Fragments of equal length advance together: the hash
of every substring that ends at a position is looked up among the sorted hashes of the
pieces, and the best last piece and its start are kept for each position.

Unigram models take the segmentation with the largest sum of scores. Byte-pair models
merge in a fixed order instead, so a sum of scores does not give their result. But the last
piece of a prefix is always the one that merging leaves apart from the piece before it,
and that can be told from the two pieces alone. The search then keeps this piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import text_slices

SPACE = "▁"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEVER = np.int64(1 << 40)
_CACHE = 1 << 20


class Fields(NamedTuple):
    """What is used of a model file beyond its pieces."""

    byte_pair: bool
    dummy_prefix: bool
    identity: bool


def _fields(model: bytes) -> Fields:
    """Read the model type and the normaliser's rules from the serialised protocol buffer."""
    def walk(data: bytes) -> dict[int, list]:
        found, at = {}, 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                byte = data[at]
                at += 1
                value |= (byte & 127) << shift
                shift += 7
                if byte < 128:
                    return value

        while at < len(data):
            tag = number()
            if tag & 7 == 0:
                value = number()
            else:
                size = {1: 8, 5: 4}.get(tag & 7) or number()
                value, at = data[at:at + size], at + size
            found.setdefault(tag >> 3, []).append(value)
        return found

    top = walk(model)
    trainer, rules = walk(top.get(2, [b""])[0]), walk(top.get(3, [b""])[0])
    kind = trainer.get(3, [1])[0]
    if kind not in (1, 2):
        raise ValueError("only unigram and byte-pair models can be read")
    return Fields(kind == 2, bool(rules.get(3, [1])[0]),
                  not rules.get(2, [b""])[0] and not rules.get(4, [1])[0] and bool(rules.get(5, [1])[0]))


def _hash(text: str) -> np.uint64:
    value = 0
    for letter in reversed(text):
        value = value * int(_PRIME) + ord(letter) + 1
    return np.uint64(value % (1 << 64))


def _power(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))


class Pieces:
    """A model's pieces as arrays; build it once on the driver, it travels with the job."""

    def __init__(self, path: str | None = None, model: bytes | None = None):
        """Read a model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
        if model is None:
            with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
                model = file.read()
        fields = _fields(model)
        if not fields.identity:
            raise ValueError("the model rewrites texts before encoding, which is not supported")
        self.byte_pair, self.dummy_prefix = fields.byte_pair, fields.dummy_prefix
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = known.get_piece_size()
        self.names = names = [known.id_to_piece(i) for i in range(size)]
        special = np.array([known.is_control(i) or known.is_unknown(i) or known.is_byte(i) or known.is_unused(i)
                            for i in range(size)])
        self.unknown = known.unk_id()
        self.bytes = np.array([known.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.has_bytes = all(known.is_byte(int(i)) for i in self.bytes)
        self.scores = np.array([known.get_score(i) for i in range(size)])
        normal = np.flatnonzero(~special)
        self.lengths = np.array([len(n) for n in names])
        self.longest = int(self.lengths[normal].max())
        self.hash_of = np.array([_hash(n) for n in names], np.uint64)
        order = normal[np.argsort(self.hash_of[normal])]
        self.keys, self.ids = self.hash_of[order], order.astype(np.int32)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.keys >> np.uint64(42)).astype(np.int64)] = True
        # Characters of pieces are numbered from 1, and ``joined`` tells which of them stand side by side in a piece.
        letters = sorted({c for i in normal for c in names[i]})
        self.class_of = np.zeros(0x110000, np.uint16)
        self.class_of[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1,) * 2, bool)
        for i in normal:
            inside = self.class_of[[ord(c) for c in names[i]]]
            self.joined[inside[:-1], inside[1:]] = True
        self.single = self._find(np.array([_hash(c) for c in letters], np.uint64))
        if (self.single < 0).any():
            raise ValueError("a character of a piece is no piece itself")
        texts = [b"" if known.is_control(i) else bytes([int(n[3:5], 16)]) if known.is_byte(i)
                 else " ⁇ ".encode() if i == self.unknown else n.replace(SPACE, " ").encode()
                 for i, n in enumerate(names)]
        self.text_ends = np.cumsum([0, *map(len, texts)])
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.recent = None
        self.spaces = max((len(names[i]) for i in normal if not names[i].strip(SPACE)), default=1)
        steps = range(self.longest + 1)
        self.powers = np.array([pow(int(_PRIME), i, 1 << 64) for i in steps], np.uint64)
        self.inverses = np.array([pow(int(_INVERSE), i, 1 << 64) for i in steps], np.uint64)
        if self.byte_pair:
            self._learn_merges(normal)
        del self.names

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        likely = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.searchsorted(self.keys, hashes[likely]).clip(max=len(self.keys) - 1)
        hit = self.keys[at] == hashes[likely]
        found[likely[hit]] = self.ids[at[hit]]
        return found

    def _learn_merges(self, normal: np.ndarray) -> None:
        """Find the two pieces that each piece is merged from last; pieces that no merge makes are dropped."""
        # Pieces of spaces only all have one score: shorter ones are merged first.
        order = np.lexsort([self.lengths[normal], -self.scores[normal]])
        self.rank = np.full(len(self.scores), _NEVER)
        self.rank[normal[order]] = np.arange(len(normal))
        self.rank[normal[self.lengths[normal] == 1]] = -1
        self.left, self.right = np.full((2, len(self.scores)), -1, np.int32)
        for length in range(2, self.longest + 1):
            whole = normal[self.lengths[normal] == length]
            prefix = np.zeros((len(whole), length + 1), np.uint64)
            codes = np.array([[ord(c) + 1 for c in self.names[i]] for i in whole], np.uint64).reshape(-1, length)
            np.cumsum(codes * self.powers[:length], axis=1, out=prefix[:, 1:])
            for cut in range(1, length):
                head = self._find(prefix[:, cut])
                tail = self._find((prefix[:, length] - prefix[:, cut]) * self.inverses[cut])
                fits = np.flatnonzero((head >= 0) & (tail >= 0) & (self.left[whole] < 0))
                rank = self.rank[whole[fits]]
                fits = fits[(self.rank[head[fits]] < rank) & (self.rank[tail[fits]] < rank)]
                fits = fits[self._apart(head[fits], tail[fits], self.rank[whole[fits]])]
                self.left[whole[fits]], self.right[whole[fits]] = head[fits], tail[fits]
        lost = np.isin(self.ids, normal[(self.lengths[normal] > 1) & (self.left[normal] < 0)])
        self.keys, self.ids = self.keys[~lost], self.ids[~lost]

    def _apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``a`` and ``b`` side by side, up to the merge of rank ``until``.

        Merges run in order of rank. This goes back through the merges that made the two pieces, the latest
        first: had the parts at the border a merge of their own that came earlier, they would not be apart.
        """
        apart = np.ones(len(a), bool)
        row, a_gone, b_gone = np.arange(len(a)), until.copy(), until.copy()
        while len(row):
            both = self._find(self.hash_of[a] + self.hash_of[b] * self.powers[self.lengths[a]])
            merge = np.where(both >= 0, self.rank[both], _NEVER)
            # Of two merges of one rank the left one comes first.
            crossed = (merge < a_gone) & (merge <= b_gone)
            apart[row[crossed]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            on = ~crossed & ((a_rank >= 0) | (b_rank >= 0))
            row, a, b, a_gone, b_gone, a_rank, b_rank = (
                x[on] for x in (row, a, b, a_gone, b_gone, a_rank, b_rank))
            back = a_rank > b_rank
            a_gone, b_gone = np.where(back, a_rank, a_gone), np.where(back, b_gone, b_rank)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
        return apart

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_apart`` to the end of all merges, with the answers for recent pairs remembered."""
        if self.recent is None:
            self.recent = np.full(_CACHE, -1), np.zeros(_CACHE, bool)
        pairs, answers = self.recent
        pair = a.astype(np.int64) * len(self.scores) + b
        slot = (pair.view(np.uint64) * _PRIME >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(pairs[slot] != pair)
        result = answers[slot]
        if len(new):
            _, once, back = np.unique(pair[new], return_index=True, return_inverse=True)
            once = new[once]
            fresh = self._apart(a[once], b[once], np.full(len(once), _NEVER))
            result[new] = fresh[back]
            pairs[slot[once]] = pair[once]
            # Two new pairs may want one slot: only the one that got it may answer from it.
            mine = pairs[slot[once]] == pair[once]
            answers[slot[once[mine]]] = fresh[mine]
        return result

    def _best(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For fragments of one length: the last piece of the best segmentation of each prefix, and its start."""
        rows, length = codes.shape
        sums = np.zeros((length + 1, rows), np.uint64)
        for i in range(length):
            sums[i + 1] = sums[i] + (codes[:, i].astype(np.uint64) + np.uint64(1)) * _power(_PRIME, i)
        last, start = np.full((length + 1, rows), -1, np.int32), np.zeros((length + 1, rows), np.int32)
        score = np.full((length + 1, rows), -np.inf)
        score[0] = 0
        for end in range(1, length + 1):
            open_ = np.arange(rows)
            for begin in range(max(0, end - self.longest), end):
                piece = self._find((sums[end, open_] - sums[begin, open_]) * _power(_INVERSE, begin))
                hit = np.flatnonzero(piece >= 0)
                row, piece = open_[hit], piece[hit]
                if self.byte_pair:
                    if begin:
                        fits = self._follows(last[begin, row], piece)
                        row, piece, hit = row[fits], piece[fits], hit[fits]
                    open_ = np.delete(open_, hit)
                else:
                    total = score[begin, row] + self.scores[piece]
                    better = total > score[end, row]
                    row, piece = row[better], piece[better]
                    score[end, row] = total[better]
                last[end, row], start[end, row] = piece, begin
        return last, start

    def _fragment_ids(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of fragments of one length, one after another, and how many each has."""
        if codes.shape[1] == 1:
            classes = self.class_of[codes[:, 0]]
            if (classes > 0).all():
                return self.single[classes - 1], np.ones(len(codes), np.int64)
            parts = [self.single[k - 1:k] if k else self._spelled(c) for k, c in zip(classes, codes[:, 0])]
            return np.concatenate(parts), np.array([len(p) for p in parts])
        last, start = self._best(codes)
        at, columns = np.full(len(codes), codes.shape[1]), []
        row = np.arange(len(codes))
        while at.any():
            columns.append(np.where(at > 0, last[at, row], -1))
            at = np.where(at > 0, start[at, row], 0)
        found = np.stack(columns[::-1], axis=1)
        return found[found >= 0], (found >= 0).sum(axis=1)

    def _spelled(self, code: int) -> np.ndarray:
        if not self.has_bytes:
            return np.array([self.unknown], np.int32)
        return self.bytes[list(chr(code).encode("utf-8", "replace"))]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of each text; null and empty texts have none."""
        lead = SPACE if self.dummy_prefix else ""
        spaced = [lead + text.replace(" ", SPACE) if text else "" for text in texts]
        codes = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32)
        edges = np.cumsum([0, *map(len, spaced)])
        if not len(codes):
            return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array([], pa.int32()))
        classes = self.class_of[codes]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.joined[classes[:-1], classes[1:]]
        cut[edges] = True
        if self.byte_pair:
            # Spaces merge from the left as far as a piece goes, whatever follows them.
            space = np.concatenate([codes == ord(SPACE), [False]])
            run = np.arange(len(space)) - np.maximum.accumulate(
                np.where(space & ~np.concatenate([[False], space[:-1]]) | cut & space, np.arange(len(space)), 0))
            cut |= space & (run > 0) & (run % self.spaces == 0)
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts)
        starts = starts[:-1]
        counts, values = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        pool, size = [], 0
        for length in np.unique(lengths):
            mine = np.flatnonzero(lengths == length)
            shape = codes[starts[mine][:, None] + np.arange(length)]
            key = np.zeros(len(mine), np.uint64)
            for column in shape.T:
                key = (key ^ (key >> np.uint64(29))) * _PRIME + column
            _, once, back = np.unique(key, return_index=True, return_inverse=True)
            for low in range(0, len(once), 1 << 16):
                found, each = self._fragment_ids(shape[once[low:low + (1 << 16)]])
                inside = (back >= low) & (back < low + (1 << 16))
                counts[mine[inside]] = each[back[inside] - low]
                values[mine[inside]] = (size + np.cumsum(each) - each)[back[inside] - low]
                pool.append(found)
                size += len(found)
        ends = np.cumsum(counts)
        where = np.arange(ends[-1]) + np.repeat(values - ends + counts, counts)
        text_ends = np.concatenate([[0], ends])[np.searchsorted(starts, edges)]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(np.concatenate(pool)[where], pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that are no valid UTF-8 become U+FFFD, a null list an empty text."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        each = ids.values.to_numpy()[offsets[0]:offsets[-1]]
        sizes = np.diff(self.text_ends)[each]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.text_ends[each] - ends + sizes, sizes)
        data = self.text_bytes[where].tobytes()
        edges = np.concatenate([[0], ends])[offsets - offsets[0]]
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges.tolist(), edges[1:].tolist())]
        return [text[1:] if self.dummy_prefix and text[:1] == " " else text for text in texts]


def encoded_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """The piece ids of every text, decoded again as a check.

    Returns ``doc_id``, ``ids``, ``n_ids`` and ``round_trip``, which is false where decoding does not give the text
    back: a model may spell a character it does not know, or use its mark for spaces in the text itself. Null and
    empty texts have no ids; every input row has a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Larger slices repeat more of their fragments.
            for part in text_slices(batch, "text", 4 << 20):
                texts = part.column("text").to_pylist()
                ids = pieces.encode(texts)
                same = [a == (b or "") for a, b in zip(pieces.decode(ids), texts)]
                yield pa.record_batch([part.column("doc_id"), ids, pc.list_value_length(ids), pa.array(same)],
                                      ["doc_id", "ids", "n_ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id bigint, ids array<int>, n_ids int, round_trip boolean")
