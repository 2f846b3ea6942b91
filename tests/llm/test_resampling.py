"""Importance resampling against a direct version. All texts are made up."""

import hashlib
import math
import random
import re
from zlib import crc32

from eddy.llm.resampling import features, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score string, block int, rank int, words array<int>"


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def test_features_of_odd_texts():
    texts = ["Hello world hello  World", None, "", "é ü,ß x" * 3, "a" * 70 + " b " + "a" * 70 + " z", "w" * 300_000, "...",
             "x\x01y 0z", "\x010 a", "Ä ä", "end"]
    found = features(texts)
    for i, text in enumerate(texts):
        expected, words = _features(text)
        assert sorted(found.crc[found.owner == i].tolist()) == sorted(crc32(f.encode()) for f in expected)
        assert found.words[i] == words


def _expected(docs, target, percent, least_words, seed):
    counts = [[0] * 10_000 for _ in range(2)]
    for count, texts in zip(counts, ([t for _, t in docs], target)):
        for text in texts:
            for feature in _features(text)[0]:
                count[crc32(feature.encode()) % 10_000] += 1
    size, of_target = (sum(c) + 10_000 for c in counts)
    gain = [math.floor(1000 * math.log((t + 1) * size / ((s + 1) * of_target))) for s, t in zip(*counts)]
    rows = []
    for doc_id, text in docs:
        found, words = _features(text)
        weight = sum(gain[crc32(f.encode()) % 10_000] for f in found) // max(1, len(found))
        name = f"{seed}:{'' if doc_id is None else doc_id}"
        draw = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, words])
    fits = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1]))
    for i, row in enumerate(fits[:len(fits) * percent // 100]):
        row[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_draw_equals_direct_version(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)] + ["Größe", "a-b", "漢字"]
    docs = [(i * 300_000, " ".join(rng.choices(words, k=rng.choice([0, 3, 8, 40])))) for i in range(200)]
    docs += [(None, "a b c d e f g h"), (None, None), (7, None), (8, "..."), *docs[:5]]
    target = [" ".join(rng.choices(words[:10], k=30)) for _ in range(5)] + [None, ""]
    table = spark.createDataFrame([(*d, "x", 1, 2, [3]) for d in docs], SCHEMA).repartition(3)
    found = resampled(table, spark.createDataFrame([(t,) for t in target], "text string"), 40, 5, 3)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, target, 40, 5, 3)


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resampled(docs, target).collect() == []
    one = spark.createDataFrame([(1, "a b c", "", 0, 0, [])], SCHEMA)
    assert resampled(one, target, percent=100, least_words=1).first()["rank"] == 1
