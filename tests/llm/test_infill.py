"""Fill-in-the-middle texts against a direct version, and back. All texts are made up."""

import hashlib
import re
from collections import Counter

import pytest

from eddy.llm.infill import Choice, rearranged_pieces, restored_pieces, text_digests

SCHEMA = "doc_id bigint, text string, key int, place int, part string"
TEXTS = ["one\ntwo\nthree\n", "no line end", "\n\n\n", "", None, "a <P> mark\nin it", "é\n漢字\n\U0001f600", "x" * 50_000,
         "".join(f"line {i}\n" for i in range(20_000)), " \r\n\t"]


def _expected(doc_id, text, choice):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{choice.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= choice.rearranged:
        return len(units), "plain", None, None, text
    if h[3] % 100 < choice.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    docs = [(i, text) for i, text in enumerate(TEXTS * 3)]
    return docs + docs[:4] + [(None, "a\nb\nc\n"), (None, "a\nb\nc\n"), (None, None), (5, "another text of the same id\n")]


@pytest.mark.parametrize("choice", [Choice(), Choice(seed=1, rearranged=50, suffix_first=20)])
@pytest.mark.parametrize("chars", [7, 1 << 14])
def test_digests_equal_direct_version(spark, rows, choice, chars):
    if chars == 7:
        rows = [r for r in rows if len(r[1] or "") < 1000]
    docs = spark.createDataFrame([(*r, 1, 2, "c") for r in rows], SCHEMA).repartition(3)
    found = text_digests(restored_pieces(rearranged_pieces(docs, choice, chars)))
    expected = Counter()
    for doc_id, text in rows:
        *about, output = _expected(doc_id, text, choice)
        expected[(doc_id, *about, _sha(output), _sha(text))] += 1
    assert Counter(map(tuple, found.collect())) == expected


def test_pieces_join_to_the_output(spark):
    docs = spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(TEXTS)], SCHEMA)
    found = {}
    for row in rearranged_pieces(docs, chars=1000).toLocalIterator():
        found.setdefault(row["key"], []).append(row)
    assert len(found) == len(TEXTS)
    for pieces in found.values():
        assert [p["place"] for p in pieces] == list(range(len(pieces)))
        assert all(len(p["piece"]) <= 1000 for p in pieces[1:])
        doc_id = pieces[0]["doc_id"]
        assert "".join(p["piece"] for p in pieces[1:]) == _expected(doc_id, TEXTS[doc_id], Choice())[-1]


def test_empty_table(spark):
    assert text_digests(restored_pieces(rearranged_pieces(spark.createDataFrame([], SCHEMA)))).collect() == []
