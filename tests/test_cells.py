"""Cell table views, compaction, range counts and the count writer."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.operators import cells as C
from eddy.operators import upserts as U
from eddy.plans import cells as jobs
from eddy.sources.cellstore import CellStore
from eddy.sources.tables import SCHEMAS, read_table
from tests import models
from tests.sqlcheck import assert_same

F5 = [("1000", "cf", "key", b"x", 1), ("1001", "cf", "key", b"old", 1), ("1001", "cf", "key", b"a", 2),
      ("10010", "cf", "key", b"a", 1), ("1002", "cf", "count", bytes.fromhex("0000000000000100"), 1),
      ("1005", "cf", "key", b"a b", 1), ("1006", "cf", "key", b"x", 1), ("101", "cf", "key", b"x", 1)]


def _f5(spark):
    return spark.createDataFrame(F5, SCHEMAS["cells"])


def _counts(df):
    return {r.value: r.cnt for r in df.collect()}


def test_range_counts_fixture(spark):
    assert _counts(C.range_value_counts(_f5(spark), "cf", "key", "1001", "1006")) == {"a": 2, "a b": 1}


def test_upsert_fixture_and_repeat(spark):
    update = spark.createDataFrame([(0, "z", 256)], "seq bigint, word string, cnt bigint")
    written = U.upsert_cells(update, slots=["1001"], base_version=3)
    got = {r.qualifier: (r.row_key, bytes(r.value), r.version) for r in written.collect()}
    assert got == {"key": ("1001", b"z", 3), "count": ("1001", bytes.fromhex("0000000000000100"), 3)}
    once = _f5(spark).unionByName(written)
    twice = once.unionByName(written)
    expected = {"a": 1, "a b": 1, "z": 1}
    assert _counts(C.range_value_counts(once, "cf", "key", "1001", "1006")) == expected
    assert _counts(C.range_value_counts(twice, "cf", "key", "1001", "1006")) == expected


def test_byte_order_and_ties(spark):
    rows = [("1001 ", "cf", "key", b"\x01", 5), ("1001 ", "cf", "key", b"\xff", 5),
            ("1005é", "cf", "key", b"v", 1), ("01001", "cf", "key", b"v", 1),
            ("1003", "cf", "key", b"w", 7), ("1003", "cf", "key", None, 7)]
    df = spark.createDataFrame(rows, SCHEMAS["cells"])
    live = {r.row_key: bytes(r.value) for r in C.live_cells(df).collect()}
    assert live == {"1001 ": b"\xff", "1005é": b"v", "01001": b"v"}
    inside = {r.row_key for r in C.row_key_range(df, "1001", "1006").collect()}
    assert inside == {"1001 ", "1005é"}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_live_cells_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r.asDict() for r in read_table(spark, folder, "cells").collect()]
    rows = [{**r, "value": None if r["value"] is None else bytes(r["value"])} for r in rows]
    for as_of in (None, jobs.AS_OF_VERSION):
        want = {k: (v, val, models.decode_per_byte(val)) for k, (v, val) in models.live_cells(rows, as_of).items()}
        df = C.live_cells(read_table(spark, folder, "cells"), as_of=as_of)
        got = {(r.row_key, r.family, r.qualifier): (r.version, bytes(r.value), r.value_text) for r in df.collect()}
        assert got == want


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_range_jobs_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r.asDict() for r in read_table(spark, folder, "cells").collect()]
    rows = [{**r, "value": None if r["value"] is None else bytes(r["value"])} for r in rows]
    live = models.live_cells(rows)
    want = {}
    for (rk, fam, q), (_, val) in live.items():
        if fam == "cf" and q == "key" and "1001".encode() <= rk.encode() < "1006".encode():
            text = models.decode_per_byte(val)
            want[text] = want.get(text, 0) + 1
    assert _counts(jobs.range_value_counts(spark, folder)) == want
    requests = read_table(spark, folder, "scan_ranges").collect()
    multi = {}
    for r in jobs.multi_range_value_counts(spark, folder).collect():
        multi.setdefault(r.range_id, {})[r.value] = r.cnt
    for req in requests:
        exp = {}
        for (rk, fam, q), (_, val) in live.items():
            if fam != req.family or q != req.qualifier:
                continue
            if req.start_row and rk.encode() < req.start_row.encode():
                continue
            if req.stop_row and rk.encode() >= req.stop_row.encode():
                continue
            text = models.decode_per_byte(val)
            exp[text] = exp.get(text, 0) + 1
        assert multi.get(req.range_id, {}) == exp, req.range_id
    assert multi.get(1) == want
    prefix = {r.row_key for r in jobs.row_key_prefix_scan(spark, folder).collect()}
    assert prefix == {rk for (rk, _, _) in live if rk.startswith("1001")}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_sql_backed_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.cell_version_counts(spark, folder), jobs.CELL_VERSION_COUNTS_SQL, folder)
    assert_same(jobs.cell_compact(spark, folder), jobs.CELL_COMPACT_SQL, folder)
    assert_same(jobs.slot_assign(spark, folder), jobs.SLOT_ASSIGN_SQL, folder)
    assert_same(jobs.word_count_upsert_table(spark, folder), jobs.WORD_COUNT_UPSERT_TABLE_SQL, folder)


def test_compaction_keeps_scan(spark, odd_dir):
    cells = read_table(spark, odd_dir, "cells")
    before = C.live_cells(cells)
    after = C.live_cells(C.compact(cells))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_row_view_and_decode_errors(spark, odd_dir):
    rows = [r.asDict() for r in read_table(spark, odd_dir, "cells").collect()]
    rows = [{**r, "value": None if r["value"] is None else bytes(r["value"])} for r in rows]
    live = models.live_cells(rows)
    view = {r.row_key: (r.key_text, r.count_value) for r in jobs.cell_row_view(spark, odd_dir).collect()}
    want = {}
    for (rk, fam, q), (_, val) in live.items():
        if fam != "cf" or q not in ("key", "count"):
            continue
        k, c = want.get(rk, (None, None))
        if q == "key":
            k = models.decode_per_byte(val)
        elif len(val) == 8:
            c = int.from_bytes(val, "big", signed=True)
        want[rk] = (k, c)
    assert view == want
    errors = {(r.row_key, r.qualifier): r.reason for r in jobs.cell_decode_errors(spark, odd_dir).collect()}
    exp = {}
    for (rk, fam, q), (_, val) in live.items():
        if fam == "cf" and q == "key":
            try:
                val.decode("utf-8")
            except UnicodeDecodeError:
                exp[(rk, q)] = "invalid_utf8"
        if fam == "cf" and q == "count" and len(val) != 8:
            exp[(rk, q)] = "bad_length"
    assert errors == exp


def test_cell_store_append_replay_and_compact(spark, odd_dir, scratch):
    store = CellStore(spark, f"{scratch}/cells", files_per_write=2)
    store.create(read_table(spark, odd_dir, "cells"))
    updates = read_table(spark, odd_dir, "count_updates")
    written = U.upsert_cells(updates)
    store.append(written, 1)
    store.append(written, 1)  # a replayed batch adds nothing new
    expected = jobs.upsert_and_range_counts(spark, odd_dir)
    got = C.range_value_counts(store.read(), "cf", "key", "1001", "1006")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    before = sorted(map(tuple, C.live_cells(store.read()).collect()))
    assert store.compact() == 2
    assert store.read().where(F.col("value").isNull()).count() == 0
    assert sorted(map(tuple, C.live_cells(store.read()).collect())) == before


def _cell_rows(spark, folder):
    rows = [r.asDict() for r in read_table(spark, folder, "cells").collect()]
    return [{**r, "value": None if r["value"] is None else bytes(r["value"])} for r in rows]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_column_and_range_views_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    live = models.live_cells(_cell_rows(spark, folder))
    want_col = {rk: models.decode_per_byte(v) for (rk, f, q), (_, v) in live.items() if f == "cf" and q == "key"}
    got_col = {r.row_key: r.value_text for r in jobs.cell_column_select(spark, folder).collect()}
    assert got_col == want_col
    want_rng = {(rk, f, q): ver for (rk, f, q), (ver, _) in live.items()
                if b"1001" <= rk.encode() < b"1006"}
    got_rng = {(r.row_key, r.family, r.qualifier): r.version for r in jobs.row_key_range(spark, folder).collect()}
    assert got_rng == want_rng


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_upsert_and_range_counts_match_model(spark, request, which):
    import hashlib

    folder = request.getfixturevalue(which)
    rows = _cell_rows(spark, folder)
    updates = {r.seq: (r.word, r.cnt) for r in read_table(spark, folder, "count_updates").collect()}
    slots = ["1001", "1002", "1003", "1004", "1005"]
    for seq, (word, cnt) in updates.items():
        slot = slots[int(hashlib.md5(str(seq).encode()).hexdigest()[:8], 16) % 5]
        version = 1772496000000 + seq
        rows.append({"row_key": slot, "family": "cf", "qualifier": "key", "value": word.encode(), "version": version})
        rows.append({"row_key": slot, "family": "cf", "qualifier": "count",
                     "value": cnt.to_bytes(8, "big", signed=True), "version": version})
    want = {}
    for (rk, f, q), (_, v) in models.live_cells(rows).items():
        if f == "cf" and q == "key" and b"1001" <= rk.encode() < b"1006":
            text = models.decode_per_byte(v)
            want[text] = want.get(text, 0) + 1
    assert _counts(jobs.upsert_and_range_counts(spark, folder)) == want
    written = {(r.qualifier, r.version): (r.row_key, bytes(r.value)) for r in jobs.cell_upsert(spark, folder).collect()}
    assert len(written) == 2 * len(updates)
    assert_same(jobs.cell_upsert(spark, folder), jobs.CELL_UPSERT_SQL, folder)


def test_topic_counts_to_cells_round_trip(spark, tiny_dir):
    from eddy.functions.codec import be8_to_long
    from eddy.functions.slots import DEFAULT_SLOTS
    from eddy.plans import topics

    cells = topics.topic_counts_to_cells(spark, tiny_dir)
    newest = read_table(spark, tiny_dir, "cells").agg(F.max("version")).collect()[0][0]
    updates = topics.topic_word_count_updates(spark, tiny_dir)
    assert cells.count() == 2 * updates.count()
    assert cells.agg(F.min("version")).collect()[0][0] > newest
    assert {r.row_key for r in cells.select("row_key").distinct().collect()} <= set(DEFAULT_SLOTS)
    per_version = (cells.groupBy("version")
                   .agg(F.max(F.when(F.col("qualifier") == "key", F.col("value").cast("string"))).alias("word"),
                        F.max(F.when(F.col("qualifier") == "count", be8_to_long(F.col("value")))).alias("cnt")))
    got = sorted((r.word, r.cnt) for r in per_version.collect())
    want = sorted((r.word, r.cnt) for r in updates.collect())
    assert got == want


def test_many_nested_ranges_equal_one_by_one(spark):
    rng = random.Random(3)
    keys = ["", "1", "10", "1001", "1001 ", "é", "z", *(str(rng.randint(0, 9999)) for _ in range(60))]
    cells = [(k, "cf", q, rng.choice([b"a", b"b", b""]), 1) for k in set(keys) for q in ("key", "Key")]
    requests = [(i, rng.choice([None, "", *keys]), rng.choice([None, "", *keys]), "cf", rng.choice(["key", "Key", "none"]))
                for i in range(300)]
    expected = Counter()
    for i, start, stop, family, qualifier in requests:
        for key, f, q, value, _ in cells:
            if (f, q) == (family, qualifier) and key.encode() >= (start or "").encode() \
                    and (not stop or key.encode() < stop.encode()):
                expected[i, value.decode()] += 1
    found = C.multi_range_value_counts(
        spark.createDataFrame(cells, SCHEMAS["cells"]), spark.createDataFrame(requests, SCHEMAS["scan_ranges"]))
    assert {(r.range_id, r.value): r.cnt for r in found.collect()} == dict(expected)
