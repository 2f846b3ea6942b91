"""User-supplied reducers: batch folds in arrival order and the streaming fold."""

from __future__ import annotations

import os

from eddy.operators.flat_map import flat_map
from eddy.operators.reduce import add_counts, fold_in_order
from eddy.plans import readings as jobs
from eddy.sources import streams
from eddy.sources.tables import read_table
from eddy.streaming.folds import folded_table, start_fold


def concat_words(a: dict, b: dict) -> dict:
    """Associative but not commutative: the result depends on the order of folding."""
    return {"trail": a["trail"] + "," + b["trail"]}


def test_custom_reduce_equals_totals(spark, odd_dir):
    got = {r.word: int(r.cnt) for r in jobs.custom_reduce(spark, odd_dir).collect()}
    want = {r.word: int(r.total) for r in jobs.reading_count_totals(spark, odd_dir).collect()}
    assert got == want


def test_fold_keeps_arrival_order_across_blocks(spark):
    rows = [("k", seq, str(seq)) for seq in range(0, 300000, 997)] + [("j", 5, "x"), ("j", 1, "y")]
    df = spark.createDataFrame(rows, "key string, seq bigint, trail string")
    out = {r.key: r.trail for r in fold_in_order(df, concat_words, "key", "seq", "trail string",
                                                 block_bits=4).collect()}
    assert out["k"] == ",".join(str(s) for s in range(0, 300000, 997))
    assert out["j"] == "y,x"


def test_fold_stream(spark, odd_dir, scratch):
    from eddy.operators.readings import load_readings
    from eddy.streaming.folds import folded_table, start_fold

    lines = read_table(spark, odd_dir, "reading_lines")
    drop = os.path.join(scratch, "drop")
    lines.where("seq < 1000000").coalesce(1).write.mode("append").parquet(drop)
    lines.where("seq >= 1000000").coalesce(1).write.mode("append").parquet(drop)
    readings = load_readings(streams.table_drops(spark, drop, "reading_lines", 1)).select("word", "seq", "cnt")
    out = os.path.join(scratch, "out")
    start_fold(readings, add_counts, "word", "seq", "cnt decimal(38,0)", out,
               os.path.join(scratch, "ckpt")).awaitTermination()
    got = {r.word: int(r.cnt) for r in folded_table(spark, out, "word", "cnt decimal(38,0)").read().collect()}
    want = {r.word: int(r.total) for r in jobs.reading_count_totals(spark, odd_dir).collect()}
    assert got == want


def test_large_integers_stay_exact_next_to_nulls(spark, scratch):
    large = 2**53 + 1
    df = spark.createDataFrame([("a", 1, large), ("b", 2, None), ("c", 3, 1)], "k string, seq bigint, cnt bigint")
    same = flat_map(df, lambda r: [r], df.schema)
    assert {r.k: r.cnt for r in same.collect()} == {"a": large, "b": None, "c": 1}
    folded = fold_in_order(df, lambda a, b: b, "k", "seq", "cnt bigint")
    assert {r.k: r.cnt for r in folded.collect()} == {"a": large, "b": None, "c": 1}
    drop = os.path.join(scratch, "drop")
    for rows in (df.where("k = 'c'"), df.where("k = 'a'")):
        rows.write.mode("append").parquet(drop)
        start_fold(spark.readStream.schema(df.schema).parquet(drop), add_counts, "k", "seq", "cnt bigint",
                   os.path.join(scratch, "out"), os.path.join(scratch, "chk")).awaitTermination()
    table = folded_table(spark, os.path.join(scratch, "out"), "k", "cnt bigint").read()
    assert {r.k: r.cnt for r in table.collect()} == {"a": large, "c": 1}
