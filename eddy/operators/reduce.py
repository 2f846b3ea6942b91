"""Fold each key's records in arrival order with a user-supplied two-record reducer.

A reducer is a Python function ``reduce(a, b) -> record`` over dicts of the
value columns; it is the one piece of per-record Python in the library, since
the folding logic is the caller's. It must be associative (it need not be
commutative): records are folded in order inside blocks of consecutive
``order`` values, then the block results are folded in block order, level by
level. Each level sorts ``(key, block)`` runs within hash partitions and
folds them in one ``mapInPandas`` pass, so a hot key is spread over many
tasks instead of one.

On streams, :func:`eddy.streaming.folds.start_fold` folds each micro-batch
the same way and combines the result with the record carried from earlier
batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Functions of this module run inside Python workers: ship them by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reducer = Callable[[dict, dict], dict]


def add_counts(a: dict, b: dict) -> dict:
    """Keep the word and add the counts (exact: Python integers never overflow)."""
    return {"cnt": int(a["cnt"]) + int(b["cnt"])}


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def fold_in_order(df: DataFrame, reducer: Reducer, key: str, order: str, value_schema: StructType | str,
                  block_bits: int = 16, levels: int = 3) -> DataFrame:
    """``key`` plus the folded value columns, one row per key.

    ``order`` must be integral and unique per key. ``value_schema`` names the
    value columns and the types of the folded record. Each level hash-
    partitions rows by ``(key, block)``, sorts them within partitions and folds
    every run of one ``(key, block)`` in a single pass over the partition's
    Arrow batches, so the Python cost is the reducer calls, not one call per
    group.
    """
    values = _schema(value_schema)
    names = [f.name for f in values.fields]
    key_type = df.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, __pos bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in values.fields)
    arrow_schema = to_arrow_schema(_schema(out_schema))

    def records(runs: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{**{n: acc[n] for n in names}, key: k, "__pos": block} for k, block, acc in runs], arrow_schema)

    def fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_run = False
        run_key = run_block = acc = None
        out: list[tuple] = []
        for batch in batches:
            keys, blocks = batch.column(key).to_pylist(), batch.column("__blk").to_pylist()
            cols = [batch.column(n).to_pylist() for n in names]
            for i in range(len(keys)):
                rec = {n: cols[j][i] for j, n in enumerate(names)}
                if open_run and keys[i] == run_key and blocks[i] == run_block:
                    acc = reducer(acc, rec)
                    continue
                if open_run:
                    out.append((run_key, run_block, acc))
                open_run, run_key, run_block, acc = True, keys[i], blocks[i], rec
            if out:
                yield records(out)
                out = []
        if open_run:
            yield records([(run_key, run_block, acc)])

    def level(current: DataFrame, block: F.Column) -> DataFrame:
        staged = (current.withColumn("__blk", block)
                  .repartition(key, "__blk")
                  .sortWithinPartitions(key, "__blk", "__pos"))
        return staged.mapInArrow(fold_runs, out_schema)

    current = df.select(key, F.col(order).cast("bigint").alias("__pos"), *names)
    for _ in range(levels):
        current = level(current, F.shiftright(F.col("__pos"), block_bits))
    return level(current, F.lit(0).cast("bigint")).drop("__pos")
