"""Fold a stream per key with a user-supplied reducer, carried across micro-batches.

Each micro-batch is folded per key in arrival order with
:func:`eddy.operators.reduce.fold_in_order` (block-wise, so a hot key is
spread over many tasks however large the batch). The batch's record of a key
is then combined with the record carried from earlier batches, read from a
:class:`~eddy.streaming.tables.KeyedTable` as it stood before this batch, and
upserted. A replayed batch reads the same earlier table and writes the same
rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, _parse_datatype_string

from eddy.operators.reduce import Reducer, fold_in_order
from eddy.streaming.tables import KeyedTable

# Functions of this module run inside Python workers: ship them by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def folded_table(spark, out_dir: str, key: str, value_schema: StructType | str) -> KeyedTable:
    """The per-key folded records written by :func:`start_fold`."""
    values = value_schema if isinstance(value_schema, StructType) else _parse_datatype_string(value_schema)
    return KeyedTable(spark, f"{out_dir}/folded", [key], [f.name for f in values.fields])


def start_fold(stream: DataFrame, reducer: Reducer, key: str, order: str, value_schema: StructType | str,
               out_dir: str, checkpoint: str, available_now: bool = True,
               compact_every: int | None = 50) -> StreamingQuery:
    """Keep ``reducer`` folded over each key's records (in ``order``) in a table under ``out_dir``.

    Records of later micro-batches must come later in ``order``.
    """
    spark = stream.sparkSession
    values = value_schema if isinstance(value_schema, StructType) else _parse_datatype_string(value_schema)
    names = [f.name for f in values.fields]
    table = folded_table(spark, out_dir, key, values)
    key_type = stream.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in values.fields)

    arrow_schema = to_arrow_schema(_parse_datatype_string(out_schema))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                now = {n: rec[n] for n in names}
                if rec["__has_prior"]:
                    now = reducer({n: rec[f"__prior_{n}"] for n in names}, now)
                rows.append({**{n: now[n] for n in names}, key: rec[key]})
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def sink(df: DataFrame, batch_id: int) -> None:
        batch = fold_in_order(df, reducer, key, order, values)
        prior = table.read(before=batch_id)
        if prior is None:
            table.upsert_and_maybe_compact(batch, batch_id, compact_every)
            return
        prior = prior.select(key, F.lit(True).alias("__has_prior"),
                             *[F.col(n).alias(f"__prior_{n}") for n in names])
        joined = batch.join(prior, key, "left").fillna({"__has_prior": False})
        table.upsert_and_maybe_compact(joined.mapInArrow(combine, out_schema), batch_id, compact_every)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
