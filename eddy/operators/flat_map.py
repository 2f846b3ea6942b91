"""Flat map with Python logic: one record in, zero or more records out.

Built-in generators (``explode``, ``inline``, ``posexplode``) are preferred and
used by the library's own tokenisers. This operator is for logic that only
exists in Python: the function runs on Arrow batches through
``mapInArrow``, once per input record, without a shuffle. Records hold plain
Python values, so large integers stay exact next to nulls.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Functions of this module run inside Python workers: ship them by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FlatMapFn = Callable[[dict], Iterable[dict]]


def flat_map(df: DataFrame, fn: FlatMapFn, schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and emit the records it yields, with ``schema``."""
    out_schema = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for rec in batch.to_pylist() for out in fn(rec)], arrow_schema)

    return df.mapInArrow(run, out_schema)
