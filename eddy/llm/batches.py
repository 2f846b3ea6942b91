"""Arrow batches as numpy arrays: bounded slices of text, word positions, whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``n + 1`` offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python at most ``rows`` rows at a time.

    Ten thousand whole texts, Spark's default, are held by the JVM and by Python at once, in every task.
    The setting counts when a query starts, so it stays set.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20,
                max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``max_rows`` rows and about ``max_bytes`` of text; a long text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + max_rows, int(np.searchsorted(ends, before + max_bytes, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the first word of each text (``n + 1`` values).

    A word is a run of bytes other than space and tab to carriage return. Words end with their text.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A word ends where its run stops or where the next text begins.
    stops = inside[:-1].copy()
    stops[:-1] &= ~inside[1:-1]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = inside[last]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``key``, each of about ``rows`` rows or one group."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if count >= rows:
            keys = batch.column(key)
            last = waiting[-1].column(key)[-1]
            changed = pc.index(pc.not_equal(keys, last), True).as_py()
            if changed >= 0:
                yield pa.Table.from_batches([*waiting, batch.slice(0, changed)])
                waiting, count, batch = [], 0, batch.slice(changed)
        waiting.append(batch)
        count += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)
