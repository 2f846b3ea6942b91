"""Bring the rows of one key together without ever gathering a large group.

Any two rows of a key meet in exactly one cell. A key with few rows is one cell.
A larger one is dealt into blocks, and each pair of blocks is a cell, so that the
largest cell stays the same size however many rows share the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.batches import whole_groups
from eddy.llm.storage import stored

SIDE_NOTE = "side 0: compare with every row of the cell; sides 1 and 2: compare with the other side only"


def in_cells(rows: DataFrame, key: str, item: str, block_rows: int = 4096) -> DataFrame:
    """Add ``cell`` and ``side`` (see ``SIDE_NOTE``) to the rows whose ``key`` other rows share.

    Rows that are alone with their key are left out; a null key meets nothing.
    ``item`` tells the rows of a key apart and decides their block.

    The sizes of the keys are written first. Joined as a stored table they leave Spark free to split a
    key that holds much of all rows between tasks, which it can't where a join goes on from an aggregate.
    """
    shared = rows.groupBy(key).agg(F.count("*").alias("__rows")).where("__rows > 1") \
        .select(key, F.ceil(F.col("__rows") / block_rows).cast("int").alias("__blocks"))
    shared = stored(shared)
    own = F.pmod(F.xxhash64(item), F.col("__blocks")).cast("int")
    dealt = rows.join(shared, key).withColumn("__own", own) \
        .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    side = F.when(F.col("__own") == F.col("__other"), 0).when(F.col("__own") < F.col("__other"), 1).otherwise(2)
    cell = F.xxhash64(F.col(key), F.least("__own", "__other"), F.greatest("__own", "__other"))
    return dealt.select(*rows.columns, cell.alias("cell"), side.cast("tinyint").alias("side"))


def map_cells(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str,
              rows_at_once: int = 50_000) -> DataFrame:
    """Apply ``work`` to tables that hold whole cells, sorted by ``cell``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", rows_at_once):
            yield work(table)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)
