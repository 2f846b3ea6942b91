"""Upsert tables for streaming sinks: one delta folder per micro-batch, merged on read.

Layout::

    root/batch=<id>/part-*.parquet          upserts of micro-batch <id>
    root/_base/upto=<id>/part-*.parquet     merged table of all batches up to <id>

Each micro-batch writes its upserts to its own folder in overwrite mode, so a
replayed batch (after a failure between the write and the checkpoint commit)
rewrites identical files and leaves the table unchanged. Reading merges all
deltas: per key, the row with the largest ``(batch, order columns)`` wins, and
rows flagged as deletes remove the key. Merging is a map-side combined
``max(struct)`` aggregation, so a key updated in every batch is reduced before
the shuffle. :meth:`KeyedTable.compact` folds all deltas into one base folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELETED = "__deleted"


class KeyedTable:
    """A table of ``value_cols`` keyed by ``key_cols``, kept current by per-batch upserts.

    By default a later batch wins and ``order_cols`` break ties inside a batch;
    with ``order_before_batch`` the ``order_cols`` decide first (for sources
    that may resend older rows in a later batch).
    """

    def __init__(self, spark: SparkSession, root: str, key_cols: Sequence[str],
                 value_cols: Sequence[str], order_cols: Sequence[str] = (),
                 order_before_batch: bool = False):
        self.spark = spark
        self.order_before_batch = order_before_batch
        self.root = root.rstrip("/")
        self.key_cols = list(key_cols)
        self.value_cols = list(value_cols)
        self.order_cols = list(order_cols)

    def upsert(self, df: DataFrame, batch_id: int, deleted: str | None = None) -> None:
        """Write one batch of upserts; ``deleted`` names a boolean column marking deletes."""
        flag = F.col(deleted) if deleted else F.lit(False)
        cols = [*self.key_cols, *self.order_cols, *self.value_cols]
        (df.select(*cols, flag.alias(DELETED))
         .write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}"))

    def _deltas(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException:
            return None

    def _base(self) -> tuple[int | None, DataFrame | None]:
        try:
            bases = self.spark.read.parquet(f"{self.root}/_base")
        except AnalysisException:
            return None, None
        upto = bases.agg(F.max("upto")).first()[0]
        base = bases.where(F.col("upto") == upto).withColumnRenamed("upto", "batch")
        return upto, base

    def _current_rows(self, before: int | None = None) -> DataFrame | None:
        upto, base = self._base()
        if before is not None and upto is not None and upto >= before:
            upto, base = None, None
        deltas = self._deltas()
        if deltas is None and base is None:
            return None
        if upto is not None and deltas is not None:
            deltas = deltas.where(F.col("batch") > upto)
        if before is not None and deltas is not None:
            deltas = deltas.where(F.col("batch") < before)
        if base is None:
            return deltas
        cols = base.columns
        return base if deltas is None else base.unionByName(deltas.select(*cols))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current table: newest row per key, deleted keys removed.

        With ``before``, the table as it stood before batch ``before`` was
        written (a base covering that batch or later is not used then).
        """
        newest = self._newest(before)
        return None if newest is None else newest.where(~F.col(DELETED)).drop(DELETED)

    def _newest(self, before: int | None = None) -> DataFrame | None:
        rows = self._current_rows(before)
        if rows is None:
            if before is None:
                raise RuntimeError(f"no upserts written under {self.root}")
            return None
        order = [F.col(c) for c in self.order_cols]
        batch = [F.col("batch").alias("__batch")]
        leading = [*order, *batch] if self.order_before_batch else [*batch, *order]
        rank = F.struct(*leading, F.col(DELETED), *[F.col(c) for c in self.value_cols])
        newest = rows.groupBy(*self.key_cols).agg(F.max(rank).alias("__row"))
        return newest.select(*self.key_cols, *[F.col(f"__row.{c}").alias(c)
                                               for c in [*self.order_cols, *self.value_cols, DELETED]])

    def upsert_and_maybe_compact(self, df: DataFrame, batch_id: int, compact_every: int | None,
                                 deleted: str | None = None) -> None:
        """Upsert one batch, and compact after every ``compact_every``-th batch id."""
        self.upsert(df, batch_id, deleted)
        if compact_every and (batch_id + 1) % compact_every == 0:
            self.compact()

    def batches(self) -> list[int]:
        """Ids of the batches written so far."""
        deltas = self._deltas()
        if deltas is None:
            return []
        return sorted(r[0] for r in deltas.select("batch").distinct().collect())

    def compact(self) -> int | None:
        """Write the merged table of all batches so far as a base; returns the last batch it covers.

        Deleted keys stay in the base with their order columns, hidden on read, so an older row
        that arrives later does not bring them back.
        """
        deltas = self._deltas()
        if deltas is None:
            return None
        upto = deltas.agg(F.max("batch")).first()[0]
        (self._newest().select(*self.key_cols, *self.order_cols, *self.value_cols, DELETED)
         .write.mode("overwrite").parquet(f"{self.root}/_base/upto={upto}"))
        return upto
