"""A stored copy of a cell table's current view, kept up to date by its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.cells import CELL_KEY
from eddy.streaming.tables import KeyedTable


class CellCopy:
    """Current cells under ``root``, one folder for each set of changes.

    All inserts, updates and deletes of a feed are one write, which readers see whole or not at all. Of a cell's
    values the one with the largest version counts, so a feed applied again, or after a later one, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, CELL_KEY, ["value"], ["version"], order_before_batch=True)

    def create(self, view: DataFrame) -> None:
        """Start from a view of live cells."""
        self.table.upsert(view, 0)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take over the changes of :func:`eddy.operators.cells.change_feed`; a failed batch runs again under its id."""
        written = changes.select(*CELL_KEY, "version", F.col("new_value").alias("value"),
                                 (F.col("change") == "delete").alias("gone"))
        self.table.upsert(written, batch_id, deleted="gone")

    def read(self) -> DataFrame:
        """The cells of the copy: key, version and value."""
        return self.table.read()
