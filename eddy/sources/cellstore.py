"""A cell table kept as generations of Parquet files under one root folder.

Layout::

    root/gen=<n>/batch=<id>/part-*.parquet   cells appended by batch <id>
    root/_generations/gen=<n>/               marker written once gen n is complete

Readers use the newest marked generation. Appends write their batch folder in
overwrite mode, so replaying a batch id rewrites the same files and adds
nothing new. Compaction writes the whole next generation and marks it last,
so readers switch from the old table to the compacted one in one step.
Cells are range-partitioned and sorted by (row key, family, qualifier,
version) when written, so Parquet row-group statistics let range and prefix
scans skip most of the files, and one hot row never lands in a single file.

A single writer is assumed: appends and compaction must not run concurrently.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.cells import CELL_COLUMNS, compact
from eddy.sources.tables import SCHEMAS


class CellStore:
    """Versioned cell table rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, files_per_write: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_per_write = files_per_write

    def generation(self) -> int | None:
        """Newest complete generation, or None for an empty store."""
        try:
            marks = self.spark.read.schema("gen int, ready boolean").json(f"{self.root}/_generations")
        except AnalysisException:
            return None
        return marks.agg(F.max("gen")).first()[0]

    def _mark(self, gen: int) -> None:
        (self.spark.createDataFrame([(True,)], "ready boolean").coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/_generations/gen={gen}"))

    def _write(self, cells: DataFrame, path: str) -> None:
        n = self.files_per_write or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Ranges over the whole cell key and version: files stay ordered by row
        # key for range pruning, and a row written over and over is split
        # across several writers instead of one.
        order = [*CELL_COLUMNS[:3], "version"]
        (cells.select(*CELL_COLUMNS)
         .repartitionByRange(n, *order)
         .sortWithinPartitions(*order)
         .write.mode("overwrite").parquet(path))

    def read(self) -> DataFrame:
        """All stored cell versions of the current generation."""
        gen = self.generation()
        if gen is None:
            return self.spark.createDataFrame([], SCHEMAS["cells"])
        return (self.spark.read.schema(SCHEMAS["cells"] + ", batch bigint")
                .parquet(f"{self.root}/gen={gen}").select(*CELL_COLUMNS))

    def create(self, cells: DataFrame) -> None:
        """Start the store from an existing table of cells (generation 1, batch 0)."""
        self._write(cells, f"{self.root}/gen=1/batch=0")
        self._mark(1)

    def append(self, cells: DataFrame, batch_id: int) -> None:
        """Add cells as batch ``batch_id``; a replayed batch id replaces its own files only."""
        gen = self.generation()
        if gen is None:
            raise RuntimeError(f"no cell table at {self.root}; create it first")
        if batch_id < 1:
            raise ValueError("batch ids of appends start at 1; batch 0 is the initial table")
        self._write(cells, f"{self.root}/gen={gen}/batch={batch_id}")

    def compact(self, keep: int = 3) -> int:
        """Write the compacted table as the next generation and switch readers to it."""
        gen = self.generation()
        if gen is None:
            raise RuntimeError(f"no cell table at {self.root}")
        compacted = compact(self.read(), keep)
        self._write(compacted, f"{self.root}/gen={gen + 1}/batch=0")
        self._mark(gen + 1)
        return gen + 1
