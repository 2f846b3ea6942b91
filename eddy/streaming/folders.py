"""Outputs and carried state of a stream job, one folder for each micro-batch.

``<root>/<kind>/batch=<id>`` is written in overwrite mode, so a batch that runs again after
a failure leaves the same files. The ``meta`` folder of a batch is written last and marks
its state as complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import remove_folder

END = 1 << 62


class BatchFolders:
    """Reads and writes the folders of one job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: dict[str, list[int]] = {}

    def write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        """Write one output of a micro-batch."""
        df.write.mode("overwrite").parquet(self._path(kind, batch_id))
        self._written.setdefault(kind, []).append(batch_id)

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def one(self, kind: str, batch_id: int, schema: str) -> DataFrame:
        """What one micro-batch has written."""
        return self.spark.read.schema(schema).parquet(self._path(kind, batch_id))

    def all(self, kind: str, schema: str) -> DataFrame:
        """What all micro-batches have written, empty if there was none."""
        try:
            return self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.root}/{kind}").drop("batch")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def last_before(self, batch_id: int) -> int | None:
        """The newest finished batch before ``batch_id``; ids of a query are consecutive, so the last is tried first."""
        if 0 < batch_id < END:
            try:
                self.one("meta", batch_id - 1, "batch bigint")
                return batch_id - 1
            except AnalysisException:
                pass
        try:
            meta = self.spark.read.schema("batch bigint").parquet(f"{self.root}/meta")
        except AnalysisException:
            return None
        return meta.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]

    def forget(self, kind: str, before: int) -> None:
        """Delete folders of ``kind`` that this object wrote for batches ``before`` the given one."""
        for batch_id in [b for b in self._written.get(kind, []) if b < before]:
            remove_folder(self.spark, self._path(kind, batch_id))
            self._written[kind].remove(batch_id)
