"""Written intermediate results that leave no shuffle files behind."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from eddy.session import materialize, passing_results

_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder, read it back, and let Spark delete the shuffle files of that job.

    Operators that take several jobs would otherwise fill the executors' disks with shuffles that
    nothing reads again.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN)
    conf.set(_CLEAN, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_CLEAN, before)


def stored_alone(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``steps`` returns as :func:`stored` does, then delete all that ``steps`` itself had stored.

    No other DataFrame made in ``steps`` may be read afterwards.
    """
    outside = copy_context()
    with passing_results(spark):
        return outside.run(stored, steps())
