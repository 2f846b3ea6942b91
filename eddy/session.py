"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, AQE with skew handling, and
# ANSI arithmetic so that overflow raises instead of wrapping.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Settings fixed when the SparkContext starts; they only apply to new sessions.
_STATIC = {"spark.ui.enabled", "spark.ui.showConsoleProgress"}
# Folders that materialize() made inside the innermost passing_results() block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def build_session(master: str | None = None, app_name: str = "eddy",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key not in _STATIC:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs that persist state must not fall
    back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "eddy-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a plan reads one intermediate result several times: the
    result is computed once (an eager ``checkpoint()`` would compute it twice,
    once to count and once to save), and the lineage is cut, so a lost
    executor re-reads the written files instead of recomputing from the raw
    scan. Each call writes to a new folder of its own.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "materialized")
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df, *columns, times: int = 1):
    """Shuffle ``df`` by ``columns`` into as many partitions as the session's setting says.

    Spark merges partitions that look small. Where the next step multiplies the rows or sorts them several
    times, the merged ones would need many times their size in memory; a given number is left as it is.
    Where all rows of a key are a large piece, more partitions (``times`` as many) keep the largest small.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run, in whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what :func:`materialize` writes inside this block.

    For jobs that run again and again, such as the micro-batches of a stream: no DataFrame made
    inside the block may be read after it.
    """
    made: list[str] = []
    token = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for path in made:
            remove_folder(spark, path)
