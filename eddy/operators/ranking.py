"""Top-k rankings per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with ``rank`` 1..k (no gaps).

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task forwards at most ``k`` rows per group and
    a large group is cut down map-side.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows overall, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge
    of at most ``k`` rows per task; ranks are numbered on those ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
