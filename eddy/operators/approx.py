"""Approximate and threshold statistics: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``approx_distinct``: HyperLogLog++ estimate of distinct non-null values.

    With ``rsd = 0.01`` a 5% error is five standard errors; the sketch is a
    fixed 2**14 registers per task, merged before the single final row.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("approx_distinct"))


def heavy_hitters(df: DataFrame, col: str, fraction: float) -> DataFrame:
    """Values holding at least ``fraction`` of all rows, as ``word, est_cnt``.

    Counts are exact: a map-side combined aggregation per value, compared with
    ``fraction`` of their sum, which Spark evaluates once as a scalar
    subquery. Exact counts meet any error bound a sketch would be held to.
    """
    counts = df.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("est_cnt"))
    # The total is the sum of the grouped counts: one small aggregate over them.
    total = counts.agg(F.sum("est_cnt")).scalar()
    return counts.where(F.col("est_cnt") >= total * F.lit(fraction))
