"""Ordered prefix aggregates that never put a whole partition key in one task.

``Window.partitionBy(k).orderBy(seq)`` with an unbounded frame sends every row of
``k`` to one task; with no partition key it sends the whole table there. A hot
key holding a third of the data then runs in one task.

:func:`prefix_aggregate` computes the same frame hierarchically. The leading
order column is cut into blocks of ``2**block_bits`` consecutive values. A
window inside each block gives the aggregate over earlier rows of the block;
one summary row per block is aggregated the same way one level up, and joined
back. With the default two levels of 20 bits the top level spans at most 2**24
distinct values of a 64-bit key, so every window runs over a bounded group.
The summary tables shrink by the block size at each level. Each is a
map-side combined aggregate of the level below (Spark prunes the window from
that branch); with more than one level the first summary is written once to
the shared checkpoint folder, so the levels above read that small table
instead of the input. Summaries are joined back on ``(partition, block)``,
the partitioning the window already produced, so the large side is not
shuffled again. Callers whose order keys span a bounded range per partition
(for example one event-time window) may use a single level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import materialize

_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, earlier: Column, later: Column) -> Column:
    if how == "max":
        return F.greatest(earlier, later)
    if how == "min":
        return F.least(earlier, later)
    return (F.when(earlier.isNull(), later)
            .when(later.isNull(), earlier)
            .otherwise(earlier + later))


class _Prefix(NamedTuple):
    """One aggregate over earlier rows: its kind, the column it reads and the one it adds."""

    how: str
    value: str
    out: str


def _exclusive(df: DataFrame, parts: list[str], order: list[str], wanted: list[_Prefix],
               block_bits: int, levels: int, depth: int) -> DataFrame:
    if levels == 0:
        frame = Window.partitionBy(*parts).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({w.out: _AGGREGATES[w.how](w.value).over(frame) for w in wanted})

    block = f"__eddy_blk{depth}"
    inside = [f"__eddy_in{depth}_{i}" for i in range(len(wanted))]
    above = [_Prefix(w.how, f"__eddy_val{depth}_{i}", f"__eddy_before{depth}_{i}") for i, w in enumerate(wanted)]
    df = df.withColumn(block, F.shiftright(F.col(order[0]).cast("bigint"), block_bits))
    frame = Window.partitionBy(*parts, block).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({c: _AGGREGATES[w.how](w.value).over(frame) for c, w in zip(inside, wanted)})

    summary = df.groupBy(*parts, block).agg(
        *[_AGGREGATES[w.how](w.value).alias(a.value) for a, w in zip(above, wanted)])
    if depth == 0 and levels > 1:
        # One row per block, read by every level above: written once, so the
        # input is not scanned and aggregated again for each of them.
        summary = materialize(summary)
    summary = _exclusive(summary, parts, [block], above, block_bits, levels - 1, depth + 1)
    summary = summary.select(*parts, block, *[a.out for a in above])

    joined = df.join(summary, on=[*parts, block], how="left")
    return (joined.withColumns({w.out: _combine(w.how, F.col(a.out), F.col(c))
                                for w, a, c in zip(wanted, above, inside)})
            .drop(block, *inside, *[a.out for a in above]))


def prefix_aggregates(df: DataFrame, wanted: Mapping[str, tuple[str, Column | str]], order_by: Sequence[str],
                      partition_by: Sequence[str] = (), inclusive: bool = False,
                      block_bits: int = 20, levels: int = 2) -> DataFrame:
    """Several aggregates over earlier rows in one pass: ``wanted`` maps each new column to ``(how, value)``.

    See :func:`prefix_aggregate` for the rest.
    """
    for how, _ in wanted.values():
        if how not in _AGGREGATES:
            raise ValueError(f"unsupported aggregate {how!r}")
    read = {out: f"__eddy_value_{i}" for i, out in enumerate(wanted)}
    work = df.withColumns({read[out]: F.col(value) if isinstance(value, str) else value
                           for out, (_, value) in wanted.items()})
    result = _exclusive(work, list(partition_by), list(order_by),
                        [_Prefix(how, read[out], out) for out, (how, _) in wanted.items()], block_bits, levels, 0)
    if inclusive:
        result = result.withColumns({out: _combine(how, F.col(out), F.col(read[out]))
                                     for out, (how, _) in wanted.items()})
    return result.drop(*read.values())


def prefix_aggregate(df: DataFrame, value: Column | str, how: str, order_by: Sequence[str],
                     partition_by: Sequence[str] = (), out: str = "prefix",
                     inclusive: bool = False, block_bits: int = 20, levels: int = 2) -> DataFrame:
    """Add ``out``: the ``how`` (``max``, ``min`` or ``sum``) of ``value`` over earlier rows.

    Earlier means: same ``partition_by`` values and smaller ``order_by`` tuple;
    with ``inclusive`` the row itself counts too. ``order_by`` must order the
    rows of a partition uniquely and its first column must be integral (it is
    cut into blocks). Partition columns must not be null. The aggregate over no
    rows is null.
    """
    return prefix_aggregates(df, {out: (how, value)}, order_by, partition_by, inclusive, block_bits, levels)
