"""Views over a versioned wide-column cell table.

A cell is ``(row_key, family, qualifier)``; each stored row is one version of
it. Row keys are compared as UTF-8 byte strings, which is Spark's default
string order, so range and prefix filters are plain string predicates that
reach the Parquet scan before any aggregation.

Picking the newest version is a ``max`` over ``struct(version, deleted,
value)``: the largest version wins, a delete wins a tie, and otherwise the
greatest value bytes (unsigned order). The aggregate combines map-side, so a
cell written over and over is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.codec import be8_to_long
from eddy.functions.text import decode_utf8, is_valid_utf8
from eddy.operators.prefix import prefix_aggregate
from eddy.session import materialize

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "value", "version"]
LIVE_COLUMNS = [*CELL_KEY, "version", "value", "value_text"]


def key_range(start: str | None, stop: str | None) -> Column:
    """``start <= row_key < stop`` in byte order; a null or empty bound is open."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond


def column_is(family: str, qualifier: str) -> Column:
    """Exact, case-sensitive column match."""
    return (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))


def live_cells(cells: DataFrame, as_of: int | None = None) -> DataFrame:
    """Newest live version of every cell, decoded.

    With ``as_of`` only versions at or below it count (a point-in-time view).
    Exact repeats collapse on their own because they share version and value.
    """
    if as_of is not None:
        cells = cells.where(F.col("version") <= F.lit(as_of))
    newest = F.max(F.struct(F.col("version").alias("version"),
                            F.col("value").isNull().alias("deleted"),
                            F.col("value").alias("value"))).alias("top")
    return (cells.groupBy(*CELL_KEY).agg(newest)
            .where(~F.col("top.deleted"))
            .select(*CELL_KEY, F.col("top.version").alias("version"),
                    F.col("top.value").alias("value"),
                    decode_utf8(F.col("top.value")).alias("value_text")))


def row_key_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Live cells with ``start <= row_key < stop`` (filter applied to the stored rows)."""
    return live_cells(cells.where(key_range(start, stop)))


def row_key_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Live cells whose row key starts with ``prefix`` (byte-wise)."""
    return live_cells(cells.where(F.col("row_key").startswith(prefix)))


def column_values(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value_text`` of every live cell of one column."""
    return live_cells(cells.where(column_is(family, qualifier))).select("row_key", "value_text")


def range_value_counts(cells: DataFrame, family: str, qualifier: str,
                       start: str | None, stop: str | None) -> DataFrame:
    """How many live cells of one column in a row-key range hold each whole value."""
    scanned = live_cells(cells.where(column_is(family, qualifier) & key_range(start, stop)))
    return scanned.groupBy(F.col("value_text").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))


_COLUMN = ["family", "qualifier"]


def _numbered_bounds(requests: DataFrame) -> DataFrame:
    """The distinct bounds of all requests for a column in byte order: ``bound``, its ``number`` from 1, and ``bounds`` in all."""
    bounds = requests.select(*_COLUMN, F.explode(F.array("start_row", "stop_row")).alias("bound")) \
        .where("bound != ''").distinct()
    column = Window.partitionBy(*_COLUMN)
    return bounds.select("*", F.row_number().over(column.orderBy("bound")).alias("number"),
                         F.count("*").over(column).alias("bounds"))


def _last_bounds(live: DataFrame, bounds: DataFrame) -> DataFrame:
    """``family, qualifier, value_text`` and ``number``, that of the last bound at or below each cell's row key (or 0).

    Cells and bounds are sorted together. Each task looks back over its own range of keys; what
    the ranges before it end with is a table of one row for each range.
    """
    both = live.select(*_COLUMN, "row_key", F.lit(1).alias("is_cell"), "value_text", F.lit(None).alias("bound")) \
        .unionByName(bounds.select(*_COLUMN, F.col("bound").alias("row_key"), F.lit(0).alias("is_cell"),
                                   F.lit(None).cast("string").alias("value_text"), F.struct(*_COLUMN, "number").alias("bound")))
    order = [*_COLUMN, "row_key", "is_cell"]
    ranges = materialize(both.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    back = Window.partitionBy("range").orderBy(*order)
    ends = ranges.groupBy("range").agg(F.max("bound").alias("end"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("range", F.max("end").over(before).alias("earlier"))
    found = ranges.withColumn("bound", F.last("bound", ignorenulls=True).over(back)).where("is_cell = 1") \
        .join(ends, "range").withColumn("bound", F.coalesce("bound", "earlier"))
    same = (F.col("bound.family") == F.col("family")) & (F.col("bound.qualifier") == F.col("qualifier"))
    return found.select(*_COLUMN, "value_text", F.when(same, F.col("bound.number")).otherwise(0).alias("number"))


def multi_range_value_counts(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Value counts for many ``(range_id, start_row, stop_row, family, qualifier)`` requests.

    The bounds of all requests cut a column's row keys into intervals, and each live cell is counted once, in its
    interval. Intervals are added up in pairs, pairs in fours and so on, so that a request, however long,
    takes a few of these sums. No cell is compared with a request, and any number of requests runs the same way.
    """
    live = live_cells(cells.join(requests.select(*_COLUMN).distinct(), _COLUMN, "left_semi"))
    bounds = materialize(_numbered_bounds(requests))
    counted = _last_bounds(live, bounds).groupBy(*_COLUMN, "number", "value_text").agg(F.count("*").alias("cnt"))
    levels = bounds.groupBy(*_COLUMN).agg(F.max("bounds").alias("bounds"))
    # Level n holds the sums over 2**n neighbouring intervals; there are bounds + 1 intervals.
    level = F.explode(F.sequence(F.lit(0), F.length(F.bin(F.coalesce("bounds", F.lit(0)) + 1)))).alias("level")
    sums = counted.join(levels, _COLUMN, "left").select(*_COLUMN, "number", "value_text", "cnt", level) \
        .groupBy(*_COLUMN, "level", F.expr("shiftright(number, level)").alias("node"), "value_text").agg(F.sum("cnt").alias("cnt"))

    start = bounds.select(*_COLUMN, F.col("bound").alias("start_row"), F.col("number").alias("first"))
    stop = bounds.select(*_COLUMN, F.col("bound").alias("stop_row"), F.col("number").alias("after"))
    wanted = requests.join(start, [*_COLUMN, "start_row"], "left").join(stop, [*_COLUMN, "stop_row"], "left") \
        .join(levels, _COLUMN, "left") \
        .select("range_id", *_COLUMN, F.coalesce("first", F.lit(0)).alias("first"),
                F.coalesce("after", F.coalesce("bounds", F.lit(0)) + 1).alias("after"), level) \
        .withColumn("low", F.expr("shiftright(first + shiftleft(1, level) - 1, level)")) \
        .withColumn("high", F.expr("shiftright(after, level)")).where("low < high")
    # An odd start or end has no partner inside the range, so its own sum is taken at this level.
    node = F.explode(F.filter(F.array(F.when(F.col("low") % 2 == 1, F.col("low")),
                                      F.when(F.col("high") % 2 == 1, F.col("high") - 1)), lambda n: n.isNotNull()))
    return wanted.select("range_id", *_COLUMN, "level", node.alias("node")).join(sums, [*_COLUMN, "level", "node"]) \
        .groupBy("range_id", F.col("value_text").alias("value")).agg(F.sum("cnt").alias("cnt"))


def cell_history(cells: DataFrame) -> DataFrame:
    """Every value a cell has had: ``valid_from`` and ``valid_to`` (exclusive; null while current) and ``value``.

    Versions that repeat the bytes before them prolong a period; a delete ends it. What came before a version
    and what ends its period are found block by block, so a cell written very often is not sorted in one task.
    """
    versions = cells.groupBy(*CELL_KEY, "version") \
        .agg(F.max(F.struct(F.col("value").isNull().alias("deleted"), F.col("value").alias("value"))).alias("now"))
    versions = prefix_aggregate(versions, F.struct("version", "now"), "max", ["version"], CELL_KEY, out="before")
    changes = versions.where(~F.col("before.now.value").eqNullSafe(F.col("now.value"))) \
        .select(*CELL_KEY, F.col("version").alias("valid_from"), "now.value", (-F.col("version")).alias("back"))
    return prefix_aggregate(changes, "valid_from", "min", ["back"], CELL_KEY, out="valid_to") \
        .where("value is not null").select(*CELL_KEY, "valid_from", "valid_to", "value")


def change_feed(cells: DataFrame, since: int) -> DataFrame:
    """The cells whose live value differs from what it was at version ``since``.

    ``change`` is ``insert``, ``update`` or ``delete``; ``version`` is the cell's newest, that of the
    delete marker for a delete. Both views come from one aggregate.
    """
    stored = F.struct(F.col("version").alias("version"), F.col("value").isNull().alias("deleted"),
                      F.col("value").alias("value"))
    both = cells.groupBy(*CELL_KEY).agg(F.max(F.when(F.col("version") <= since, stored)).alias("old"),
                                        F.max(stored).alias("new"))
    old, new = F.col("old.value"), F.col("new.value")
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    return both.where(~old.eqNullSafe(new)).select(
        *CELL_KEY, change.alias("change"), old.alias("old_value"), new.alias("new_value"),
        F.col("new.version").alias("version"))


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """``copy`` (cell key and ``value``) brought up to date; applying the same changes again alters nothing."""
    written = changes.where(F.col("change") != "delete").select(*CELL_KEY, F.col("new_value").alias("value"))
    return copy.select(*CELL_KEY, "value").join(changes, CELL_KEY, "left_anti").unionByName(written)


def row_view(cells: DataFrame, family: str = "cf", key_qualifier: str = "key",
             count_qualifier: str = "count") -> DataFrame:
    """One row per row key: the text of the key cell and the 8-byte count cell, side by side."""
    live = live_cells(cells.where((F.col("family") == family)
                                  & F.col("qualifier").isin(key_qualifier, count_qualifier)))
    q = F.col("qualifier")
    return live.groupBy("row_key").agg(
        F.max(F.when(q == key_qualifier, F.col("value_text"))).alias("key_text"),
        F.max(F.when(q == count_qualifier, be8_to_long(F.col("value")))).alias("count_value"))


def decode_errors(cells: DataFrame, family: str = "cf", text_qualifier: str = "key",
                  long_qualifier: str = "count") -> DataFrame:
    """Live cells whose bytes do not decode as their column's type, with the reason."""
    live = live_cells(cells.where((F.col("family") == family)
                                  & F.col("qualifier").isin(text_qualifier, long_qualifier)))
    q = F.col("qualifier")
    reason = (F.when((q == text_qualifier) & ~is_valid_utf8(F.col("value")), F.lit("invalid_utf8"))
              .when((q == long_qualifier) & (F.octet_length("value") != 8), F.lit("bad_length")))
    return (live.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("row_key", "qualifier", "version", "reason"))


def version_counts(cells: DataFrame) -> DataFrame:
    """Per cell: stored rows, distinct versions, delete versions and version range."""
    return cells.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("version").alias("n_versions"),
        F.count_distinct(F.when(F.col("value").isNull(), F.col("version"))).alias("n_deletes"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"))


def compact(cells: DataFrame, keep: int = 3) -> DataFrame:
    """Drop repeats, deleted data and all but the newest ``keep`` versions of every cell.

    Equal versions collapse first (a delete wins, else the greatest bytes).
    A delete removes itself and everything older, so only the newest ``keep``
    collapsed versions can survive: they are picked with a row-number limit,
    which Spark pre-filters per task before the shuffle, so a hot cell never
    reaches one task whole. Rows at or below the newest delete among them are
    then dropped.
    """
    collapsed = (cells.groupBy(*CELL_KEY, "version")
                 .agg(F.max(F.struct(F.col("value").isNull().alias("deleted"),
                                     F.col("value").alias("value"))).alias("v")))
    newest_first = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    top = collapsed.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= keep)
    whole_cell = Window.partitionBy(*CELL_KEY)
    deleted_at = F.max(F.when(F.col("v.deleted"), F.col("version"))).over(whole_cell)
    return (top.withColumn("deleted_at", deleted_at)
            .where(F.col("deleted_at").isNull() | (F.col("version") > F.col("deleted_at")))
            .select(*CELL_KEY, "version", F.col("v.value").alias("value")))
