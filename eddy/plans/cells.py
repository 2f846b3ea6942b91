"""Jobs over the wide-column cell table (``cells``) and the count writer (``count_updates``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
tables. Parameters default to the scan the line-count job runs: column
``cf:key``, rows ``1001`` (inclusive) to ``1006`` (exclusive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import cells as C
from eddy.operators import upserts as U
from eddy.sources.tables import read_table

FAMILY, QUALIFIER, START_ROW, STOP_ROW = "cf", "key", "1001", "1006"
# 2026-03-02 12:00 UTC in epoch ms, for the point-in-time view.
AS_OF_VERSION = 1772452800000


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cells")


def range_value_counts(spark: SparkSession, tables_dir: str, family: str = FAMILY,
                       qualifier: str = QUALIFIER, start: str | None = START_ROW,
                       stop: str | None = STOP_ROW) -> DataFrame:
    """Count each current value of one column over a row-key range."""
    return C.range_value_counts(_cells(spark, tables_dir), family, qualifier, start, stop)


def cell_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest live version of every cell, decoded."""
    return C.live_cells(_cells(spark, tables_dir))


def row_key_range(spark: SparkSession, tables_dir: str, start: str | None = START_ROW,
                  stop: str | None = STOP_ROW) -> DataFrame:
    """Live cells with ``start <= row_key < stop`` in byte order."""
    return C.row_key_range(_cells(spark, tables_dir), start, stop)


def cell_column_select(spark: SparkSession, tables_dir: str, family: str = FAMILY,
                       qualifier: str = QUALIFIER) -> DataFrame:
    """Live values of one column across all rows."""
    return C.column_values(_cells(spark, tables_dir), family, qualifier)


def cell_scan_as_of(spark: SparkSession, tables_dir: str, as_of: int = AS_OF_VERSION) -> DataFrame:
    """Each cell as it stood at version ``as_of``."""
    return C.live_cells(_cells(spark, tables_dir), as_of=as_of)


def cell_row_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text key and decoded 8-byte count of every row side by side."""
    return C.row_view(_cells(spark, tables_dir))


def cell_compact(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """The compacted table: no repeats, no deleted data, newest ``keep`` versions per cell."""
    return C.compact(_cells(spark, tables_dir), keep)


def multi_range_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value count per scan request of ``scan_ranges``."""
    return C.multi_range_value_counts(_cells(spark, tables_dir),
                                      read_table(spark, tables_dir, "scan_ranges"))


def row_key_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = START_ROW) -> DataFrame:
    """Live cells of rows whose key starts with ``prefix``."""
    return C.row_key_prefix(_cells(spark, tables_dir), prefix)


def cell_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, versions and deletes per cell, to size compaction."""
    return C.version_counts(_cells(spark, tables_dir))


def cell_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells whose bytes do not decode as their column's type."""
    return C.decode_errors(_cells(spark, tables_dir))


def slot_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot row of every distinct count update."""
    return U.slot_assign(read_table(spark, tables_dir, "count_updates"))


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells the writer adds for every distinct count update."""
    return U.upsert_cells(read_table(spark, tables_dir, "count_updates"))


def upsert_and_range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range value count over the stored cells plus every upserted cell."""
    combined = _cells(spark, tables_dir).unionByName(
        U.upsert_cells(read_table(spark, tables_dir, "count_updates")))
    return C.range_value_counts(combined, FAMILY, QUALIFIER, START_ROW, STOP_ROW)


def cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each cell has had, with the span of versions in which it was current."""
    return C.cell_history(_cells(spark, tables_dir))


def cell_change_feed(spark: SparkSession, tables_dir: str, since: int = 1772411400000) -> DataFrame:
    """What to insert, update or delete in a copy of the table that was made at version ``since``."""
    return C.change_feed(read_table(spark, tables_dir, "cells"), since)


def word_count_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest count of every word, newest send wins."""
    return U.latest_per_word(read_table(spark, tables_dir, "count_updates"))


# Reference SQL (DuckDB) for the queries whose values need no UTF-8 repair.

CELL_VERSION_COUNTS_SQL = """
SELECT row_key, family, qualifier,
       count(*)::BIGINT AS n_rows,
       count(DISTINCT version)::BIGINT AS n_versions,
       count(DISTINCT CASE WHEN value IS NULL THEN version END)::BIGINT AS n_deletes,
       min(version) AS min_version, max(version) AS max_version
FROM cells GROUP BY row_key, family, qualifier
"""

CELL_COMPACT_SQL = """
WITH collapsed AS (
  SELECT row_key, family, qualifier, version,
         bool_or(value IS NULL) AS deleted, max(value) AS value
  FROM cells GROUP BY row_key, family, qualifier, version),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk
  FROM collapsed),
top AS (
  SELECT *, max(CASE WHEN deleted THEN version END)
              OVER (PARTITION BY row_key, family, qualifier) AS deleted_at
  FROM ranked WHERE rk <= 3)
SELECT row_key, family, qualifier, version, value FROM top
WHERE deleted_at IS NULL OR version > deleted_at
"""

SLOT_ASSIGN_SQL = """
SELECT DISTINCT seq, word, cnt,
       (['1001', '1002', '1003', '1004', '1005'])[
           (('0x' || substr(md5(CAST(seq AS VARCHAR)), 1, 8))::UBIGINT % 5)::INTEGER + 1] AS row_key
FROM count_updates
"""

CELL_UPSERT_SQL = """
WITH updates AS (SELECT DISTINCT seq, word, cnt FROM count_updates),
slotted AS (
  SELECT *, (['1001', '1002', '1003', '1004', '1005'])[
              (('0x' || substr(md5(CAST(seq AS VARCHAR)), 1, 8))::UBIGINT % 5)::INTEGER + 1] AS row_key,
         1772496000000 + seq AS version
  FROM updates)
SELECT row_key, 'cf' AS family, 'key' AS qualifier, encode(word) AS value, version FROM slotted
UNION ALL
SELECT row_key, 'cf', 'count', unhex(lpad(printf('%x', cnt), 16, '0')), version FROM slotted
"""

WORD_COUNT_UPSERT_TABLE_SQL = """
SELECT word, arg_max(cnt, seq) AS cnt, max(seq) AS seq FROM count_updates GROUP BY word
"""

CELL_CHANGE_FEED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value IS NULL DESC, value DESC) AS rk
  FROM cells),
ranked_before AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value IS NULL DESC, value DESC) AS rk
  FROM cells WHERE version <= 1772411400000)
SELECT n.row_key, n.family, n.qualifier,
       CASE WHEN o.value IS NULL THEN 'insert' WHEN n.value IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.value AS old_value, n.value AS new_value, n.version
FROM (SELECT * FROM ranked WHERE rk = 1) n
LEFT JOIN (SELECT * FROM ranked_before WHERE rk = 1) o
  ON n.row_key = o.row_key AND n.family = o.family AND n.qualifier = o.qualifier
WHERE n.value IS DISTINCT FROM o.value
"""
