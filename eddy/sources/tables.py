"""Readers for the raw tables stored as Parquet, one file or folder per table.

Schemas are fixed here rather than inferred, so a stream over the same folder
and a batch read agree, and so a scan reads only the columns a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per line received on the readings feed.
    "reading_lines": "seq bigint, line string",
    # One row per line received on one of several readings feeds.
    "feed_lines": "seq bigint, feed string, line string",
    # One row per text file that landed in the folder.
    "line_files": "file_id bigint, path string, arrived_at timestamp, body binary",
    # One row per topic message, in the source's row layout.
    "topic_messages": ("key binary, value binary, topic string, partition int, offset bigint, "
                       "timestamp timestamp, timestamp_type int"),
    # One row per stored cell version of the wide-column table.
    "cells": "row_key string, family string, qualifier string, value binary, version bigint",
    # One row per (word, count) tuple sent to the cell writer.
    "count_updates": "seq bigint, word string, cnt bigint",
    # Range-scan requests.
    "scan_ranges": ("range_id bigint, start_row string, stop_row string, family string, "
                    "qualifier string"),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream of new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
