"""Jobs over text files that landed in a folder (``line_files``).

Lines are split at ``\\n`` after UTF-8 decoding; tokens are split on single
spaces. The totals here are the bounded form of the streaming word count in
:mod:`eddy.streaming.totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import text as T
from eddy.operators import windows as W
from eddy.operators.approx import distinct_estimate, heavy_hitters
from eddy.operators.ranking import top_k
from eddy.sources.tables import read_table

SLIDE_SIZE_US, SLIDE_EVERY_US = 300_000_000, 10_000_000
SESSION_GAP_US = 1_800_000_000


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_files")


def lines_of(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return T.file_lines(_files(spark, tables_dir), keep)


def tokens_of(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return T.line_tokens(lines_of(spark, tables_dir, keep), keep=["file_id", "line_no", *keep])


def line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per newline-delimited line of every landed file."""
    return lines_of(spark, tables_dir)


def line_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes are not valid UTF-8."""
    return T.invalid_files(_files(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokens_of(spark, tables_dir).select("file_id", "line_no", "pos", "token")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count of every token over all files (re-delivered files count again)."""
    return T.token_counts(tokens_of(spark, tables_dir))


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every token in arrival order, that token's count so far."""
    return T.running_file_counts(_files(spark, tables_dir))


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per file."""
    return (tokens_of(spark, tables_dir).groupBy("file_id", F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier file's path and bytes."""
    return T.redelivered(_files(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in byte order."""
    return top_k(stream_word_count(spark, tables_dir), [F.col("cnt").desc(), F.col("word").asc()], k) \
        .select("rank", "word", "cnt")


def _timed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens_of(spark, tables_dir, keep=["arrived_at"]) \
        .withColumn("t_us", F.unix_micros("arrived_at"))


def sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per word in 5-minute windows sliding every 10 s, timed by file arrival."""
    out = W.sliding(_timed_tokens(spark, tables_dir).withColumnRenamed("token", "word"),
                    ["word"], "t_us", SLIDE_SIZE_US, SLIDE_EVERY_US,
                    [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("cnt")])
    return out.select("word", F.timestamp_micros("window_start").alias("window_start"),
                      F.timestamp_micros("window_end").alias("window_end"), "cnt")


def session_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word activity sessions with a 30-minute gap, timed by file arrival."""
    out = W.sessions(_timed_tokens(spark, tables_dir).withColumnRenamed("token", "word"),
                     ["word"], "t_us", SESSION_GAP_US,
                     [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("cnt")])
    return out.select("word", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"), "cnt")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% relative standard error)."""
    return distinct_estimate(tokens_of(spark, tables_dir), "token")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with their counts."""
    return heavy_hitters(tokens_of(spark, tables_dir), "token", 0.001)
