"""Ready-to-run jobs: source, computation, checkpoint and text output wired together.

Every job takes its input location and an output folder; checkpoints go to
``<out_dir>/_checkpoint``, so a second run of the same job resumes where the
first stopped and never counts an input twice. A word count either processes
what is there and stops, or is started with ``start_...`` and runs until its
query is stopped; both share one checkpoint and one totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eddy.operators import cells as C
from eddy.operators import lateness as L
from eddy.operators.readings import load_readings, rejected_readings
from eddy.sources import streams
from eddy.sources.tables import SCHEMAS
from eddy.streaming import totals as T
from eddy.streaming.late_windows import LateWindowsJob
from eddy.streaming.live_counts import LiveWordCountJob
from eddy.streaming.matches import FeedMatchesJob
from eddy.streaming.window_min import WindowMinJob


def _wait(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


def line_word_count(spark: SparkSession, landing_folder: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every token of the text files in ``landing_folder`` that no earlier run counted.

    Keeps the totals table under ``out_dir`` and writes it as ``word : cnt``
    lines to ``<out_dir>/text``. Returns the totals.
    """
    files = streams.landing_files(spark, landing_folder, max_files_per_trigger)
    T.start_file_word_count(files, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    totals = T.totals_table(spark, out_dir).read()
    T.write_text(T.totals_text(totals, "colon"), f"{out_dir}/text")
    return totals


def start_line_word_count(spark: SparkSession, landing_folder: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep counting the text files landing in ``landing_folder`` until the query is stopped.

    Every micro-batch writes the totals it changed as ``word : cnt`` lines to
    ``<out_dir>/updates``; all totals are in ``totals_table(spark, out_dir)``.
    """
    files = streams.landing_files(spark, landing_folder, max_files_per_trigger)
    return T.start_file_word_count(files, out_dir, f"{out_dir}/_checkpoint", available_now=False, text_style="colon")


def topic_word_count(spark: SparkSession, messages: DataFrame, out_dir: str, topic: str | None = None) -> DataFrame:
    """Count every token of a topic's message values (``messages`` is a stream in the Kafka layout).

    Use :func:`eddy.sources.streams.topic_messages` for a broker subscription.
    Writes the totals as ``(word,cnt)`` lines to ``<out_dir>/text``.
    """
    T.start_topic_word_count(messages, out_dir, f"{out_dir}/_checkpoint", topic).awaitTermination()
    totals = T.totals_table(spark, out_dir).read()
    T.write_text(T.totals_text(totals, "tuple"), f"{out_dir}/text")
    return totals


def start_topic_word_count(spark: SparkSession, servers: str, topic: str, out_dir: str,
                           messages: DataFrame | None = None) -> StreamingQuery:
    """Subscribe to ``topic`` and keep counting its tokens until the query is stopped.

    Every micro-batch writes the totals it changed as ``(word,cnt)`` lines to
    ``<out_dir>/updates``. ``messages`` replaces the subscription by another
    stream in the Kafka row layout.
    """
    if messages is None:
        messages = streams.topic_messages(spark, servers, topic)
    return T.start_topic_word_count(messages, out_dir, f"{out_dir}/_checkpoint", topic, available_now=False,
                                    text_style="tuple")


def windowed_minimum(spark: SparkSession, readings_folder: str, out_dir: str,
                     params: L.LatenessParams = L.DEFAULT_PARAMS, available_now: bool = True,
                     end_of_input: bool = False, max_files_per_trigger: int | None = None) -> WindowMinJob:
    """Per word and event-time window, the smallest-count reading, revised for late readings.

    Reads Parquet drops of ``seq, line`` rows from ``readings_folder``. With
    ``end_of_input`` the input is complete: pending windows are flushed and
    both outputs are written as labelled text lines to ``<out_dir>/text``. Without
    ``available_now`` the job runs until ``stop()`` is called on its ``query``.
    """
    job = WindowMinJob(spark, out_dir, params)
    lines = streams.table_drops(spark, readings_folder, "reading_lines", max_files_per_trigger)
    job.query = _wait(job.start(lines, f"{out_dir}/_checkpoint", available_now), available_now)
    if available_now and end_of_input:
        job.flush()
        job.write_labelled(f"{out_dir}/text")
    return job


def late_windows(job: LateWindowsJob, readings_folder: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run a job with late readings over Parquet drops of reading lines; see :mod:`eddy.streaming.late_windows`.

    Lines have ``seq, line``, and ``feed`` if the job reads several feeds. With ``available_now`` the query has
    processed what is there when this returns, and ``job.windows()`` includes those still open; otherwise it
    runs until it is stopped.
    """
    table = "feed_lines" if job.with_feed else "reading_lines"
    lines = streams.table_drops(job.spark, readings_folder, table, max_files_per_trigger)
    return _wait(job.start(lines, checkpoint, available_now), available_now)


def match_feeds(spark: SparkSession, readings_folder: str, out_dir: str, distance_ms: int = 15_000,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> FeedMatchesJob:
    """Match readings of several feeds that lie at most ``distance_ms`` apart; set those without a match apart.

    Reads Parquet drops of ``seq, feed, line`` rows. Without ``available_now`` the job runs until ``stop()`` is
    called on its ``query``. An output folder belongs to one distance.
    """
    job = FeedMatchesJob(spark, out_dir, distance_ms)
    lines = streams.table_drops(spark, readings_folder, "feed_lines", max_files_per_trigger)
    job.query = _wait(job.start(lines, f"{out_dir}/_checkpoint", available_now), available_now)
    return job


def live_word_count(spark: SparkSession, messages: DataFrame, out_dir: str,
                    available_now: bool = True) -> LiveWordCountJob:
    """Count the words of a topic's current texts (``messages`` is a stream in the Kafka layout).

    Without ``available_now`` the job runs until ``stop()`` is called on its ``query``.
    """
    job = LiveWordCountJob(spark, out_dir)
    job.query = _wait(job.start(messages, f"{out_dir}/_checkpoint", available_now), available_now)
    return job


def range_value_count(spark: SparkSession, cells_path: str, out_dir: str, family: str = "cf",
                      qualifier: str = "key", start: str | None = "1001", stop: str | None = "1006") -> DataFrame:
    """Count each current value of one column over a row-key range; write ``(value,cnt)`` lines.

    ``cells_path`` is a Parquet folder or file of cells. The scan reads only
    the requested column and range; the run ends when the scan ends.
    """
    counts = C.range_value_counts(spark.read.schema(SCHEMAS["cells"]).parquet(cells_path),
                                  family, qualifier, start, stop)
    T.write_text(T.value_counts_text(counts), f"{out_dir}/text")
    return spark.read.option("lineSep", "\n").text(f"{out_dir}/text")



def load_readings_to(spark: SparkSession, lines_path: str, out_dir: str) -> None:
    """Parse a table of ``seq, line`` rows; write readings and rejects as separate outputs.

    Malformed lines never fail the load: they go to ``<out_dir>/rejected``
    with the reason, while accepted readings go to ``<out_dir>/readings``.
    """
    lines = spark.read.schema(SCHEMAS["reading_lines"]).parquet(lines_path)
    load_readings(lines).write.mode("overwrite").parquet(f"{out_dir}/readings")
    rejected_readings(lines).write.mode("overwrite").parquet(f"{out_dir}/rejected")
