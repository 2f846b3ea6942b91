"""Jobs over the readings feed (``reading_lines``): parsing, lateness and windowed minimum.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table. The windowed-minimum job here is the bounded form of the streaming job
in :mod:`eddy.streaming.window_min`: the same step, run as one batch with an
end-of-input flush.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import late_sessions as S
from eddy.operators import lateness as L
from eddy.operators import matches as M
from eddy.operators import windows as W
from eddy.operators.prefix import prefix_aggregate
from eddy.operators.ranking import top_k_per_group
from eddy.operators.readings import load_readings as _load, rejected_readings as _rejected
from eddy.operators.reduce import Reducer, add_counts, fold_in_order
from eddy.sources.tables import read_table


def readings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings of ``reading_lines``."""
    return _load(read_table(spark, tables_dir, "reading_lines"))


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every reading line into ``seq, word, cnt, ts_ms, ts``."""
    return readings_of(spark, tables_dir)


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail to parse, with the first failing check."""
    return _rejected(read_table(spark, tables_dir, "reading_lines"))


def reading_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every reading against a 3 s disorder watermark and its 15 s window."""
    return L.reading_lateness(readings_of(spark, tables_dir))


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings later than their window's 30 s allowance."""
    return L.late_side_output(L.classify(readings_of(spark, tables_dir)))


def lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, counts of on-time, late and too-late readings."""
    return L.lateness_summary(L.classify(readings_of(spark, tables_dir)))


def lateness_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time minute, counts of on-time, late and too-late readings."""
    return L.lateness_by_minute(L.classify(readings_of(spark, tables_dir)))


def watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings at which the 3 s bounded-disorder watermark advances, with its new value."""
    return L.watermark_progress(readings_of(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of how far each reading trails the largest earlier event time."""
    return L.delay_histogram(readings_of(spark, tables_dir))


def window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and 15 s window, the reading with the smallest count, ignoring lateness."""
    return L.window_min_by(readings_of(spark, tables_dir))


def stream_window_min_by(spark: SparkSession, tables_dir: str,
                         params: L.LatenessParams = L.DEFAULT_PARAMS) -> DataFrame:
    """All emissions of the windowed minimum over the whole feed, end-of-input flush included."""
    classified = L.classify(readings_of(spark, tables_dir), params)
    return L.window_min_step(classified, None, params, final=True).emissions


def window_min_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window table the emissions keep current: last emission and emission count."""
    return upsert_emissions(stream_window_min_by(spark, tables_dir))


def window_min_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the too-late readings add to the stored per-window table, or change in it."""
    step = L.window_min_step(L.classify(readings_of(spark, tables_dir)), None, final=True)
    return L.backfill_changes(upsert_emissions(step.emissions), step.side_output)


def upsert_emissions(emissions: DataFrame) -> DataFrame:
    """Collapse emissions to the last one per (word, window_start).

    Order of emissions: an on-time emission precedes the late ones made after
    it; a null ``emitted_after`` (end of input) is last. Late emissions never
    have a null ``emitted_after``.
    """
    order = F.struct(
        F.col("emitted_after").isNull().alias("at_end"),
        F.coalesce(F.col("emitted_after"), F.lit(0)).alias("after"),
        F.col("winner_seq").alias("winner_seq"), F.col("cnt").alias("cnt"),
        F.col("ts_ms").alias("ts_ms"))
    return (emissions.groupBy("word", "window_start")
            .agg(F.max(order).alias("last"), F.count(F.lit(1)).alias("n_emissions"))
            .select("word", "window_start", F.col("last.cnt").alias("cnt"),
                    F.col("last.ts_ms").alias("ts_ms"), F.col("last.winner_seq").alias("winner_seq"),
                    "n_emissions"))


FEEDS = ("feed-1", "feed-2", "feed-3", "feed-4", "feed-5", "feed-6")


def multi_feed_window_min(spark: SparkSession, tables_dir: str, feeds: Sequence[str] = FEEDS,
                          params: L.LatenessParams = L.DEFAULT_PARAMS) -> DataFrame:
    """Windowed minimum over several feeds whose event time advances with the slowest of them."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return L.accepted_min_by(L.classify_feeds(_load(lines, keep=["feed"]), feeds, params))


def feed_matches(spark: SparkSession, tables_dir: str, distance_ms: int = 15_000) -> DataFrame:
    """Each reading with those of the same word that other feeds sent for nearly the same time."""
    return M.feed_matches(_load(read_table(spark, tables_dir, "feed_lines"), keep=["feed"]), distance_ms)


def stream_sliding_min_by(spark: SparkSession, tables_dir: str, disorder_ms: int = 3_000,
                          allowance_ms: int = 30_000) -> DataFrame:
    """Smallest count per word and 5-minute window every 10 s; a late reading counts in the windows still open."""
    opened = L.with_open_windows(readings_of(spark, tables_dir), SLIDE_SIZE_MS, SLIDE_EVERY_MS,
                                 disorder_ms, allowance_ms)
    return L.open_sliding_min_by(opened, SLIDE_EVERY_MS)


def stream_session_min_by(spark: SparkSession, tables_dir: str, rules: S.SessionRules = S.SessionRules()) -> DataFrame:
    """Smallest count per word and session with a 30-minute gap; late readings extend and merge open sessions."""
    return S.update_sessions(readings_of(spark, tables_dir), rules=rules).sessions


def labelled_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's two outputs as labelled text lines (``count> w : 3``, ``outputTag> w : 3``)."""
    classified = L.classify(readings_of(spark, tables_dir))
    step = L.window_min_step(classified, None, final=True)
    return label_lines(step.emissions, step.side_output)


def label_lines(emissions: DataFrame, side_output: DataFrame,
                main_label: str = "count", side_label: str = "outputTag") -> DataFrame:
    """Render main and side rows as ``label> word : cnt`` text lines."""
    def render(df: DataFrame, label: str) -> DataFrame:
        return df.select(F.lit(label).alias("label"),
                         F.concat(F.lit(f"{label}> "), F.col("word"), F.lit(" : "),
                                  F.col("cnt").cast("string")).alias("line"))
    return render(emissions, main_label).unionByName(render(side_output, side_label))


# Windows and keyed aggregates over readings, whatever their arrival order.

WINDOW_MS = 15_000
SLIDE_SIZE_MS, SLIDE_EVERY_MS = 300_000, 10_000
SESSION_GAP_MS = 1_800_000


def _exact(c):
    return F.col(c).cast("decimal(38,0)")


def _winner_struct():
    return F.struct(F.col("cnt").alias("cnt"), F.col("seq").alias("seq"), F.col("ts_ms").alias("ts_ms"))


def _unpack_winner(col="w"):
    return [F.col(f"{col}.cnt").alias("cnt"), F.col(f"{col}.ts_ms").alias("ts_ms"),
            F.col(f"{col}.seq").alias("winner_seq")]


def tumbling_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and 15 s window: readings, exact sum, minimum and maximum count."""
    return W.tumbling(readings_of(spark, tables_dir), ["word"], "ts_ms", WINDOW_MS, [
        F.count(F.lit(1)).alias("n"), F.sum(_exact("cnt")).alias("sum_cnt"),
        F.min("cnt").alias("min_cnt"), F.max("cnt").alias("max_cnt"),
    ]).select("word", "window_start", "window_end", "n", "sum_cnt", "min_cnt", "max_cnt")


def sliding_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, exact sum of counts in 5-minute windows sliding every 10 s."""
    return W.sliding(readings_of(spark, tables_dir), ["word"], "ts_ms", SLIDE_SIZE_MS, SLIDE_EVERY_MS,
                     [F.count(F.lit(1)).alias("n"), F.sum(_exact("cnt")).alias("s")],
                     [F.sum("n").alias("n"), F.sum("s").alias("sum_cnt")]) \
        .select("word", "window_start", "window_end", "n", "sum_cnt")


def sliding_window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and sliding 5-minute window, the reading with the smallest count."""
    return W.sliding(readings_of(spark, tables_dir), ["word"], "ts_ms", SLIDE_SIZE_MS, SLIDE_EVERY_MS,
                     [F.min(_winner_struct()).alias("w"), F.count(F.lit(1)).alias("n")],
                     [F.min("w").alias("w"), F.sum("n").alias("n_readings")]) \
        .select("word", "window_start", *_unpack_winner(), "n_readings")


def session_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, sessions with a 30-minute gap: extent, readings and exact sum."""
    return W.sessions(readings_of(spark, tables_dir), ["word"], "ts_ms", SESSION_GAP_MS,
                      [F.count(F.lit(1)).alias("n"), F.sum(_exact("cnt")).alias("s")],
                      [F.sum("n").alias("n"), F.sum("s").alias("sum_cnt")]) \
        .select("word", "session_start", "session_end", "n", "sum_cnt")


def session_window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and 30-minute-gap session, the reading with the smallest count."""
    return W.sessions(readings_of(spark, tables_dir), ["word"], "ts_ms", SESSION_GAP_MS,
                      [F.min(_winner_struct()).alias("w"), F.count(F.lit(1)).alias("n")],
                      [F.min("w").alias("w"), F.sum("n").alias("n_readings")]) \
        .select("word", "session_start", *_unpack_winner(), "n_readings")


def reading_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final totals of the rolling reduce that keeps the word and adds the counts."""
    return readings_of(spark, tables_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_exact("cnt")).alias("total"))


def reading_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact sum of counts per word after every reading, in seq order."""
    out = prefix_aggregate(readings_of(spark, tables_dir), _exact("cnt"), "sum", ["seq"],
                           partition_by=["word"], out="running", inclusive=True)
    return out.select("seq", "word", "running")


def approx_reading_quantiles(spark: SparkSession, tables_dir: str, k: int = 4000) -> DataFrame:
    """Per word, median and 99th percentile of counts from a KLL sketch of the BIGINT counts.

    The sketch keeps exact 64-bit values (a double-based sketch would round
    counts above 2**53 to values that never occur) and is merged map-side, so
    a hot word is summarised before the shuffle. With ``k = 4000`` the rank
    error is about 0.1% of the word's readings, and words with at most ``k``
    readings are answered exactly.
    """
    sketch = F.kll_sketch_agg_bigint("cnt", k)
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.5), F.lit(0.99)))
    return (readings_of(spark, tables_dir).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))
            .select("word", "n", quantiles.alias("q"))
            .select("word", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def custom_reduce(spark: SparkSession, tables_dir: str, reducer: Reducer = add_counts,
                  value_schema: str = "cnt decimal(38,0)") -> DataFrame:
    """Fold each word's readings in seq order with a two-record reducer (default: add the counts)."""
    return fold_in_order(readings_of(spark, tables_dir), reducer, "word", "seq", value_schema)


def hourly_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words with the most readings per event-time hour, ties by word."""
    # Hours are cut on epoch microseconds, so they are UTC hours whatever the
    # session time zone is.
    us = F.unix_micros("ts")
    hour_start = F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    counts = (readings_of(spark, tables_dir).where(F.col("ts").isNotNull())
              .groupBy(hour_start.alias("hour_start"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(counts, ["hour_start"], [F.col("n").desc(), F.col("word").asc()], k) \
        .select("hour_start", "rank", "word", "n")


# Reference SQL (DuckDB) over the raw ``reading_lines`` table.

_PARSED_SQL = """
WITH split AS (
  SELECT seq, line, regexp_replace(line, ',+$', '') AS kept FROM reading_lines),
fields AS (
  SELECT seq, line,
         CASE WHEN kept = '' THEN 0 ELSE len(string_split(kept, ',')) END AS n,
         string_split(kept, ',') AS f FROM split),
typed AS (
  SELECT seq, line, n, f[1] AS word,
         CASE WHEN n >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cnt,
         CASE WHEN n >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts_ms
  FROM fields),
parsed AS (
  SELECT *, CASE WHEN n < 3 THEN 'missing_field' WHEN cnt IS NULL THEN 'bad_count'
                 WHEN ts_ms IS NULL THEN 'bad_timestamp' END AS reason FROM typed)
"""

_READINGS_SQL = _PARSED_SQL + """,
readings AS (SELECT seq, word, cnt, ts_ms FROM parsed WHERE reason IS NULL),
classified AS (
  SELECT *, ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS window_start,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM readings),
status AS (
  SELECT *, max_before - 3000 AS watermark,
         CASE WHEN max_before IS NULL OR max_before - 3000 < window_start + 14999 THEN 'on_time'
              WHEN max_before - 3000 < window_start + 14999 + 30000 THEN 'late'
              ELSE 'too_late' END AS status
  FROM classified)
"""

LOAD_READINGS_SQL = _PARSED_SQL + """
SELECT seq, word, cnt, ts_ms, make_timestamp(ts_ms * 1000) AS ts FROM parsed WHERE reason IS NULL
"""

REJECTED_READINGS_SQL = _PARSED_SQL + """
SELECT seq, line, reason FROM parsed WHERE reason IS NOT NULL
"""

READING_LATENESS_SQL = _READINGS_SQL + """
SELECT seq, word, ts_ms, window_start, watermark, status FROM status
"""

LATE_SIDE_OUTPUT_SQL = _READINGS_SQL + """
SELECT seq, word, cnt, ts_ms FROM status WHERE status = 'too_late'
"""

LATENESS_SUMMARY_SQL = _READINGS_SQL + """
SELECT word, count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'too_late') AS n_too_late
FROM status GROUP BY word
"""

DELAY_HISTOGRAM_SQL = _READINGS_SQL + """
SELECT floor((max_before - ts_ms) / 1000)::BIGINT AS bucket_s, count(*) AS n
FROM status WHERE max_before IS NOT NULL GROUP BY 1
"""

WINDOW_MIN_BY_SQL = _READINGS_SQL + """
SELECT word, window_start, min({'c': cnt, 's': seq, 't': ts_ms}).c AS cnt,
       min({'c': cnt, 's': seq, 't': ts_ms}).t AS ts_ms, min({'c': cnt, 's': seq, 't': ts_ms}).s AS winner_seq,
       count(*) AS n_readings
FROM classified GROUP BY word, window_start
"""

STREAM_WINDOW_MIN_BY_SQL = _READINGS_SQL + """,
accepted AS (SELECT * FROM status WHERE status <> 'too_late'),
reach AS (SELECT seq, greatest(coalesce(max_before, ts_ms), ts_ms) AS m FROM status),
on_time AS (
  SELECT word, window_start, min({'c': cnt, 's': seq, 't': ts_ms}) AS w
  FROM accepted WHERE status = 'on_time' GROUP BY word, window_start),
closing AS (
  SELECT o.word, o.window_start, o.w,
         (SELECT min(r.seq) FROM reach r WHERE r.m >= o.window_start + 14999 + 3000) AS emitted_after
  FROM on_time o),
running AS (
  SELECT *, min({'c': cnt, 's': seq, 't': ts_ms}) OVER (
      PARTITION BY word, window_start ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
  FROM accepted)
SELECT word, window_start, 'on_time' AS kind, w.c AS cnt, w.t AS ts_ms, w.s AS winner_seq, emitted_after
FROM closing
UNION ALL
SELECT word, window_start, 'late', w.c, w.t, w.s, seq FROM running WHERE status = 'late'
"""

TUMBLING_WINDOW_STATS_SQL = _READINGS_SQL + """
SELECT word, window_start, window_start + 15000 AS window_end, count(*) AS n,
       sum(cnt::HUGEINT) AS sum_cnt, min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM classified GROUP BY word, window_start
"""

SLIDING_WINDOW_SUM_SQL = _READINGS_SQL + """,
spread AS (
  SELECT word, cnt, ts_ms - (((ts_ms % 10000) + 10000) % 10000) - k * 10000 AS window_start
  FROM readings, range(30) AS t(k))
SELECT word, window_start, window_start + 300000 AS window_end, count(*) AS n, sum(cnt::HUGEINT) AS sum_cnt
FROM spread GROUP BY word, window_start
"""

SLIDING_WINDOW_MIN_BY_SQL = _READINGS_SQL + """,
spread AS (
  SELECT word, cnt, seq, ts_ms, ts_ms - (((ts_ms % 10000) + 10000) % 10000) - k * 10000 AS window_start
  FROM readings, range(30) AS t(k))
SELECT word, window_start, min({'c': cnt, 's': seq, 't': ts_ms}).c AS cnt,
       min({'c': cnt, 's': seq, 't': ts_ms}).t AS ts_ms, min({'c': cnt, 's': seq, 't': ts_ms}).s AS winner_seq,
       count(*) AS n_readings
FROM spread GROUP BY word, window_start
"""

SESSION_WINDOW_MIN_BY_SQL = _READINGS_SQL + """,
ordered AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, seq) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, seq) > 1800000
                 THEN 1 ELSE 0 END AS starts
  FROM readings),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY ts_ms, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered)
SELECT word, min(ts_ms) AS session_start, min({'c': cnt, 's': seq, 't': ts_ms}).c AS cnt,
       min({'c': cnt, 's': seq, 't': ts_ms}).t AS ts_ms, min({'c': cnt, 's': seq, 't': ts_ms}).s AS winner_seq,
       count(*) AS n_readings
FROM numbered GROUP BY word, session
"""

SESSION_WINDOW_STATS_SQL = _READINGS_SQL + """,
ordered AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, seq) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, seq) > 1800000
                 THEN 1 ELSE 0 END AS starts
  FROM readings),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY ts_ms, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered)
SELECT word, min(ts_ms) AS session_start, max(ts_ms) + 1800000 AS session_end, count(*) AS n,
       sum(cnt::HUGEINT) AS sum_cnt
FROM numbered GROUP BY word, session
"""

READING_COUNT_TOTALS_SQL = _READINGS_SQL + """
SELECT word, count(*) AS n, sum(cnt::HUGEINT) AS total FROM readings GROUP BY word
"""

READING_RUNNING_SUM_SQL = _READINGS_SQL + """
SELECT seq, word, sum(cnt::HUGEINT) OVER (PARTITION BY word ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM readings
"""

LATENESS_BY_MINUTE_SQL = _READINGS_SQL + """
SELECT ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_start,
       count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'too_late') AS n_too_late
FROM status GROUP BY 1
"""

WATERMARK_PROGRESS_SQL = _READINGS_SQL + """
SELECT seq, ts_ms, ts_ms - 3000 AS watermark FROM classified
WHERE max_before IS NULL OR ts_ms > max_before
"""

HOURLY_TOP_WORDS_SQL = _READINGS_SQL + """,
counts AS (
  SELECT date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour_start, word, count(*) AS n
  FROM readings GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, word) AS rank FROM counts)
SELECT hour_start, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 10
"""

MULTI_FEED_WINDOW_MIN_SQL = _PARSED_SQL.replace("reading_lines", "feed_lines") + """,
readings AS (
  SELECT p.seq, word, cnt, ts_ms, feed, ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS window_start
  FROM parsed p JOIN feed_lines l ON p.seq = l.seq WHERE reason IS NULL),
seen AS (
  SELECT *, max(ts_ms) FILTER (feed = 'feed-1') OVER earlier AS a, max(ts_ms) FILTER (feed = 'feed-2') OVER earlier AS b,
         max(ts_ms) FILTER (feed = 'feed-3') OVER earlier AS c, max(ts_ms) FILTER (feed = 'feed-4') OVER earlier AS d,
         max(ts_ms) FILTER (feed = 'feed-5') OVER earlier AS e, max(ts_ms) FILTER (feed = 'feed-6') OVER earlier AS f
  FROM readings WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
marked AS (
  SELECT *, CASE WHEN a + b + c + d + e + f IS NOT NULL THEN least(a, b, c, d, e, f) - 3000 END AS watermark FROM seen)
SELECT word, window_start, arg_min(cnt, (cnt, seq)) AS cnt, arg_min(ts_ms, (cnt, seq)) AS ts_ms,
       arg_min(seq, (cnt, seq)) AS winner_seq, count(*) AS n,
       count(*) FILTER (watermark >= window_start + 14999) AS n_late
FROM marked WHERE watermark IS NULL OR watermark < window_start + 44999 GROUP BY word, window_start
"""

STREAM_SLIDING_MIN_BY_SQL = _READINGS_SQL + """,
windows AS (
  SELECT s.*, ts_ms - (((ts_ms % 10000) + 10000) % 10000) - 10000 * k AS start
  FROM status s, range(30) AS r(k))
SELECT word, start AS window_start, count(*) AS n, sum(cnt)::DECIMAL(38,0) AS sum_cnt,
       arg_min(cnt, (cnt, seq)) AS cnt, arg_min(ts_ms, (cnt, seq)) AS ts_ms, arg_min(seq, (cnt, seq)) AS winner_seq
FROM windows WHERE watermark IS NULL OR watermark < start + 329999 GROUP BY word, start
"""

FEED_MATCHES_SQL = _PARSED_SQL.replace("reading_lines", "feed_lines") + """,
readings AS (
  SELECT p.seq, feed, word, cnt, ts_ms FROM parsed p JOIN feed_lines l ON p.seq = l.seq WHERE reason IS NULL)
SELECT a.seq, a.feed, a.word, a.cnt, a.ts_ms, count(b.seq) AS n_matches,
       arg_min(b.seq, (abs(a.ts_ms - b.ts_ms), b.seq)) AS match_seq,
       arg_min(b.cnt, (abs(a.ts_ms - b.ts_ms), b.seq)) AS match_cnt
FROM readings a LEFT JOIN readings b
  ON a.word = b.word AND a.feed <> b.feed AND b.ts_ms BETWEEN a.ts_ms - 15000 AND a.ts_ms + 15000
GROUP BY a.seq, a.feed, a.word, a.cnt, a.ts_ms
"""
