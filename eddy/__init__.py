"""eddy: keyed analytics on tables and streams, written as Spark DataFrame jobs.

The package turns raw text lines, topic messages, ``word,count,timestamp``
readings and wide-column cells into word counts, running totals, event-time
windows with late-data handling, and range scans and upserts over a versioned
cell table.

Layout:

* ``eddy.functions`` -- column expressions (tokenising, UTF-8 repair, byte codecs,
  reading parser, slot hashing). Everything stays inside the JVM.
* ``eddy.sources`` -- readers for the raw inputs, in batch and as streams.
* ``eddy.operators`` -- ``DataFrame -> DataFrame`` operators (keyed totals,
  ordered prefix aggregates, windows, lateness, cell-table views, approximate
  statistics).
* ``eddy.plans`` -- end-to-end jobs over a folder of Parquet tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``eddy.streaming`` -- Structured Streaming jobs with idempotent sinks.
"""

__version__ = "0.1.0"
