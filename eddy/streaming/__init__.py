"""Structured Streaming jobs with idempotent, restartable sinks.

* ``jobs`` -- ready-to-run jobs with checkpoints and text outputs.
* ``totals`` -- running totals, step-by-step counts, compacted topic view, cell writer.
* ``window_min`` -- exact windowed minimum with revisions and side output.
* ``windows`` -- window statistics with Spark's own watermark.
* ``ingest`` -- streaming line and topic ingestion, arrival-time sliding and session counts.
* ``folds`` -- user reducers folded across micro-batches.
* ``tables`` -- per-batch upsert tables merged on read.
"""
