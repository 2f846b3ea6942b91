"""DataFrame operators.

* ``prefix`` -- block-wise ordered prefix aggregates (running max, min, sum).
* ``readings`` -- parse reading lines into readings and rejects.
* ``lateness`` -- watermark, lateness status, windowed minimum with revisions.
* ``windows`` -- tumbling, sliding (panes) and session (gap buckets) windows.
* ``text`` -- lines, tokens, token counts, running counts, re-deliveries.
* ``topics`` -- compacted view, partition and key statistics, duplicates.
* ``cells`` -- live, as-of, range, prefix and column views of a cell table; compaction.
* ``upserts`` -- slot assignment and the cells a count writer stores.
* ``approx`` -- distinct estimates and heavy hitters.
* ``ranking`` -- top-k per group and overall.
* ``reduce`` -- ordered folds with a user reducer.
* ``flat_map`` -- one record to many with Python logic.
"""
