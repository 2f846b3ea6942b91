"""Word count over a topic's current texts: against a replay of its messages, and as a stream."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eddy.plans import topics
from eddy.sources.streams import table_drops
from eddy.streaming.jobs import live_word_count
from eddy.streaming.live_counts import LiveWordCountJob
from tests import models

MESSAGE = "partition int, offset bigint, key binary, value binary"


def _replayed(messages) -> dict[str, int]:
    texts = {}
    for m in sorted(messages, key=lambda m: (m["partition"], m["offset"])):
        key = (m["partition"], m["key"]) if m["key"] is not None else object()
        texts[key] = m["value"]
    return dict(Counter(t for v in texts.values() if v is not None for t in models.java_tokens(models.decode_per_byte(v))))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_equals_replay_of_messages(spark, request, which):
    folder = request.getfixturevalue(which)
    messages = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    assert dict(map(tuple, topics.topic_live_word_count(spark, folder).collect())) == _replayed(messages)


def test_stream_stopped_resumed_and_replayed_equals_batch(spark, tiny_dir, scratch):
    out_dir, drops = f"{scratch}/out", f"{scratch}/drops"
    os.makedirs(drops)
    messages = pq.read_table(os.path.join(tiny_dir, "topic_messages.parquet")).sort_by("offset")
    third = messages.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(messages.slice(i * third, third), f"{drops}/{i}.parquet")
        job = live_word_count(spark, table_drops(spark, drops, "topic_messages"), out_dir)
        assert dict(map(tuple, job.totals().collect())) == _replayed(messages.slice(0, (i + 1) * third).to_pylist())
    job.process(spark.read.parquet(f"{drops}/2.parquet"), 2)
    assert dict(map(tuple, job.totals().collect())) == _replayed(messages.to_pylist())


def test_replaced_repeated_and_removed_texts(spark, scratch):
    """Made-up messages: a text sent again, a late older one, a tombstone, and words that fall to zero."""
    batches = [
        ([(0, 0, b"k", b"a b a"), (0, 1, None, b"a"), (1, 0, b"k", b"z")], {"a": 3, "b": 1, "z": 1}),
        ([(0, 5, b"k", b"a b a"), (0, 6, None, None)], {"a": 3, "b": 1, "z": 1}),
        ([(0, 3, b"k", b"old"), (1, 1, b"k", None)], {"a": 3, "b": 1}),
        ([(0, 7, b"k", b""), (1, 0, b"k", b"z")], {"a": 1, "": 1}),
    ]
    job = LiveWordCountJob(spark, scratch, compact_every=2)
    for batch_id, (rows, expected) in enumerate(batches):
        for _ in range(2):
            job.process(spark.createDataFrame(rows, MESSAGE), batch_id)
            assert dict(map(tuple, job.totals().collect())) == expected
