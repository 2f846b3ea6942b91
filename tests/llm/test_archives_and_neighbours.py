"""WARC round trips and neighbour search against brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In

from eddy.llm.neighbours import nearest_neighbours
from eddy.llm.queries import archived_records
from eddy.llm.warc import WarcReader, register


def test_archives_give_every_page_back(spark, scratch):
    page = "<p>é" + "x" * 200 + "\r\n\r\n</p>"
    rows = [(5, "http://a/1", page), (2, "http://a/\r\n2", page), (9, None, page), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (7, "u", "")]
    register(spark)
    archived_records(spark.createDataFrame(rows, "page_id int, url string, html string")) \
        .write.format("warc").mode("append").save(scratch)
    records = spark.read.format("warc").load(scratch)
    found = {int(r.record_id.split(":")[-1]): r for r in records.collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        again = i in (5, 9)
        assert found[i].record_type == ("revisit" if again else "response")
        assert found[i].refers_to == ("urn:page:2" if again else None)
        assert found[i].payload == (None if again else data) and found[i].payload_bytes == len(data)
        assert found[i].payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
    assert records.where("record_type = 'revisit' and payload_bytes > 10").count() == 2
    reader, size = WarcReader(scratch, payload=True), GreaterThan(("payload_bytes",), 10)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), size])) == [size]
    assert sum(b.num_rows for part in reader.partitions() for b in reader.read(part)) == 2
    assert spark.read.format("warc").option("payload", "false").load(scratch).where("payload is not null").count() == 0


def test_rejected_payloads_of_any_length_are_passed_over(spark, scratch):
    pages = [(1, "u", "a" * 3_000_000), (2, "u", "b" * 200), (2, "u", "b" * 200), (3, "u", "b" * 200), (4, "u", "c" * 70_000)]
    register(spark)
    archived_records(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)) \
        .write.format("warc").mode("append").save(scratch)
    reader = WarcReader(scratch, payload=True)
    assert not list(reader.pushFilters([In(("record_id",), ("urn:page:2", "urn:page:4"))]))
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert sorted((r["record_id"], len(r["payload"])) for r in rows) == [("urn:page:2", 200)] * 2 + [("urn:page:4", 70_000)]
    records = spark.read.format("warc").load(scratch)
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["urn:page:3"]
    assert archived_records(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_neighbours_are_found_and_ordered(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 8))
    vectors[40:60] = vectors[3]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(2000, None), (2020, [0.0] * 8), (2040, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>").withColumn("rank", F.lit("x"))
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, block_rows=256).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        want = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        hits += len({r.vec_id for r in got} & set(want))
    assert hits >= 0.9 * 750 and {r.query_id for r in found} == set(range(0, 1500, 20))


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    two = nearest_neighbours(spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema), F.lit(True)).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in two} == {(1, 1, 2, 2.0), (2, 1, 1, 2.0)}
