"""The block-wise prefix aggregate against a brute-force scan, on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators.prefix import prefix_aggregate

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", "hot"]),
              st.integers(min_value=-(1 << 62), max_value=1 << 62),
              st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))),
    min_size=1, max_size=60, unique_by=lambda r: r[1])


def brute(rows, how, partitioned, inclusive):
    out = {}
    for key, order, value in rows:
        earlier = [v for k, o, v in rows
                   if (k == key or not partitioned) and (o < order or (inclusive and o == order))
                   and v is not None]
        if not earlier:
            out[order] = None
        elif how == "max":
            out[order] = max(earlier)
        elif how == "min":
            out[order] = min(earlier)
        else:
            out[order] = sum(earlier)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, how=st.sampled_from(["max", "min", "sum"]), partitioned=st.booleans(),
       inclusive=st.booleans(), block_bits=st.sampled_from([1, 3, 8]))
def test_prefix_matches_brute_force(spark, rows, how, partitioned, inclusive, block_bits):
    df = spark.createDataFrame(rows, "key string, ord bigint, v bigint")
    value = F.col("v").cast("decimal(38,0)") if how == "sum" else F.col("v")
    out = prefix_aggregate(df, value, how, ["ord"], partition_by=["key"] if partitioned else [],
                           out="p", inclusive=inclusive, block_bits=block_bits, levels=2)
    got = {r.ord: (None if r.p is None else int(r.p)) for r in out.collect()}
    assert got == brute(rows, how, partitioned, inclusive)


def test_prefix_with_composite_order(spark):
    rows = [(f, line, pos) for f in (0, 5, 9) for line in (1, 2) for pos in (0, 1, 2)]
    df = spark.createDataFrame(rows, "f bigint, line int, pos int")
    out = prefix_aggregate(df, F.lit(1).cast("bigint"), "sum", ["f", "line", "pos"], out="n",
                           inclusive=True, block_bits=2)
    got = sorted((r.f, r.line, r.pos, r.n) for r in out.collect())
    assert [n for *_, n in got] == list(range(1, len(rows) + 1))
