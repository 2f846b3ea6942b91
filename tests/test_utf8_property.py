"""Per-byte UTF-8 repair on the JVM against the plain-Python model, on random bytes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eddy.functions.text import decode_utf8, is_valid_utf8
from tests import models

# Bytes drawn mostly from the interesting ranges: ASCII, continuation bytes,
# lead bytes of 2-, 3- and 4-byte sequences (with surrogate and overlong
# starts), and bytes that never occur in UTF-8.
interesting = st.sampled_from([0x41, 0x0A, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0, 0xC1, 0xC2, 0xDF,
                               0xE0, 0xE1, 0xED, 0xEE, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFE, 0xFF])
chunks = st.lists(st.one_of(interesting, st.integers(0, 255)), max_size=12).map(bytes)
texts = st.text(max_size=4).map(lambda s: s.encode("utf-8"))
values = st.lists(st.lists(st.one_of(chunks, texts), max_size=4).map(b"".join), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(blobs=values)
def test_decode_matches_per_byte_model(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    got = [(r.t, r.v) for r in df.select(decode_utf8("b").alias("t"), is_valid_utf8("b").alias("v")).collect()]
    want = []
    for b in blobs:
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        want.append((models.decode_per_byte(b), valid))
    assert got == want
