"""Windows that the stored panes cannot form are refused."""

import pytest

from eddy.streaming.windows import session_windows, sliding_windows


def test_lengths_that_panes_do_not_divide_are_refused(spark, scratch):
    spark.createDataFrame([("a", 0, 3, 2, 10)], "word string, first bigint, last bigint, n bigint, step int") \
        .write.parquet(f"{scratch}/panes/batch=0")
    assert sliding_windows(spark, f"{scratch}/panes", 20, 10).count() == 2
    with pytest.raises(ValueError):
        sliding_windows(spark, f"{scratch}/panes", 30, 15)
    with pytest.raises(ValueError):
        session_windows(spark, f"{scratch}/panes", 25)
