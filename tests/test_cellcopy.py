"""A stored copy follows the cell table through its change feed."""

from eddy.operators import cells as C
from eddy.sources.cellcopy import CellCopy
from eddy.sources.tables import read_table


def test_feed_applied_twice_and_out_of_turn_gives_the_new_view(spark, odd_dir, scratch):
    cells, since = read_table(spark, odd_dir, "cells"), 1772411400000
    columns = [*C.CELL_KEY, "value"]
    copy = CellCopy(spark, f"{scratch}/copy")
    copy.create(C.live_cells(cells.where(f"version <= {since}")))
    changes = C.change_feed(cells, since)
    assert changes.where("change = 'delete'").count() > 0
    expected = sorted(map(tuple, C.live_cells(cells).select(columns).collect()))
    for batch_id in (1, 1, 2):
        copy.apply(changes, batch_id)
        assert sorted(map(tuple, copy.read().select(columns).collect())) == expected
