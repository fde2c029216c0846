"""The cost of a micro-batch must scale with the keys it touches, not with the total number of keys seen."""

from functools import partial

import pyarrow.dataset as ds
import pytest

from emberline.jobs import maintenance
from emberline.operators import rolling
from emberline.streaming import state as carried
from emberline.streaming.state import SnapshotStore
from tests.compare import rows_of
from tests.helpers import make_df, make_readings


def test_snapshots_are_retained_while_needed_for_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(carried, "_MAX_CHAIN", 3)
    store = SnapshotStore(str(tmp_path))
    retained_snapshots = []
    for batch_id, row in enumerate(
        make_readings((0, 1), (0, 1, "b"), (0, 1, "b"), (0, 1, "b"), (0, 1))
    ):
        with store.for_batch(spark, batch_id) as state:
            [(*_, total)] = rows_of(
                rolling.rolling_sum(make_df(spark, [row]), state=state)
            )
        retained_snapshots.append(
            "".join(sorted(path.name[-1] for path in (tmp_path / "carried").iterdir()))
        )
        assert maintenance.list_expired_snapshots(spark, str(tmp_path)) == []
    assert retained_snapshots == ["0", "01", "012", "0123", "34"] and total == 2
