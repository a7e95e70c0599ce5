"""Stream dedup that forgets: the horizon's edge, batches, restarts and the size of its state."""

from datetime import timedelta

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.test_stream import keyset, msg, write_files
from tripscope.plans.stream_jobs import dedup_recent_messages
from tripscope.sources.stream import stream_table
from tripscope.streaming.recent import kept_rows, start_recent_dedup


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60)), max_size=40), st.integers(0, 15))
def test_kept_rows_equal_a_walk_over_the_messages(messages, horizon):
    messages.sort()
    last, want = {}, []
    for key, at in messages:
        want.append(key not in last or at - last[key] > horizon)
        if want[-1]:
            last[key] = at
    key, at = np.array(messages, np.int64).reshape(-1, 2).T
    assert kept_rows(key, at, np.full(4, np.nan), horizon).tolist() == want


def test_repeats_within_two_hours_go_for_any_batches_and_after_a_stop(spark, scratch):
    a, b = "2024-01-05 10:00:00", "2024-01-06 10:00:00"
    groups = [
        [msg(1, a, 12.0, minutes=0), msg(2, a, 12.0, minutes=60), msg(3, None, None, minutes=61), msg(4, b, 0.0, minutes=62)],
        # 120 minutes after the first is still a repeat; 121 is not, though a dropped one came between.
        [msg(5, a, 12.0, minutes=120), msg(6, a, 12.0, minutes=121), msg(7, None, None, minutes=130), msg(8, b, -0.0, minutes=131),
         msg(9, b, None, minutes=132), msg(10, None, None, error="E1", minutes=133)],
        [msg(11, a, 12.0, minutes=240), msg(12, a, 12.0, minutes=242), msg(13, a, 12.0, minutes=600), msg(14, a, 12.0, minutes=600, partition=1)],
    ]
    want = [(0, 1), (0, 3), (0, 4), (0, 6), (0, 9), (0, 12), (0, 13)]
    for name, parts in (("one", [sum(groups, [])]), ("three", groups)):
        write_files(spark, f"{scratch}/{name}/trip_messages.parquet", parts)
        assert keyset(dedup_recent_messages(spark, f"{scratch}/{name}", max_files=1)) == want
    write_files(spark, f"{scratch}/stop/trip_messages.parquet", groups[:1])
    dedup_recent_messages(spark, f"{scratch}/stop", out=f"{scratch}/state")
    write_files(spark, f"{scratch}/stop/trip_messages.parquet", [groups[0], *groups[1:]])
    assert keyset(dedup_recent_messages(spark, f"{scratch}/stop", out=f"{scratch}/state", max_files=1)) == want


def test_expired_keys_leave_the_state(spark, scratch):
    days = [[msg(100 * d + i, f"2024-01-05 10:00:{i:02d}", float(d), minutes=1440 * d + i) for i in range(50)] for d in range(4)]
    write_files(spark, f"{scratch}/topic", days)
    query = start_recent_dedup(stream_table(spark, f"{scratch}/topic", 1), f"{scratch}/out", f"{scratch}/checkpoint",
                               horizon=timedelta(hours=2))
    query.awaitTermination()
    sizes = [p.stateOperators[0].numRowsTotal for p in query.recentProgress]
    assert spark.read.parquet(f"{scratch}/out").count() == 200
    assert max(sizes) < 3 * 50 * 2
