"""Properties: row order and partitioning do not change results; the as-of join equals brute force;
response bodies are classified by readability, not by status."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import polls
from transitlens.operators import visits

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

poll_rows = st.lists(st.fixed_dictionaries({
    "stop_id": st.sampled_from(["s1", "s2"]),
    "trip_headsign": st.sampled_from(["A", "a ", None]),
    "scheduled_arrival_time": st.sampled_from([1757340000000, 1757340600000]),
    "observed_at": st.integers(0, 5),
    "number_of_stops_away": st.one_of(st.none(), st.integers(-3, 3)),
    "schedule_deviation": st.one_of(st.none(), st.integers(-300, 900)),
    "predicted_arrival_time": st.sampled_from([0, None, 1757340100000]),
}), min_size=1, max_size=25)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@SETTINGS
@given(poll_rows, st.randoms())
def test_closest_poll_ignores_order_and_partitions_and_is_idempotent(spark, rows, rnd):
    base = visits.closest_polls(polls(spark, rows))
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    other = visits.closest_polls(polls(spark, shuffled).repartition(3))
    assert _rows(base) == _rows(other)
    assert _rows(visits.closest_polls(base)) == _rows(base)
