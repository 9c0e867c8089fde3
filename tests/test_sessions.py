"""Ordered-sequence jobs against DuckDB window queries, and the history merge laws."""

import random

import pytest
from encore.plans import history, jobs
from encore.sources.tables import fresh_location


def test_history_takes_events_in_any_order(spark):
    """Invented users with late, repeated and simultaneous events, merged in shuffled portions."""
    chance = random.Random(6)
    events = [(f"u{chance.randrange(4)}", chance.randrange(25), chance.randrange(3), chance.choice(["free", "paid"])) for _ in range(90)]
    expected = []
    for user in {e[0] for e in events}:
        ordered = sorted(e[1:] for e in set(events) if e[0] == user)
        starts = [e for i, e in enumerate(ordered) if i == 0 or ordered[i - 1][2] != e[2]]
        for (ts, _, level), after in zip(starts, [*(s[0] for s in starts[1:]), None]):
            expected.append((user, level, ts, after, after is None))
    chance.shuffle(events)
    root = fresh_location(spark, "history")
    schema = "userId string, ts bigint, itemInSession bigint, level string"
    for start in (0, 30, 60, 15):  # the last portion has come before
        history.merge_into_history(spark, spark.createDataFrame(events[start : start + 30], schema), root, batch=str(start))
    rows = lambda: sorted(map(tuple, history.read_history(spark, root).collect()), key=repr)
    assert rows() == sorted(expected, key=repr)
    history.merge_into_history(spark, spark.createDataFrame([("", 1, 1, "free"), (None, 1, 1, "free"), ("u1", None, 1, "free")], schema), root)
    assert rows() == sorted(expected, key=repr)
