"""Timeline operators agree with a plain replay of each key, across hours and with ties."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from folioscope.operators import latest_before, sum_and_median, time_to_next, timeline

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def moments(rng, n):
    """Times over three days, many of them equal or on the hour."""
    return [START + dt.timedelta(minutes=rng.choice([0, 15, 60, 61]) * rng.randrange(70)) for _ in range(n)]


def test_latest_before_matches_replay(spark):
    rng = random.Random(1)
    points = [(i, rng.randrange(5), at) for i, at in enumerate(moments(rng, 300))]
    log = [(rng.randrange(4), at, rng.randrange(3), i, rng.choice(["a", None])) for i, at in enumerate(moments(rng, 80))]
    found = latest_before(spark.createDataFrame(points, "id long, key int, at timestamp"),
                          spark.createDataFrame(log, "key int, written timestamp, seq int, write_id long, value string"),
                          ["key"], "at", ["written", "seq", "write_id"], ["value"])
    expected = {}
    for i, key, at in points:
        before = [(w[1:4], w[4]) for w in log if w[0] == key and w[1] <= at]
        expected[i] = (max(before, key=lambda w: w[0])[0][2], max(before, key=lambda w: w[0])[1]) if before else None
    assert {r.id: r.last and (r.last.write_id, r.last.value) for r in found.collect()} == expected
    assert None in expected.values()


def test_time_to_next_matches_replay(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(5), at) for i, at in enumerate(moments(rng, 300))]
    found = time_to_next(spark.createDataFrame(rows, "id long, key int, at timestamp"), ["key"], ["at", "id"])
    expected = {}
    for key in range(5):
        ordered = sorted((at, i) for i, k, at in rows if k == key)
        ends = [at for at, _ in ordered[1:]] + [None]
        expected |= {i: end and (end - at) // dt.timedelta(microseconds=1) for (at, i), end in zip(ordered, ends)}
    assert {r.id: r.micros for r in found.collect()} == expected


@pytest.mark.parametrize("width", [1, 7, timeline.MEDIAN_RANGE])
def test_sum_and_median_of_groups(spark, monkeypatch, width):
    monkeypatch.setattr(timeline, "MEDIAN_RANGE", width)
    rng = random.Random(3)
    groups = {(1, "a"): [5], (1, None): [3, 4], (None, None): [0] * 50 + [9] * 50, (2, "b"): [0] * 51 + [9] * 50,
              (3, "c"): [rng.randrange(40) for _ in range(101)], (4, "d"): [rng.randrange(10**9) for _ in range(100)]}
    rows = [(*key, value) for key, values in groups.items() for value in values]
    rng.shuffle(rows)
    found = sum_and_median(spark.createDataFrame(rows, "k int, name string, value long"), ["k", "name"], "value")
    assert {(r.k, r.name): (r.n, r.total, r.median) for r in found.collect()} == {
        key: (len(values), Decimal(sum(values)), statistics.median(values)) for key, values in groups.items()}
