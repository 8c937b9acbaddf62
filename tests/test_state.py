"""State operators against brute-force replays of small logs with odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from folioscope.operators import (active_set, hour_bucket, last_state, latest_value,
                                  overlay_saved, toggle_state)

T0 = dt.datetime(2026, 3, 1)


def _log(rng, n=400):
    rows = []
    for i in range(n):
        key = rng.choice([1, 2, 3, None])
        ts = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
        kind = rng.choice(["flip", "flip", "other", "reset_on", "reset_off", None])
        rows.append((i, key, ts, kind))
    return rows


def _brute_toggle(rows, initial=False):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, items in by_key.items():
        state = initial
        for i, _, ts, kind in sorted(items, key=lambda r: (r[2], r[0])):
            if kind == "reset_on":
                state = True
            elif kind == "reset_off":
                state = False
            if kind == "flip":
                state = not state
            out[i] = state
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, k long, ts timestamp, kind string")


def test_toggle_state_matches_replay_across_buckets(spark):
    rng = random.Random(3)
    rows = _log(rng)
    df = _df(spark, rows + rows[:20])  # repeated rows count once
    flip = F.col("kind") == "flip"
    got = toggle_state(df, ["k"], ["ts", "id"], flip, hour_bucket("ts"), distinct_on=["id"])
    assert got.count() == len(rows)
    want = _brute_toggle([r if r[3] == "flip" else (*r[:3], "other") for r in rows])
    assert {r.id: r.state for r in got.collect()} == want


def test_toggle_state_with_resets(spark):
    rng = random.Random(5)
    rows = _log(rng)
    reset = (F.when(F.col("kind") == "reset_on", F.lit(True))
             .when(F.col("kind") == "reset_off", F.lit(False)))
    got = toggle_state(_df(spark, rows), ["k"], ["ts", "id"], F.col("kind") == "flip",
                       hour_bucket("ts"), reset=reset, name="on")
    assert {r.id: r.on for r in got.collect()} == _brute_toggle(rows)


def test_toggle_state_initial_on_and_null_flip(spark):
    rows = [(0, 1, T0, "flip"), (1, 1, T0 + dt.timedelta(seconds=1), None),
            (2, 1, T0 + dt.timedelta(seconds=2), "flip"), (3, 1, T0 + dt.timedelta(seconds=3), "flip")]
    got = toggle_state(_df(spark, rows), ["k"], ["ts", "id"], F.col("kind") == "flip",
                       hour_bucket("ts"), initial=True)
    assert [r.state for r in got.orderBy("id").collect()] == [False, False, True, False]


def test_active_set(spark):
    rows = [(1, 0, "add", 0), (1, 1, "reset", None), (1, 2, "add", 1), (1, 3, "add", 2),
            (1, 4, "add", 1), (2, 0, "add", 0), (3, 0, "add", 0), (3, 1, "reset", None),
            (None, 0, "add", 5), (None, 1, "reset", None), (None, 2, "add", 6)]
    df = spark.createDataFrame(rows, "k long, seq long, action string, item long")
    got = active_set(df, ["k"], ["seq"], F.col("item"), F.col("action") == "add",
                     F.col("action") == "reset").collect()
    assert sorted((r.k if r.k is not None else -1, r.item) for r in got) == [
        (-1, 6), (1, 1), (1, 2), (2, 0)]


def test_latest_value_by_order_not_arrival(spark):
    rows = [(1, 2, "dark"), (1, 1, "light"), (2, 1, "dark"), (2, 2, None)]
    df = spark.createDataFrame(rows, "k long, seq long, value string")
    got = {r.k: r.value for r in latest_value(df, ["k"], ["seq"], ["value"]).collect()}
    assert got == {1: "dark", 2: None}


def test_last_state_defaults(spark):
    rows = [(1, 0, "open"), (1, 1, "close"), (2, 0, "open"), (3, 0, "other")]
    df = spark.createDataFrame(rows, "k long, seq long, a string")
    got = {r.k: r.is_open for r in last_state(
        df, ["k"], ["seq"], F.col("a").isin("open", "close"), F.col("a") == "open",
        F.lit(False), "is_open").collect()}
    assert got == {1: False, 2: True, 3: False}


def test_overlay_saved_gate(spark):
    ents = spark.createDataFrame([(i,) for i in range(6)], "k long")
    saved = spark.createDataFrame(
        [(0, "dark", "sun"), (1, "dark", None), (2, "blue", "sun"), (3, None, "sun"),
         (4, "", "sun")], "k long, theme string, icon string")
    got = {r.k: (r.dark, r.sun) for r in overlay_saved(
        ents, saved, "k", "theme", {"dark": ("theme", "dark", False),
                                     "sun": ("icon", "sun", False)}).collect()}
    assert got == {0: (True, True), 1: (True, False), 2: (False, True), 3: (False, False),
                   4: (False, False), 5: (False, False)}
