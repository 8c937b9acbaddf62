"""Positional pairing, first-substring lookup, value bands and threshold flags."""

import random

from folioscope.operators import (first_containing, pair_by_position, range_lookup,
                                  threshold_flags)


def test_pair_by_position_left_surplus_gets_nulls(spark):
    left = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (2, 0, "a")],
                                 "g long, pos int, label string")
    right = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (2, 1, "x"), (2, 2, "y")],
                                  "g long, pos int, label string")
    got = pair_by_position(left, right, ["g"], ["pos"], ["pos"]).collect()
    pairs = sorted((r.g, r.idx, r.l.label, r.r.label if r.r else None) for r in got)
    assert pairs == [(1, 0, "a", "x"), (1, 1, "b", "y"), (1, 2, "c", None), (2, 0, "a", "x")]


def test_first_containing_rules(spark):
    needles = spark.createDataFrame(
        [(1, "about"), (1, "About"), (1, "a.out"), (1, ""), (1, None), (2, "about")],
        "page_id long, needle string")
    targets = spark.createDataFrame(
        [(1, 0, "#about-us"), (1, 1, "#about"), (1, 2, None)],
        "page_id long, pos int, href string")
    got = {(r.page_id, r.needle): (r.pos, r.href, r.n_matches) for r in
           first_containing(needles, targets, ["page_id"], "needle", "href", "pos").collect()}
    assert got == {(1, "about"): (0, "#about-us", 2), (1, "About"): (None, None, 0),
                   (1, "a.out"): (None, None, 0), (1, ""): (None, None, 0),
                   (1, None): (None, None, 0), (2, "about"): (None, None, 0)}


def _bands(spark):
    return spark.createDataFrame([("A", 0.0, 600.0), ("B", 600.0, 400.0), ("Z", 50.0, 0.0)],
                                 "band_id string, start double, length double")


def test_range_lookup_open_below_closed_above(spark):
    points = spark.createDataFrame([(i, v) for i, v in enumerate(
        [-50.0, 0.0, 550.0, 550.5, 950.0, 951.0, None])], "point_id long, value double")
    got = range_lookup(points, _bands(spark), "value", "start", "length", offset=50.0,
                       band_cols=["band_id"], bin_width=100.0).collect()
    by_point = {r.point_id: r.band_id for r in got}
    assert len(got) == 7
    assert [by_point[i] for i in range(7)] == [None, "A", "A", "B", "B", None, None]


def test_range_lookup_overlap_gives_every_band(spark):
    bands = _bands(spark).unionByName(
        spark.createDataFrame([("C", 500.0, 200.0)], "band_id string, start double, length double"))
    points = spark.createDataFrame([(1, 550.0)], "point_id long, value double")
    got = range_lookup(points, bands, "value", "start", "length", offset=50.0,
                       band_cols=["band_id"], bin_width=100.0).collect()
    assert sorted(r.band_id for r in got) == ["A", "C"]


def test_binned_lookup_equals_brute_force(spark):
    rng = random.Random(7)
    bands = [(f"b{i}", rng.uniform(-100, 900), rng.choice([0.0, -5.0, rng.uniform(1, 400)]))
             for i in range(40)]
    values = [rng.choice([None, 0.0, 50.0, rng.uniform(-200, 1500)]) for _ in range(300)]
    bdf = spark.createDataFrame(bands, "band_id string, start double, length double")
    pdf = spark.createDataFrame(list(enumerate(values)), "point_id long, value double")
    got = list((r.point_id, r.band_id) for r in range_lookup(
        pdf, bdf, "value", "start", "length", offset=50.0, band_cols=["band_id"],
        bin_width=37.0).collect())
    expected = []
    for pid, v in enumerate(values):
        hits = [b for b, s, ln in bands if v is not None and ln > 0 and s - 50 < v <= s - 50 + ln]
        expected += [(pid, b) for b in hits] or [(pid, None)]
    key = lambda t: (t[0], t[1] or "")
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_keyed_lookup_matches_only_own_key(spark):
    bands = spark.createDataFrame([(1, 390, 0, 100.0, 200.0), (1, 768, 0, 0.0, 1000.0)],
                                  "page_id long, viewport_w int, section_pos int, "
                                  "offset_top double, height double")
    points = spark.createDataFrame([(1, 1, 390, 60.0), (2, 1, 390, 40.0), (3, 1, None, 60.0)],
                                   "event_id long, page_id long, viewport_w int, scroll_y double")
    got = {r.event_id: r.section_pos for r in range_lookup(
        points, bands, "scroll_y", "offset_top", "height", offset=50.0,
        keys=["page_id", "viewport_w"], band_cols=["section_pos"]).collect()}
    assert got == {1: 0, 2: None, 3: None}


def test_threshold_flags(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 500.0, 501.0, None, 730.0, 1070.0, 1071.0]],
                               "v double")
    got = threshold_flags(df, "v", {"gt0": (">", 0), "gt500": (">", 500), "le1070": ("<=", 1070),
                                    "le730": ("<=", 730)}).collect()
    assert [(r.gt0, r.gt500) for r in got[:5]] == [
        (False, False), (True, False), (True, False), (True, True), (None, None)]
    assert [(r.le1070, r.le730) for r in got[5:]] == [(True, True), (True, False), (False, False)]
