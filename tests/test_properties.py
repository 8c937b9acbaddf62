"""Results do not depend on how the input is partitioned or ordered."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from folioscope.operators import (active_set, hour_bucket, latest_value, pair_within,
                                  range_lookup, toggle_state)
from tests.oracle import spark_rows

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(21)
    rows = [(i, rng.choice([1, 2, 3, 4, None]),
             T0 + dt.timedelta(minutes=rng.randrange(0, 3000)),
             rng.choice(["flip", "add", "clear", "other"]), rng.randrange(0, 5))
            for i in range(600)]
    return spark.createDataFrame(rows, "id long, k long, ts timestamp, kind string, item long")


def _layouts(df):
    return [df, df.repartition(7), df.coalesce(1), df.orderBy(F.rand(3)).repartition(3, "id")]


def test_toggle_state_partition_free(log):
    results = [spark_rows(toggle_state(d, ["k"], ["ts", "id"], F.col("kind") == "flip",
                                       hour_bucket("ts"), distinct_on=["id"]))
               for d in _layouts(log)]
    assert all(r == results[0] for r in results)


def test_active_set_partition_free(log):
    results = [spark_rows(active_set(d, ["k"], ["ts", "id"], F.col("item"),
                                     F.col("kind") == "add", F.col("kind") == "clear"))
               for d in _layouts(log)]
    assert all(r == results[0] for r in results)


def test_latest_value_partition_free(log):
    results = [spark_rows(latest_value(d, ["k", "kind"], ["ts", "id"], ["item", "id"]))
               for d in _layouts(log)]
    assert all(r == results[0] for r in results)


def test_pairing_partition_free(log):
    results = [spark_rows(pair_within(d.where(F.col("k").isNotNull()), ["k"], ["ts", "id"],
                                      F.col("kind") == "add", F.col("kind") == "clear",
                                      ["id"], ["id"]))
               for d in _layouts(log)]
    assert all(r == results[0] for r in results)


def test_range_lookup_partition_free(spark, log):
    bands = spark.createDataFrame([(b, b * 7.0, 10.0) for b in range(10)],
                                  "band long, start double, length double")
    points = log.select("id", F.col("item").cast("double").alias("v"))
    results = [spark_rows(range_lookup(d, bands, "v", "start", "length", offset=2.0,
                                       band_cols=["band"], bin_width=5.0))
               for d in _layouts(points)]
    assert all(r == results[0] for r in results)


def test_bucketed_pairing_equals_single_pass(log):
    rows = log.where(F.col("k").isNotNull())
    args = (["k"], ["ts", "id"], F.col("kind") == "add", F.col("kind") == "clear", ["id"], ["id"])
    plain = spark_rows(pair_within(rows, *args))
    bucketed = spark_rows(pair_within(rows, *args, bucket=F.date_trunc("hour", "ts")))
    assert plain == bucketed
    assert len(plain) > 0
