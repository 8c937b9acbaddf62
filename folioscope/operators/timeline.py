"""Timeline operators: what came before and after a row of a log, and exact medians.

Keys must not be null unless stated. No key is sorted whole in one task: rows are
ordered within ``(key, hour)``, and a small window over the hours of a key
carries the state from one hour to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.state import hour_bucket


def latest_before(points: DataFrame, log: DataFrame, keys: Sequence[str], at: str, order: Sequence[str],
                  values: Sequence[str], name: str = "last") -> DataFrame:
    """Attach to each point the last row of ``log`` that was there at its time.

    Of the log rows of the point's ``keys`` whose first ``order`` column (a
    timestamp) is not after ``at``, the one with the greatest ``order`` tuple
    counts. It comes as a struct ``name`` of the order columns and ``values``,
    null when there is none.
    """
    hour = [*keys, "_hour"]
    entry = F.struct(*dict.fromkeys([*order, *values]))
    point = F.struct(*[c for c in points.columns if c not in keys])
    both = (points.select(*keys, F.col(at).alias("_at"), point.alias("_point"))
            .unionByName(log.select(*keys, F.col(order[0]).alias("_at"), entry.alias("_entry")), allowMissingColumns=True)
            .withColumn("_hour", hour_bucket("_at")).repartition(*hour))
    # Entries of the same moment come before the point.
    upto = Window.partitionBy(*hour).orderBy("_at", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*hour).agg(F.max("_entry").alias("_end"))
               .select(*hour, F.max("_end").over(earlier).alias("_before")))
    found = both.withColumn("_within", F.max("_entry").over(upto)).where(F.col("_point").isNotNull())
    return found.join(carried, hour).select(*keys, "_point.*", F.coalesce("_within", "_before").alias(name))


def time_to_next(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "micros") -> DataFrame:
    """Add the microseconds from each row to the next one of its key, null for the last.

    ``order`` starts with a timestamp and tells all rows of a key apart.
    """
    hour, at = [*keys, "_hour"], order[0]
    rows = rows.withColumn("_hour", hour_bucket(at)).repartition(*hour)
    starts = (rows.groupBy(*hour).agg(F.min(at).alias("_start"))
              .select(*hour, F.lead("_start").over(Window.partitionBy(*keys).orderBy("_hour")).alias("_later")))
    following = rows.withColumn("_next", F.lead(at).over(Window.partitionBy(*hour).orderBy(*order))).join(starts, hour)
    length = F.unix_micros(F.coalesce("_next", "_later")) - F.unix_micros(at)
    return following.withColumn(name, length).drop("_hour", "_next", "_later")


# Values that are counted together to find out in which range the middle lies.
MEDIAN_RANGE = 1_000_000


def sum_and_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Number, sum and exact median of the whole numbers in ``value``, for each key (nulls are keys too).

    Equal values are counted first, then ranges of values. The middle is then
    searched in its own range only, so a group of any size is never sorted whole.
    Columns: the keys, ``n``, ``total`` (a decimal), ``median``.
    """
    key, part = F.struct(*keys).alias("_key"), ["_key", "_range"]
    counts = (rows.groupBy(key, F.floor(F.col(value) / MEDIAN_RANGE).alias("_range"), F.col(value).alias("_value"))
              .agg(F.count("*").alias("_n")))
    every = Window.partitionBy("_key")
    upto = lambda window: F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    ranges = (counts.groupBy(*part).agg(F.sum(F.col("_value").cast("decimal(20,0)") * F.col("_n")).alias("_sum"), F.sum("_n").alias("_n"))
              .select(*part, "_n", F.sum("_n").over(every).alias("n"), F.sum("_sum").over(every).alias("total"),
                      upto(every.orderBy("_range")).alias("_before")))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1  # places of the two middle values
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    first = F.col("_before") + upto(Window.partitionBy(*part).orderBy("_value"))
    found = counts.join(middle, part).withColumn("_first", first)
    covers = lambda place: ((F.col("_first") < place) & (F.col("_first") + F.col("_n") >= place)).cast("int")
    return (found.groupBy("_key").agg(F.first("n").alias("n"), F.first("total").alias("total"),
                                      (F.sum(F.col("_value") * (covers(low) + covers(high))) / 2).alias("median"))
            .select("_key.*", "n", "total", "median"))
