"""State operators: per-entity state derived from ordered event logs.

Order columns must be non-null and unique within a key. None of these
operators sorts a whole key in one task:

* ``toggle_state`` is a prefix scan. Rows are cut into time (or position)
  buckets per key; one pass sums each bucket, a small window over the bucket
  summaries gives the state entering each bucket, and a window inside each
  ``(key, bucket)`` finishes the rows. A key that holds a third of all rows is
  spread over its buckets.
* ``active_set``, ``last_state`` and ``latest_value`` are aggregates (map-side
  partial aggregation, so a hot key is combined before the shuffle).
* ``overlay_saved`` is a keyed left join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in values of null keys, per key type (paired with an is-null flag).
_ZERO = {T.LongType: 0, T.IntegerType: 0, T.ShortType: 0, T.StringType: ""}


def _surrogate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by non-null (is_null, value) pairs.

    Equality on the pair is null-safe equality on the key, and the pair can be
    used as plain equi-join and partitioning columns.
    """
    cols: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        zero = F.lit(_ZERO.get(type(dtype))).cast(dtype)
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), zero))
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


def hour_bucket(ts: str) -> Column:
    """Bucket of a timestamp order column: its hour (monotone in the timestamp)."""
    return F.date_trunc("hour", F.col(ts))


def toggle_state(events: DataFrame, keys: Sequence[str], order: Sequence[str], flip: Column,
                 bucket: Column, reset: Column | None = None, initial: bool | Column = False,
                 name: str = "state", distinct_on: Sequence[str] = ()) -> DataFrame:
    """On/off state after every row: flips toggle it, resets set it.

    Per key, rows in ``order``: a row where ``reset`` is not null first sets the
    state to that value, then a row where ``flip`` is true toggles it (a null
    flip is no flip). Before any reset the state starts at ``initial`` (a
    literal or a column constant per key). The result is the state after the
    row, including its own flip.

    ``bucket`` must be a non-decreasing function of the order (for example
    the hour of the leading timestamp); a null bucket sorts first, as null
    order values do. ``distinct_on`` names copy columns (such as an event
    id) whose repeats count once; copies are combined map-side first.

    Output: the keys, the order and copy columns, and ``name``. ``flip``,
    ``reset`` and ``bucket`` may use any input column.
    """
    keys = list(keys)
    order = list(order)
    carry = list(dict.fromkeys([*order, *distinct_on]))
    df, kcols = _surrogate_keys(events, keys)
    literal_init = not isinstance(initial, Column)
    # Only the surrogate keys, order and copy columns and the derived flags
    # pass the shuffle; keys are rebuilt from the surrogates at the end. Both
    # the row pass and the bucket summary then read the very same shuffle
    # output (Spark reuses the exchange) instead of shuffling the log twice.
    df = df.select(
        *kcols, *[F.col(c) for c in carry if c not in keys],
        F.when(flip, 1).otherwise(0).alias("_f"),
        (reset if reset is not None else F.lit(None).cast("boolean")).alias("_r"),
        *([] if literal_init else [initial.alias("_i")]),
        F.struct(bucket.isNotNull().alias("has"), bucket.alias("at")).alias("_b"))
    part = [*kcols, "_b"]
    if distinct_on:
        # Copies are combined map-side before any shuffle, so even a group of
        # copies holding a large share of the rows reaches one task as a few rows.
        df = df.dropDuplicates([*part, *distinct_on])
    df = df.repartition(*part)
    order_cols = [F.col(c) for c in order]
    wb = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    reset_row = F.col("_r").isNotNull()
    df = (df.withColumn("_c", F.sum("_f").over(wb))
            .withColumn("_last", F.last(F.when(reset_row, F.struct(
                F.col("_r").alias("v"), (F.col("_c") - F.col("_f")).alias("base"))),
                ignorenulls=True).over(wb)))
    # One summary row per (key, bucket): flips in it and the state it ends in
    # when it holds a reset.
    summary = (df.groupBy(*part)
               .agg(F.sum("_f").alias("_n"),
                    (F.lit(bool(initial)) if literal_init else F.first("_i")).alias("_i"),
                    F.max_by(F.when(reset_row, F.struct(F.col("_r").alias("v"),
                                                         (F.col("_c") - F.col("_f")).alias("base"))),
                             F.when(reset_row, F.struct(*order_cols))).alias("_lr")))
    summary = summary.withColumn(
        "_end", F.col("_lr.v") != ((F.col("_n") - F.col("_lr.base")) % 2 == 1))
    wk = Window.partitionBy(*kcols).orderBy("_b")
    prev = wk.rowsBetween(Window.unboundedPreceding, -1)
    upto = wk.rowsBetween(Window.unboundedPreceding, 0)
    summary = (summary
               .withColumn("_pin", F.sum("_n").over(upto))
               .withColumn("_pprev", F.coalesce(F.sum("_n").over(prev), F.lit(0)))
               .withColumn("_lb", F.last(F.when(F.col("_lr").isNotNull(), F.struct(
                   F.col("_end").alias("end"), F.col("_pin").alias("p"))), ignorenulls=True).over(prev)))
    start = (summary.select(
        *part,
        F.when(F.col("_lb").isNull(), F.col("_i") != (F.col("_pprev") % 2 == 1))
         .otherwise(F.col("_lb.end") != ((F.col("_pprev") - F.col("_lb.p")) % 2 == 1))
         .alias("_start")))
    out = df.join(start, part, "inner")
    entering = F.col("_start") if literal_init else F.coalesce(F.col("_start"), F.col("_i"))
    state = (F.when(F.col("_last").isNull(), entering != (F.col("_c") % 2 == 1))
             .otherwise(F.col("_last.v") != ((F.col("_c") - F.col("_last.base")) % 2 == 1)))
    rebuilt = [F.when(F.col(f"_kn{i}"), F.lit(None)).otherwise(F.col(f"_kv{i}"))
               .cast(events.schema[k].dataType).alias(k) for i, k in enumerate(keys)]
    return out.select(*rebuilt, *[F.col(c) for c in carry if c not in keys], state.alias(name))


def active_set(events: DataFrame, keys: Sequence[str], order: Sequence[str], item: Column,
               add: Column, clear: Column, item_name: str = "item") -> DataFrame:
    """Items added since each key's last clear: one row per ``(keys, item)``.

    Adding is idempotent and never evicts other items; a clear empties the
    key. A row that both adds and clears counts as a clear. A key without a
    clear keeps all its items. Two aggregates (the last clear per key, the
    last add per item) and a join on the key; no window.
    """
    keys = list(keys)
    o = F.struct(*[F.col(c) for c in order])
    clears = (events.where(clear)
              .groupBy(*keys).agg(F.max(o).alias("_clear")))
    adds = (events.where(add & ~F.coalesce(clear, F.lit(False)) & item.isNotNull())
            .withColumn(item_name, item)
            .groupBy(*keys, item_name).agg(F.max(o).alias("_add")))
    cond = F.lit(True)
    for k in keys:
        cond = cond & adds[k].eqNullSafe(clears[k])
    joined = adds.join(clears, cond, "left")
    return (joined.where(clears["_clear"].isNull() | (adds["_add"] > clears["_clear"]))
            .select(*[adds[k] for k in keys], adds[item_name]))


def last_state(events: DataFrame, keys: Sequence[str], order: Sequence[str],
               relevant: Column, value: Column, default: Column, name: str) -> DataFrame:
    """Per key, ``value`` of the last relevant row (``default`` when none).

    One row per distinct key of the input, relevant rows or not. One
    aggregate with a struct ``max`` over the order.
    """
    o = F.struct(*[F.col(c) for c in order], value.alias("_v"))
    return (events.groupBy(*keys)
            .agg(F.max(F.when(relevant, o)).alias("_m"))
            .select(*keys, F.coalesce(F.col("_m._v"), default).alias(name)))


def latest_value(events: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """The row with the greatest order tuple per key (null-safe keys).

    Output: keys, then ``values`` taken together from that one row. Ties on
    the order tuple go to the greatest ``values`` tuple. The struct ``max``
    combines map-side, so the shuffle carries one row per key and partition.
    """
    o = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *values])])
    return (events.groupBy(*keys)
            .agg(F.max(o).alias("_m"))
            .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in values if c not in keys]))


def overlay_saved(entities: DataFrame, saved: DataFrame, keys: Sequence[str] | Column,
                  gate: str, flags: Mapping[str, tuple[str, str, bool]],
                  how: str = "left") -> DataFrame:
    """Apply saved settings to entities and default the rest.

    One gate column controls every flag: without a saved row, or with a null
    or empty gate value, every flag takes its default. Otherwise each flag
    ``name -> (column, on_value, default)`` is true exactly when its column
    equals its on-value (an unknown or null value means off).
    """
    joined = entities.join(saved, keys, how)
    g = F.col(gate)
    gated = g.isNull() | (g == F.lit(""))
    return joined.withColumns({
        name: F.when(gated, F.lit(default)).otherwise(
            F.coalesce(F.col(col) == F.lit(on_value), F.lit(False)))
        for name, (col, on_value, default) in flags.items()
    })
