"""Lookup operators: positional pairing, first substring match, value bands, flags.

All of them are declarative DataFrame plans. Joins are equi-joins on the
caller's keys with the extra predicate as a join condition, so Catalyst picks
broadcast or sort-merge by measured size and AQE can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


# ---------------------------------------------------------------- pairing

def pair_within(rows: DataFrame, keys: Sequence[str], order: Sequence[str], left: Column,
                right: Column, left_cols: Sequence[str], right_cols: Sequence[str],
                idx: str = "idx", bucket: Column | None = None) -> DataFrame:
    """Pair the i-th left row with the i-th right row of each key group, both sides in one frame.

    ``left`` and ``right`` mark the rows of each side (a row may be on both);
    each side is numbered 0, 1, ... by ``order`` within its key. Output: the
    keys, ``idx``, a struct ``l`` of ``left_cols`` of the left row and a
    struct ``r`` of ``right_cols`` of the matching right row (null when the
    right side has no row of that index). Surplus right rows are dropped.

    One window per key numbers both sides; each row then becomes one entry per
    side it belongs to, and an aggregate on ``(keys, idx)`` gathers the pairs.
    The aggregate and the entry step run on the window's key partitioning, so
    the rows are shuffled once.

    With ``bucket`` (a non-decreasing function of the order, such as a range
    of turn numbers) a key is numbered in pieces: per-bucket side counts come
    from a map-side combined aggregate, a small window over them gives each
    bucket's starting numbers, and the rows are numbered within
    ``(key, bucket)``. A key holding a large share of all rows is then spread
    over its buckets, at the price of a second shuffle for the pair gathering.
    Keys must not be null.
    """
    keys = list(keys)
    is_l = F.coalesce(left, F.lit(False))
    is_r = F.coalesce(right, F.lit(False))
    if bucket is not None:
        return _pair_by_buckets(rows, keys, order, is_l, is_r, left_cols, right_cols, idx, bucket)
    w = (Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (rows.withColumn("_nl", F.count_if(is_l).over(w))
                .withColumn("_nr", F.count_if(is_r).over(w)))
    return _gather_pairs(numbered, keys, is_l, is_r, left_cols, right_cols, idx)


def _pair_by_buckets(rows: DataFrame, keys: list[str], order: Sequence[str], is_l: Column,
                     is_r: Column, left_cols: Sequence[str], right_cols: Sequence[str],
                     idx: str, bucket: Column) -> DataFrame:
    df = rows.withColumn("_b", F.struct(bucket.isNotNull().alias("has"), bucket.alias("at")))
    totals = (df.groupBy(*keys, "_b")
              .agg(F.count_if(is_l).alias("_tl"), F.count_if(is_r).alias("_tr")))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_b",
                           F.coalesce(F.sum("_tl").over(before), F.lit(0)).alias("_sl"),
                           F.coalesce(F.sum("_tr").over(before), F.lit(0)).alias("_sr"))
    wb = (Window.partitionBy(*keys, "_b").orderBy(*[F.col(c) for c in order])
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (df.repartition(*keys, "_b")
                .withColumn("_nl", F.count_if(is_l).over(wb))
                .withColumn("_nr", F.count_if(is_r).over(wb))
                .join(starts, [*keys, "_b"])
                .withColumn("_nl", F.col("_nl") + F.col("_sl"))
                .withColumn("_nr", F.col("_nr") + F.col("_sr")))
    return _gather_pairs(numbered, keys, is_l, is_r, left_cols, right_cols, idx)


def _gather_pairs(numbered: DataFrame, keys: list[str], is_l: Column, is_r: Column,
                  left_cols: Sequence[str], right_cols: Sequence[str], idx: str) -> DataFrame:
    lstruct = F.struct(*[F.col(c) for c in left_cols])
    rstruct = F.struct(*[F.col(c) for c in right_cols])
    no_l = F.lit(None).cast(numbered.select(lstruct).schema[0].dataType)
    no_r = F.lit(None).cast(numbered.select(rstruct).schema[0].dataType)

    def entry(i: Column, l: Column, r: Column) -> Column:
        return F.struct(i.cast("int").alias("i"), l.alias("l"), r.alias("r"))

    entries = numbered.select(*keys, F.explode(F.filter(F.array(
        F.when(is_l, entry(F.col("_nl") - 1, lstruct, no_r)),
        F.when(is_r, entry(F.col("_nr") - 1, no_l, rstruct))),
        lambda e: e.isNotNull())).alias("_e"))
    pairs = (entries.groupBy(*keys, F.col("_e.i").alias(idx))
             .agg(F.first("_e.l", ignorenulls=True).alias("l"),
                  F.first("_e.r", ignorenulls=True).alias("r")))
    return pairs.where(F.col("l").isNotNull())


def pair_by_position(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     left_order: Sequence[str], right_order: Sequence[str],
                     idx: str = "idx") -> DataFrame:
    """Pair the i-th left row with the i-th right row of each key group.

    Rows are numbered 0, 1, ... per key by their order columns (the same
    number of order columns on both sides). Output as ``pair_within``, with
    ``l`` holding all non-key left columns and ``r`` all non-key right ones.
    """
    keys = list(keys)
    if len(left_order) != len(right_order):
        raise ValueError("left_order and right_order need the same length")
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lsel = left.select(*keys, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(left_order)],
                       F.struct(*lcols).alias("_ls"), F.lit(True).alias("_isl"))
    rsel = right.select(*keys, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
                        F.struct(*rcols).alias("_rs"), F.lit(False).alias("_isl"))
    both = lsel.unionByName(rsel, allowMissingColumns=True)
    order = [f"_o{i}" for i in range(len(left_order))] + ["_isl"]
    pairs = pair_within(both, keys, order, F.col("_isl"), ~F.col("_isl"), ["_ls"], ["_rs"], idx)
    return pairs.select(*keys, idx, F.col("l._ls").alias("l"), F.col("r._rs").alias("r"))


# ---------------------------------------------------------- first contains

def first_containing(needles: DataFrame, targets: DataFrame, keys: Sequence[str],
                     needle: str, haystack: str, order: str,
                     carry: Sequence[str] = (), null_safe: bool = False) -> DataFrame:
    """For each distinct ``(keys, needle)``, the first target whose text contains it.

    The match is a literal, case-sensitive substring test; an empty or null
    needle and a null haystack never match. Output: keys, ``needle``,
    ``order`` and ``haystack`` of the lowest-``order`` matching target plus
    ``carry`` columns of it (nulls when none), and ``n_matches``.

    Candidates only meet within a key group, and the aggregate that picks the
    first match runs on the join's key partitioning (no second shuffle). Keys
    are compared with plain equality, which keeps an existing partitioning of
    both sides usable; ``null_safe=True`` makes null keys meet each other.
    """
    keys = list(keys)
    # Distinct needles, made inside the key partitioning the join needs next.
    n = needles.select(*keys, needle).repartition(*keys).dropDuplicates()
    # Rename the target side so that both sides may come from one frame.
    tk = {k: f"_t_{k}" for k in keys}
    t = targets.select(*[F.col(k).alias(tk[k]) for k in keys],
                       F.col(order).alias("_t_order"), F.col(haystack).alias("_t_hay"),
                       *[F.col(c).alias(f"_t_c{i}") for i, c in enumerate(carry)])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k).eqNullSafe(F.col(tk[k])) if null_safe else F.col(k) == F.col(tk[k]))
    cond = cond & (F.length(F.col(needle)) > 0) & F.col("_t_hay").contains(F.col(needle))
    joined = n.join(t, cond, "left")
    hit = F.col("_t_order").isNotNull()
    picked = F.min(F.when(hit, F.struct(
        F.col("_t_order").alias(order), F.col("_t_hay").alias(haystack),
        *[F.col(f"_t_c{i}").alias(c) for i, c in enumerate(carry)])))
    return (joined.groupBy(*keys, needle)
            .agg(picked.alias("_m"), F.count_if(hit).alias("n_matches"))
            .select(*keys, needle, F.col(f"_m.{order}").alias(order),
                    F.col(f"_m.{haystack}").alias(haystack),
                    *[F.col(f"_m.{c}").alias(c) for c in carry],
                    F.col("n_matches").cast("long").alias("n_matches")))


# ------------------------------------------------------------------ bands

def range_lookup(points: DataFrame, bands: DataFrame, value: str, start: str, length: str,
                 offset: float = 0.0, keys: Sequence[str] = (),
                 band_cols: Sequence[str] = (), bin_width: float | None = None) -> DataFrame:
    """Attach every band that contains each point's value.

    With ``lo = start - offset`` a band holds a value when
    ``lo < value <= lo + length`` (open below, closed above). Bands with
    ``length <= 0`` hold nothing and overlapping bands can both match. Every
    point survives: one row per (point, matching band), or one row with null
    band columns when nothing matches or the value is null.

    With ``keys`` the bands are joined on the keys (a point only meets the
    few bands of its key). Without keys, bands are cut into bins of
    ``bin_width`` and met on the bin of the value, so the lookup stays an
    equi-join however many bands there are; a value lies in one bin, so no
    pair is produced twice.
    """
    keys = list(keys)
    lo = F.col(start) - F.lit(offset)
    b = (bands.where(F.col(length) > 0)
         .select(*keys, *band_cols, lo.alias("_lo"), (lo + F.col(length)).alias("_hi")))
    p = points
    if keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & (p[k] == b[k])
    else:
        if bin_width is None:
            raise ValueError("keyless range_lookup needs bin_width")
        w = F.lit(float(bin_width))
        b = b.withColumn("_bin", F.explode(F.sequence(
            F.floor(F.col("_lo") / w), F.floor(F.col("_hi") / w))))
        p = p.withColumn("_bin", F.floor(F.col(value) / w))
        cond = p["_bin"] == b["_bin"]
    cond = cond & (b["_lo"] < p[value]) & (p[value] <= b["_hi"])
    out = p.join(b, cond, "left")
    return out.select(*[p[c] for c in points.columns], *[b[c] for c in band_cols])


# ------------------------------------------------------------------ flags

_OPS = {
    ">": lambda c, t: c > t,
    ">=": lambda c, t: c >= t,
    "<": lambda c, t: c < t,
    "<=": lambda c, t: c <= t,
    "==": lambda c, t: c == t,
}


def threshold_flags(df: DataFrame, value: str, rules: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Add one boolean column per rule ``name -> (operator, threshold)``.

    Flags are independent comparisons; a null value gives null flags. The
    operator is a projection, so it works unchanged on streams.
    """
    col = F.col(value)
    return df.withColumns({name: _OPS[op](col, F.lit(t)) for name, (op, t) in rules.items()})
