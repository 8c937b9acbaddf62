"""Mixing sources to target weights by cube-method balanced sampling.

A source whose target is 1.4 times its size gives every document once and
each with a probability of 0.4 once more. The cube method turns these
fractional probabilities into zeros and ones: it moves them, three documents
at a time, along directions that change neither the total of words nor the
number of documents taken, until hardly any is fractional. Documents are dealt
into blocks; what stays fractional in a block (two documents at most) meets
the rest of its source in a next round. The last few are rounded so that the
word total stays near.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import WORD, read_documents, stored, whole_text, work_dir

MOST = 3  # times that a document may be taken
BLOCK = 20_000


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the total of all sizes. A target stops at MOST times its
    source's size; the excess is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    rest, open_, target = Fraction(sum(sizes.values())), set(order), {}
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > MOST * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: Fraction(MOST * sizes[s]) for s in full}
        rest -= sum(target[s] for s in full)
        open_ -= full
    return target


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chance`` to zeros and ones, keeping its sum and its sum weighted by ``size``.

    At most two chances stay fractional, or three of which no direction is left.
    """
    out = chance.tolist()
    sizes, draws, near = size.tolist(), rng.random(2 * len(out) + 4).tolist(), 1e-9
    waiting = [i for i in range(len(out) - 1, -1, -1) if near < out[i] < 1 - near]
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 2:
            return np.array(out)
        a, b = active[:2]
        if sizes[a] == sizes[b]:
            move = {a: 1.0, b: -1.0}
        elif len(active) == 3:
            c = active[2]
            move = {a: sizes[b] - sizes[c], b: sizes[c] - sizes[a], c: sizes[a] - sizes[b]}
        else:
            return np.array(out)
        up = min((1 - out[i]) / m if m > 0 else -out[i] / m for i, m in move.items() if m)
        down = min(out[i] / m if m > 0 else (out[i] - 1) / m for i, m in move.items() if m)
        step = up if draws.pop() * (up + down) < down else -down
        for i, m in move.items():
            out[i] += step * m
        for i in list(active):
            if not near < out[i] < 1 - near:
                out[i] = float(round(out[i]))
                active.remove(i)


def land(chance: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last few fractional chances, then turn single choices over while that brings
    the total of ``size`` nearer to what the chances at the ``start`` stand for."""
    out = np.round(chance)
    free = np.flatnonzero((start > 0) & (start < 1) & (size > 0))
    gap = float((out - start) @ size)
    while len(free):
        change = np.where(out[free] == 1, -size[free], size[free])
        best = int(np.abs(gap + change).argmin())
        if abs(gap + change[best]) >= abs(gap):
            break
        out[free[best]] = 1 - out[free[best]]
        gap += change[best]
    return out


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``version`` (a hash of the text), ``size`` in words (0
    for null), ``source_size``, ``target`` and ``copies`` (0 to MOST). The
    choice depends on the rows alone, so that another run takes the same
    documents. Repeated rows are chosen one by one. The list of sources is
    held on the driver: one row for each.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "source_mix")
    units = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("source").cast("string").alias("source"),
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")), f"{folder}/sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in units.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()})
    ratio = {s: targets[s] / size if size else Fraction(0) for s, (size, _) in totals.items()}
    blocks = {s: ceil(n / BLOCK) for s, (_, n) in totals.items()}
    facts = spark.createDataFrame(
        [(s, size, float(targets[s]), int(ratio[s]), float(ratio[s] - int(ratio[s]))) for s, (size, _) in totals.items()],
        "of string, source_size long, target double, whole int, chance double")
    # One row per source, as collected above.
    open_ = units.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    schema = open_.schema
    decided, turn = [], 0
    while True:
        counts = spark.createDataFrame(list(blocks.items()), "of string, blocks int")
        last = max(blocks.values(), default=1) == 1

        def choose(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "order", "doc_id", "version"], ascending=False, ignore_index=True)
            seed = [turn, int(rows["order"].iloc[0]) & 0xFFFFFFFF, len(rows)]
            size = rows["size"].to_numpy()
            start = rows["chance"].to_numpy()
            chance = fly(start, size, np.random.default_rng(seed))
            rows["chance"] = land(chance, start, size) if rows["blocks"].iloc[0] == 1 else chance
            return rows[schema.names]

        dealt = (open_.join(F.broadcast(counts), F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("order", F.xxhash64(F.lit(turn), "doc_id", "version")))
        flown = stored(dealt.groupBy("source", F.pmod("order", F.col("blocks")).alias("block"))
                       .applyInPandas(choose, schema), f"{folder}/round{turn}")
        decided.append(flown if last else flown.where("chance in (0, 1)"))
        if last:
            break
        open_ = flown.where("chance not in (0, 1)")
        blocks = {s: ceil(3 * n / BLOCK) if n > 1 else 1 for s, n in blocks.items()}
        turn += 1
    every = decided[0]
    for more in decided[1:]:
        every = every.union(more)
    return every.select("doc_id", "version", "size", "source_size", "target",
                        (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (of its
    source), ``taken`` (words, repeats counted).
    """
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
