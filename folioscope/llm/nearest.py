"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table cuts space into cells: it projects a vector on a few random directions
and cuts each of these lines into steps. Close vectors mostly fall into the same
cell or one beside it. A query therefore visits its own cell and then others, in
the order of their distance from it along the directions, which is the order of
how likely they hold its neighbours. What the tables bring in is compared with
the query exactly.

How many directions a table needs and how many cells a query visits is measured:
for a sample of queries, all true neighbours are found first.

The largest inner product is the smallest distance once every vector gets a
further component that brings all to the same length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import stored, work_dir
from folioscope.llm.hashing import mix
from folioscope.llm.vector_blocks import compare_in_blocks, first_of_each, is_finite, matrix, ranked
from folioscope.sources.readers import table_path

TABLES = 2
SAMPLE = 200  # queries whose true neighbours are found to fit the tables
STEP = 1.4  # width of a cell, in distances between a query and its neighbours
CELL = 16_384  # rows that a cell should hold at most; larger ones are split
LEAST_CELLS = 64
MOST_PROBES = 4096
REACH = 5  # steps away from its own that a query looks, on each line
TOGETHER = 128  # queries compared in one matrix product

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tables:
    """Directions, shifts and step of all tables, the longest vector, and the visits of a query."""

    directions: np.ndarray  # table, component, direction
    shifts: np.ndarray  # table, direction
    longest: float
    probes: int = 1

    def places(self, vectors: np.ndarray, asking: bool) -> np.ndarray:
        """Where the vectors lie on the lines of each table, in steps: table, vector, direction."""
        length = np.sqrt((vectors ** 2).sum(1))
        if asking:
            even = np.column_stack([vectors * (self.longest / length)[:, None], np.zeros(len(vectors))])
        else:
            even = np.column_stack([vectors, np.sqrt(np.maximum(self.longest ** 2 - length ** 2, 0))])
        return even @ self.directions + self.shifts[:, None]

    def cells(self, steps: np.ndarray) -> np.ndarray:
        """One number for the cell at ``steps``, whose first axis is the table."""
        code = np.arange(len(steps), dtype=np.uint64).reshape(-1, *[1] * (steps.ndim - 2)) + np.zeros(steps.shape[:-1], np.uint64)
        for line in range(steps.shape[-1]):
            code = mix(code * np.uint64(31) + steps[..., line].astype(np.int64).view(np.uint64))
        return code.view(np.int64)

    def visits(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The cells that each query visits, likeliest first: table, query, visit."""
        at = self.places(vectors, asking=True)
        own = np.floor(at)
        offsets = np.arange(-REACH, REACH + 1)
        # Distance from the query to the nearest border of the cells along each line.
        away = np.maximum(np.maximum(own[..., None] + offsets - at[..., None], at[..., None] - own[..., None] - offsets - 1), 0) ** 2
        total = np.zeros((*own.shape[:2], 1))
        chosen = np.zeros((*own.shape[:2], 1, 0))
        for line in range(own.shape[2]):
            # The best sums over all lines extend the best sums over the lines so far.
            sums = (total[..., None] + away[:, :, line, None, :]).reshape(*own.shape[:2], -1)
            best = np.argsort(sums, axis=2, kind="stable")[..., :probes]
            total = np.take_along_axis(sums, best, 2)
            before = np.take_along_axis(chosen, best[..., None] // len(offsets), 2)
            chosen = np.concatenate([before, offsets[best % len(offsets)][..., None]], axis=3)
        return self.cells(own[:, :, None] + chosen)


def fit_tables(queries: np.ndarray, neighbours: np.ndarray, of: np.ndarray, n_rows: int, longest: float, recall: float) -> Tables:
    """Tables whose visits find ``recall`` of the ``neighbours`` (``of`` gives the query of each).

    Starts with as many directions as make cells small, and takes away one
    at a time while MOST_PROBES visits are too few. Without directions, there
    is one cell that holds everything.
    """
    rng = np.random.default_rng(7)
    width = queries.shape[1] + 1
    every = Tables(rng.standard_normal((TABLES, width, 16)), np.zeros((TABLES, 16)), longest)
    even = queries / np.sqrt((queries ** 2).sum(1))[:, None] * longest
    apart = np.sqrt(np.maximum(longest ** 2 + (even[of] ** 2).sum(1) - 2 * (even[of] * neighbours).sum(1), 0))
    step = STEP * max(float(np.quantile(apart, 0.9)), 1e-3 * longest)
    every = Tables(every.directions / step, rng.random((TABLES, 16)), longest)
    steps = np.floor(every.places(queries, asking=False))
    alike = float(np.mean([np.sum((np.unique(line, return_counts=True)[1] / len(line)) ** 2) for table in steps for line in table.T]))
    lines = min(16, ceil(log(max(LEAST_CELLS, n_rows / CELL)) / -log(min(alike, 0.99))))
    while True:
        tables = Tables(every.directions[..., :lines], every.shifts[:, :lines], longest)
        home = tables.cells(np.floor(tables.places(neighbours, asking=False)))
        first = np.full(len(neighbours), MOST_PROBES)
        for start in range(0, len(queries), 20):
            visits = tables.visits(queries[start:start + 20], MOST_PROBES)
            mine = np.flatnonzero((of >= start) & (of < start + 20))
            hit = visits[:, of[mine] - start] == home[:, mine, None]
            first[mine] = np.where(hit.any(2), hit.argmax(2), MOST_PROBES).min(0)
        needed = int(np.sort(first)[max(ceil(recall * len(first)), 1) - 1]) + 1
        if needed <= MOST_PROBES:
            tables.probes = needed
            return tables
        lines -= 1


def _best_of_block(width: int, k: int) -> Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]:
    def prepare(rows: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids = rows.column("vec_id").combine_chunks().to_numpy()
        values = matrix(rows.column("vector").combine_chunks(), width)

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                own, asked = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
                about = asked @ values.T
                about[own[:, None] == ids] = -np.inf
                # A matrix product rounds equal rows differently: take all that may be among the
                # best, and add up their products in one fixed order.
                kth = np.partition(about, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(part), 1), -np.inf)
                slack = 1e-12 * np.sqrt((asked ** 2).sum(1, keepdims=True) * (values ** 2).sum(1).max())
                query, row = np.nonzero((about >= kth - slack) & (about > -np.inf))
                score = np.concatenate([(asked[query[i:i + 50_000]] * values[row[i:i + 50_000]]).sum(1)
                                        for i in range(0, max(len(query), 1), 50_000)])
                best = first_of_each(query, score, ids[row], k)
                out.append((own[query[best]], ids[row[best]], score[best]))
            query_id, vec_id, score = (np.concatenate(c) for c in zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(query_id), pa.array(vec_id), pa.array(score)], names=["query_id", "vec_id", "score"])
        return answer
    return prepare


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id`` that picks the queries. All rows but the query itself are
    candidates. The tables are fitted so that SAMPLE queries find ``recall`` of
    their true neighbours; expect about that share for the others.

    Rows without id or vector, those with a null or infinite component, and
    vectors of zeros take no part. Rows sharing a ``vec_id`` count once, with
    the smallest vector. A shorter vector lacks components that count as 0.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the inner
    product in double precision); ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "nearest")
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks_too"))
                  .agg(F.min("embedding").alias("vector")), f"{folder}/rows")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    queries = rows.where("asks_too").drop("asks_too")
    rows = rows.drop("asks_too")

    # A bounded sample with its true neighbours, found by comparing it with all rows.
    sample = stored(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE), f"{folder}/sample")
    blocks = max(1, ceil(n / CELL))
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    exact = ranked(compare_in_blocks(rows.select("*", deal), sample.select("*", every_block), _best_of_block(width, k), FOUND),
                   ["query_id"], "score", "vec_id", k)
    true = exact.join(rows, "vec_id").select("query_id", "vector").collect()
    if not true:
        return exact.select("query_id", "rank", "vec_id", "score")
    asked = {r["vec_id"]: i for i, r in enumerate(sample.collect())}
    padded = lambda found: matrix(pa.array([r["vector"] for r in found], pa.list_(pa.float64())), width)
    tables = fit_tables(padded(sorted(sample.collect(), key=lambda r: asked[r["vec_id"]])), padded(true),
                        np.array([asked[r["query_id"]] for r in true]), n, longest, recall)

    def into_cells(asking: bool) -> Callable:
        def run(batches):
            for batch in batches:
                for start in range(0, len(batch), TOGETHER):
                    part = batch.slice(start, TOGETHER)
                    values = matrix(part.column("vector"), width)
                    cells = tables.visits(values, tables.probes) if asking else tables.cells(np.floor(tables.places(values, asking=False)))[..., None]
                    cells = np.moveaxis(cells, 1, 0).reshape(len(part), -1)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), part.column("vector"), pa.array(list(cells), pa.list_(pa.int64()))],
                        names=["vec_id", "vector", "cells"])
        return run

    schema = "vec_id long, vector array<float>, cells array<long>"
    index = stored(rows.mapInArrow(into_cells(False), schema), f"{folder}/index").select("vec_id", "vector", F.explode("cells").alias("cell"))
    sizes = index.groupBy("cell").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    large = stored(sizes.where("parts > 1"), f"{folder}/large")
    parts = F.coalesce("parts", F.lit(1))
    split = index.join(large, "cell", "left").select("vec_id", "vector", F.xxhash64("cell", F.pmod(F.xxhash64("vec_id"), parts)).alias("block"))
    visits = queries.mapInArrow(into_cells(True), schema).select("vec_id", "vector", F.explode("cells").alias("cell"))
    asking = visits.join(large, "cell", "left").select(
        "vec_id", "vector", "cell", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")).select(
        "vec_id", "vector", F.xxhash64("cell", "part").alias("block"))
    # Each table brings in a row once at most, so the best k rows are among the best k * TABLES.
    found = ranked(compare_in_blocks(split, asking, _best_of_block(width, k), FOUND), ["query_id"], "score", "vec_id", k * TABLES)
    return ranked(found.drop("rank").distinct(), ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
