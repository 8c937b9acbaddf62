"""Comparison of query vectors with blocks of other vectors, for the searches over embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles; what a shorter one lacks is 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, in that order, ties to smaller ids."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


def compare_in_blocks(rows: DataFrame, queries: DataFrame,
                      prepare: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Compare all ``queries`` of a block with all ``rows`` of that block.

    Both frames have a long column ``block``. A task holds the rows of one
    block at a time, so callers bound their number; queries pass by in batches
    and may be any number. ``prepare`` takes the rows and returns the function
    that answers a batch of queries.
    """
    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, answer = None, [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
                if end == start:
                    continue
                if blocks[start] != block:
                    block, held, answer = blocks[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(part)
                elif held or answer:
                    if answer is None:
                        answer, held = prepare(pa.Table.from_batches(held).combine_chunks()), []
                    yield answer(part)

    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)


def ranked(found: DataFrame, keys: list[str], score: str, ids: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each key with their ``rank`` from 1, ties to smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ids)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
