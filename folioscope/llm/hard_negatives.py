"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative of an anchor has another label and yet scores nearly as high as
one of the anchor's positives. Rows are dealt into blocks. Within a block, the
values of every dimension are sorted, and the lists are read from both ends at
once. All anchors of a batch share this reading: whatever it meets is scored in
full. An anchor takes the upper end of a list where its own component is
positive, the lower end where it is negative. The products with the values last
read there add up to its threshold: no row still unread can score higher. An
anchor stops once its threshold lies strictly below the lowest score it still
needs, so that ties are never missed.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.common import stored, work_dir
from folioscope.llm.vector_blocks import compare_in_blocks, first_of_each, is_finite, matrix, ranked

SCALE = 256
LARGEST = 1 << 28  # of a scaled component: sums of 64 products still fit a long
BLOCK = 8192  # rows held by a task
TOGETHER = 128  # anchors scored in one matrix product
FIRST_DEPTH = 8

FOUND = "anchor_id long, high long, id long, score long"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors), -LARGEST, LARGEST)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exactly."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class SortedLists:
    """The rows of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.order = np.argsort(values, axis=0)
        self.sorted = np.take_along_axis(values, self.order, axis=0)

    def search(self, anchors: np.ndarray, own_ids: np.ndarray, own_labels: np.ndarray, same: bool,
               window: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows with ``low <= score <= high`` for each window, as window, row and score.

        ``window`` gives the anchor of each window. Rows have the anchor's
        label if ``same``, else another one; the anchor itself is left out.
        """
        n = len(self.ids)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        seen = np.zeros(n, bool)
        best = (np.zeros(0, np.int64),) * 3
        needed, open_ = low.copy(), np.ones(len(window), bool)
        read, depth = 0, FIRST_DEPTH
        while open_.any() and not seen.all():
            depth = min(depth, n)
            met = np.zeros(n, bool)
            met[self.order[read:depth]] = True
            met[self.order[n - depth:n - read]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            asking = np.flatnonzero(open_)
            of = window[asking]
            score = products(anchors, self.values[new])[of]
            fits = (score >= needed[asking, None]) & (score <= high[asking, None])
            fits &= (self.labels[new] == own_labels[of, None]) == same
            fits &= self.ids[new] != own_ids[of, None]
            at, row = np.nonzero(fits)
            best = tuple(np.concatenate(pair) for pair in zip(best, (asking[at], new[row], score[at, row])))
            keep = first_of_each(best[0], best[2], self.ids[best[1]], k)
            best = tuple(part[keep] for part in best)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(window)) == k)
            last = np.searchsorted(best[0], full, side="right") - 1
            needed[full] = best[2][last]
            threshold = (products(up, self.sorted[n - depth, None]) + products(down, self.sorted[depth - 1, None]))[:, 0]
            open_ &= threshold[window] >= needed
            read, depth = depth, 2 * depth
        return best


def _search_block(same: bool, width: int, k: int, closeness: int) -> Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]:
    def prepare(rows: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        column = lambda name: rows.column(name).combine_chunks()
        lists = SortedLists(column("vec_id").to_numpy(), column("label").to_numpy(), whole_numbers(matrix(column("vector"), width)))

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                ids = part.column("vec_id").to_numpy()
                highs = part.column("highs")
                window = np.repeat(np.arange(len(part)), highs.value_lengths().to_numpy(zero_copy_only=False))
                high = highs.flatten().to_numpy(zero_copy_only=False)
                low = np.full(len(high), np.iinfo(np.int64).min) if same else least_score(high, closeness)
                at, row, score = lists.search(whole_numbers(matrix(part.column("vector"), width)), ids,
                                              part.column("label").to_numpy(), same, window, low, high, k)
                out.append((ids[window[at]], high[at], lists.ids[row], score))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                                              names=["anchor_id", "high", "id", "score"])
        return answer
    return prepare


def least_score(high: np.ndarray, closeness: int) -> np.ndarray:
    """The smallest whole score of at least ``closeness`` percent of ``high``."""
    return -(-high * closeness // 100)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        closeness: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id`` that picks the anchors. Components become ``floor(256 * x)`` (beyond
    a million either way they count as a million), and a row's score is its
    inner product with the anchor. An anchor's positives are its best
    ``n_positives`` other rows of the same label. For each, the best
    ``n_negatives`` rows of other labels are returned whose score is at least
    ``closeness`` percent of the positive's and not above it. Ties go to the
    smaller ``vec_id``.

    Rows without id, label or vector, or with a null or infinite component,
    take no part. Rows sharing a ``vec_id`` count once, with the smallest label
    and vector. A shorter vector lacks components that count as 0. Anchors
    without positives or negatives give no row, nor does an empty table.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    folder = work_dir(vectors.sparkSession, "hard_negatives")
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("one")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor")).agg(one)
                  .select("vec_id", "is_anchor", "one.*"), f"{folder}/rows")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, ceil(n / BLOCK))
    dealt = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")

    def search(asking: DataFrame, same: bool, k: int) -> DataFrame:
        found = compare_in_blocks(dealt, asking.select("*", every_block), _search_block(same, width, k, closeness), FOUND)
        return ranked(found, ["anchor_id", "high"], "score", "id", k)

    no_limit = F.array(F.lit(np.iinfo(np.int64).max)).alias("highs")
    positives = stored(search(anchors.select("*", no_limit), True, n_positives)
                       .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")
    highs = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("highs"))
    negatives = search(anchors.join(highs, "vec_id"), False, n_negatives).select(
        "anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
