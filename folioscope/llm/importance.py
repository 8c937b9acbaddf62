"""Importance resampling: draw the documents that look most like a target corpus.

Texts are described by their words and word pairs, hashed into buckets. A
bucket's gain is the logarithm of how much more common it is in the target
texts than in the documents; a document weighs the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, each in proportion to its importance.

Texts are worked off in pieces. A piece has far fewer different n-grams than
n-grams, so each is entered in a hash table once, where its bucket and its count
stand in its slot; every occurrence then finds its gain by its slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.llm.common import read_documents, stored, work_dir
from folioscope.llm.hashing import IS_PUNCTUATION
from folioscope.sources.readers import table_path

BUCKETS = 10_000
PIECE = 1 << 19  # bytes of text whose n-grams a task holds at once

_SEPARATED = bytes(32 if IS_PUNCTUATION[b] else b for b in range(256))


class GramTable:
    """An open-addressed hash table of the different n-grams among ``grams``.

    The xxhash64 of an n-gram says where its search starts. Bytes are compared
    as well, so different n-grams never share a slot. ``slots`` holds the slot
    of every n-gram given, ``buckets`` and ``counts`` one entry for each slot.
    """

    def __init__(self, grams: list[bytes]):
        size = 1 << (2 * len(grams)).bit_length()
        held = np.full(size, -1)  # the first n-gram that took a slot
        key = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        gram = np.empty(len(grams), object)
        gram[:] = grams
        self.slots = (key & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            slots = self.slots[waiting]
            free = held[slots] < 0
            held[slots[free]] = waiting[free]
            first = held[slots]
            found = key[first] == key[waiting]
            again = np.flatnonzero(found & (first != waiting))
            found[again] = gram[first[again]] == gram[waiting[again]]
            waiting = waiting[~found]
            self.slots[waiting] = (self.slots[waiting] + 1) % size
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(held >= 0)
        self.buckets[used] = np.fromiter(map(crc32, gram[held[used]]), np.int64, len(used)) % BUCKETS


def gram_pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, GramTable]]:
    """The words and word pairs of ``texts`` piece by piece: the place of each one's text, and their table."""
    grams: list[bytes] = []
    places: list[int] = []
    numbers: list[int] = []
    size = 0
    for place, text in enumerate(texts):
        spaced = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SEPARATED)
        before, start = [], 0
        while start < len(spaced):
            end = spaced.find(b" ", start + PIECE - size)
            end = len(spaced) if end < 0 else end
            words = spaced[start:end].split()
            row = before + words
            new = words + [a + b" " + b for a, b in zip(row, row[1:])]
            grams += new
            places.append(place)
            numbers.append(len(new))
            before, size, start = row[-1:], size + end - start, end
            if size >= PIECE:
                yield np.repeat(places, numbers), GramTable(grams)
                grams, places, numbers, size = [], [], [], 0
    if grams:
        yield np.repeat(places, numbers), GramTable(grams)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, table in gram_pieces(batch.column("text").to_pylist()):
                np.add.at(total, table.buckets, table.counts)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    # One row for each bucket.
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share in the target and in the documents, rounded down."""
    docs, target = docs.astype(float), target.astype(float)
    return np.floor(1000 * np.log((target + 1) * (docs.sum() + BUCKETS) / ((docs + 1) * (target.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the mean gain of its features rounded down, for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for places, table in gram_pieces(batch.column("text").to_pylist()):
                n += np.bincount(places, minlength=len(batch))
                np.add.at(total, places, gains[table.buckets][table.slots])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             names=["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents by how much their text looks like ``target``.

    Both frames have a column ``text``, ``docs`` a ``doc_id`` too. A-Z count as
    a-z; words are runs of ASCII letters, digits and all other characters
    beyond ASCII. Documents with fewer than ``min_words`` words, or without
    ``doc_id``, are neither drawn nor counted for the share. The noise depends
    on ``seed`` and ``doc_id`` alone, so a rerun draws the same documents.

    Returns one row for each of ``docs``: ``doc_id``, ``n_features`` (0 for a
    null or empty text), ``weight``, ``score`` and ``rank``, which counts the
    drawn from 1 by falling score, ties to the smaller ``doc_id``, and is null
    for the others. Rows sharing a ``doc_id`` are ranked one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))),
                    f"{work_dir(docs.sparkSession, 'importance')}/scored")

    # Ranks in two steps: how many rank above a score, then the places within it. The noise
    # spreads documents over thousands of scores, however alike they are, and gains and noise
    # bound how many scores there are.
    counted = (F.col("n_features") >= 2 * min_words - 1) & F.col("doc_id").isNotNull()
    scores = scored.where(counted).groupBy(F.col("score").alias("at")).agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = scores.select("at", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                           F.floor(F.sum("n").over(every) * percent / 100).alias("drawn")).where("above < drawn")
    placed = scored.join(starts, counted & (F.col("score") == F.col("at")), "left")
    within = F.row_number().over(Window.partitionBy("score", "at").orderBy("doc_id"))
    return placed.withColumn("place", F.col("above") + within).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))


def draw_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of all documents drawn by their likeness to the benchmark texts.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.
    """
    return resample(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
