"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

Two permutations of the hash space make the whole signature: the first
shuffles the shingles, the second is shifted by one place for every further
coordinate. Signatures are cut into bands; texts that share a band are
candidates.

Candidates are not expanded into pairs. In every band bucket the members are
compared with one hub, and texts near the same hub form a family. Because the
Jaccard distance is a metric, taking a family much wider than the threshold
keeps any two similar texts together. Exact similarities are then computed
inside families, in blocks of bounded size, and the confirmed links are joined
into components.

A family wider than a block is not compared block against block. Texts linked
within their block are first stood for by one of them, and those meet in new
blocks, which joins copies however many there are. Two texts still in different
groups can only be similar if they share one of their rarest shingles, so just
those that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioscope.llm.common import read_documents, stored, work_dir
from folioscope.llm.components import connected_components
from folioscope.llm.hashing import mix, shingles

BANDS, ROWS = 32, 5
FAMILY = 0.45  # estimated similarity to a hub that puts a text into its family
HUB_ROUNDS = 3
BLOCK = 2_000_000  # shingles compared at a time
EACH = 2000  # shingles that a text counts for beyond its own: a block holds at most BLOCK / EACH texts or so

SKETCH = "doc_id long, n_shingles long, set_key binary, signature binary"


def signature(found: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a non-empty array of shingle hashes: BANDS * ROWS coordinates."""
    shuffled = (mix(found ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    for at in range(0, len(shuffled), 512):
        x = shuffled[None, at:at + 512] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(1), out=least)
    return least


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: the size of its shingle set, a key equal for equal sets, its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                found = shingles(text.as_py(), words)
                key = np.array([mix(found).sum(), mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64)
                rows.append((len(found), key.tobytes(), signature(found).tobytes()) if len(found) else (0, None, None))
            sizes, keys, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SKETCH)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal signature coordinates, an estimate of the Jaccard similarity."""
    if not len(a):
        return pd.Series([], dtype=float)
    one, two = (np.frombuffer(b"".join(s), np.uint32).reshape(len(s), -1) for s in (a, b))
    return pd.Series((one == two).mean(1))


def _families(classes: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Groups that hold every two texts of ``threshold`` or more together: ``node``, ``component``."""
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS)) for i in range(BANDS)])
    members = classes.select("rep", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    pool = stored(members.join(shared.select("bucket"), "bucket"), f"{folder}/pool0")
    signatures = stored(classes.select("rep", "signature").join(pool.select("rep").distinct(), "rep"), f"{folder}/signatures")
    hubs = signatures.select(F.col("rep").alias("hub"), F.col("signature").alias("hub_signature"))

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(signatures, "rep").join(hubs, "hub")
                .select("hub", "rep", _likeness("hub_signature", "signature").alias("likeness")))

    links = []
    for turn in range(1, HUB_ROUNDS + 1):
        hub = pool.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
        placed = pool.join(hub, "bucket").where("rep != hub")
        near = stored(compared(placed.select("hub", "rep").distinct()), f"{folder}/near{turn}")
        links.append(near.where(F.col("likeness") >= FAMILY).select(F.col("hub").alias("a"), F.col("rep").alias("b")))
        # A text this near to the hub has all its own near texts in the hub's family; others look for another hub.
        settled = near.where(F.col("likeness") >= FAMILY + 1 - threshold + 0.1).select("hub", "rep")
        pool = stored(placed.join(settled, ["hub", "rep"], "left_anti").select("rep", "bucket"), f"{folder}/pool{turn}")
    # What still shares a bucket is put into one family unseen: a family may be too wide, never too narrow.
    hub = pool.groupBy("bucket").agg(F.min("rep").alias("hub"))
    links.append(pool.join(hub, "bucket").where("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")))
    return connected_components(_union(links), f"{folder}/families")


def _links_within(threshold: float):
    """Of one block or pair of blocks: each text with the smallest one it is linked to through others."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), size)
        common = times[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = column[-1] + 1 if len(column) else 0
        for at in range(0, width, 2048):
            lo, hi = np.searchsorted(column, (at, at + 2048))
            table = np.zeros((len(sets), 2048), np.float32)
            table[owner[lo:hi], column[lo:hi] - at] = 1
            both += table @ table.T
        union = size[:, None] + size[None] - both
        linked = np.round(100 * both).astype(np.int64) >= np.round(100 * threshold) * union
        label = np.arange(len(sets))
        while True:
            one, two = np.nonzero(linked & (label[:, None] != label[None]))
            if not len(one):
                break
            np.minimum.at(label, label[one], label[two])
            while (label != label[label]).any():
                label = label[label]
        ids = rows["rep"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))]

    return run


def _load() -> Column:
    return F.sum(F.col("n_shingles") + EACH)


def _dealt(texts: DataFrame, turn: int) -> DataFrame:
    """Deal the texts of every family over blocks that can be compared at once; each ``turn`` deals anew."""
    sizes = texts.groupBy("component").agg(F.ceil(_load() / BLOCK).cast("int").alias("blocks"))
    return texts.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("rep", F.lit(turn)), "blocks").cast("int"))


def _union(links: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, links)


def _links_across(sets: DataFrame, found: DataFrame, threshold: float, folder: str) -> list[DataFrame]:
    """Links that join the texts of families wider than a block, given those ``found`` within blocks."""
    links, turn = [found], 0
    left = sets.select("component", "rep", "n_shingles")
    before, n = None, left.count()
    while before is None or 2 * n <= before:
        if turn:
            links.append(stored(_dealt(left, turn).join(sets.select("rep", "shingles"), "rep").groupBy("component", "block")
                                .applyInPandas(_links_within(threshold), "a long, b long"), f"{folder}/block_links{turn}"))
        turn += 1
        joined = links[-1].where("a != b").select(F.col("a").alias("rep")).distinct()
        left = stored(left.join(joined, "rep", "left_anti"), f"{folder}/left{turn}")
        before, n = n, left.count()
    groups = connected_components(_union(links), f"{folder}/joined").toDF("rep", "group")
    return [*links[1:], _links_by_rare_shingles(sets, groups, threshold, folder)]


def _links_by_rare_shingles(sets: DataFrame, groups: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Every link between texts of one family that ``groups`` does not join yet.

    In any common order of shingles, two similar sets share one among the first
    ``size - needed + 1`` of each. The order starts with shingles that stand in
    one group only: they cannot link two groups, and often fill these places.
    """
    grouped = sets.join(groups, "rep", "left").withColumn("group", F.coalesce("group", "rep"))
    several = grouped.groupBy("component").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles_of in enumerate(batch.column("shingles")):
                found = np.frombuffer(shingles_of.as_py(), np.int64)
                same = [pa.array(np.full(len(found), batch.column(c)[i].as_py(), np.int64)) for c in ("component", "rep", "group", "n_shingles")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found)], names=["component", "rep", "group", "n_shingles", "shingle"])

    single = stored(grouped.join(several, "component", "left_semi").select("component", "rep", "group", "n_shingles", "shingles")
                    .mapInArrow(one_by_one, "component long, rep long, group long, n_shingles long, shingle long"), f"{folder}/single")
    across = single.groupBy("component", "shingle").agg(
        F.count("*").alias("n"), F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("component", "shingle", "n")
    needed = F.ceil(F.col("n_shingles") * round(100 * threshold) / 100)
    # The shingles of one text; those of a single group come before them and are left out.
    rare = stored(single.join(across, ["component", "shingle"]).groupBy("component", "rep", "group", "n_shingles")
                  .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
                  .withColumn("places", (F.size("common") + 1 - needed).cast("int")).where("places > 0")
                  .select("component", "rep", "group", "n_shingles", F.explode(F.slice("common", 1, F.col("places"))).alias("at"))
                  .select("component", "rep", "group", "n_shingles", F.col("at.shingle").alias("shingle")), f"{folder}/rare")
    by_group = rare.groupBy("component", "shingle", "group").agg(
        _load().alias("load"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
    # The largest group at a shingle is compared with the others, not with itself.
    keys = by_group.groupBy("component", "shingle").agg(
        F.max(F.struct("load", "group")).alias("main"), F.sum("load").alias("load"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    keys = keys.where("load > main.load").select(
        "component", "shingle", "x", "y", F.col("main.group").alias("main"), F.ceil(F.col("main.load") / BLOCK).cast("int").alias("inner"),
        F.ceil((F.col("load") - F.col("main.load")) / BLOCK).cast("int").alias("outer"))
    # Shingles of one passage stand in the same texts: one of them is enough.
    keys = keys.groupBy("component", "x", "y").agg(F.min(F.struct("shingle", "main", "inner", "outer")).alias("key")).select("component", "key.*")
    code, is_main = F.xxhash64("rep", F.lit(-1)), F.col("group") == F.col("main")
    placed = rare.join(keys, ["component", "shingle"]).select(
        "component", "shingle", "rep",
        F.when(is_main, F.col("outer") + F.pmod(code, "inner")).otherwise(F.pmod(code, "outer")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(is_main, 0).otherwise(F.col("inner")))).alias("other")).where("block != other")
    cells = placed.select("component", "shingle", "rep", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return stored(cells.join(sets.select("rep", "shingles"), "rep").groupBy("component", "shingle", "one", "two")
                  .applyInPandas(_links_within(threshold), "a long, b long").distinct(), f"{folder}/rare_links")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles are similar.

    Two documents are linked when their Jaccard similarity is at least
    ``threshold`` (in whole hundredths); a group holds all that can be reached
    over links. Words are separated by ASCII white space, A-Z count as a-z. A
    text of fewer words is one shingle; one without words, or null, is linked
    with nothing. Rows that share a ``doc_id`` each get a row, in the group
    that their own text belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near_duplicates")
    sketches = stored(sketch_documents(docs, words), f"{folder}/sketches")
    # Equal sets form a class, for which its smallest document stands.
    keyed = sketches.where("set_key is not null and doc_id is not null")
    classes = stored(keyed.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"),
                                              F.first("n_shingles").alias("n_shingles")), f"{folder}/classes")
    families = _families(classes.select("rep", "signature"), threshold, folder)
    sizes = classes.groupBy("rep").agg(F.max("n_shingles").alias("n_shingles"))
    members = stored(_dealt(families.withColumnRenamed("node", "rep").join(sizes, "rep"), 0).select(
        "component", "blocks", "block", "rep"), f"{folder}/members")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["component", "blocks", "block", "rep", "n_shingles", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(members, "rep")
    sets = stored(texts.select("component", "blocks", "block", "rep", "text").mapInArrow(
        with_sets, "component long, blocks int, block int, rep long, n_shingles long, shingles binary").where("n_shingles > 0"), f"{folder}/sets")
    links = [stored(sets.groupBy("component", "block").applyInPandas(_links_within(threshold), "a long, b long"), f"{folder}/block_links")]
    wide = sets.where("blocks > 1")
    if not wide.isEmpty():
        links += _links_across(wide, links[0], threshold, folder)
    groups = connected_components(_union(links), f"{folder}/links").toDF("rep", "group")
    labels = classes.select("set_key", "rep").join(groups, "rep", "left").select(
        "set_key", F.coalesce("group", "rep").alias("group"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on 3-word shingles at a similarity of 0.85.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (the
    document stands for its group).
    """
    found = near_duplicates(read_documents(spark, data_dir), words=3, threshold=0.85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
