"""Document fingerprints from closed syncmers.

A window of SPAN characters is an anchor when the smallest hash among its
PART-character pieces stands at one of its two ends. That depends on the window
alone, so a passage has the same anchors in whatever text it stands. The
fingerprint of a text holds all its anchors with their positions, so that even a
short passage shared by long texts is found, and where it stands in each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import read_documents
from folioscope.llm.hashing import mix

SPAN, PART = 12, 5
BATCH_BYTES = 8 << 20  # of results that a task holds before it passes them on


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the closed syncmers of a text, given as code points.

    A text shorter than SPAN is its own single anchor; an empty one has none.
    """
    x = points.astype(np.uint64) + np.uint64(1)
    if len(x) < SPAN:
        whole = np.uint64(len(x))
        for c in x:
            whole = mix(np.array([whole ^ c]))[0]
        return np.arange(min(len(x), 1)), np.full(min(len(x), 1), whole >> np.uint64(32), np.uint32)
    n = len(x) - PART + 1
    part = np.zeros(n, np.uint64)
    for i in range(PART):
        part = part * np.uint64(0x9E3779B97F4A7C15) + x[i:i + n]
    part = mix(part)
    inner = SPAN - PART + 1  # pieces in a window, a power of two
    least, width = part, 1
    while width < inner:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = part[:len(least)], part[inner - 1:]
    at = np.flatnonzero((first == least) | (last == least))
    code = first[at] * np.uint64(3) + part[at + PART] * np.uint64(5) + last[at] * np.uint64(7)
    return at, (mix(code) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of ``text``, in its order."""
    return anchors(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of different anchor hashes that two texts have in common, 0 to 1; two empty texts are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def in_descending_order(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal ``docs`` out so that each partition can be read in descending ``doc_id`` order.

    Adds ``block`` and ``next_block``: a block is a range of ids; the first
    document of a range also closes the range before it (and the first of all
    the last one), marked by ``next_block``. Rows without ``doc_id`` come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("doc_id"))
    bounds = np.array(sorted({int(b) for b in ids.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.001)}), np.int64) \
        if blocks > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, doc_id.to_numpy(), side="right"))

    # The largest id of every range: one row each.
    heads = {r["block"]: r["head"] for r in ids.groupBy(range_of("doc_id").alias("block")).agg(F.max("doc_id").alias("head")).collect()}
    used = sorted(heads)
    before = {heads[b]: used[i - 1] for i, b in enumerate(used)}
    known = np.array(sorted(before), np.int64)
    closes = np.array([before[h] for h in known.tolist()])

    @F.pandas_udf("array<int>")
    def places(doc_id: pd.Series) -> pd.Series:
        ids = doc_id.to_numpy()
        own = len(bounds) - np.searchsorted(bounds, ids, side="right")
        at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        return pd.Series([[o, c] if h else [o] for o, c, h in zip(own.tolist(), closes[at].tolist(), (known[at] == ids).tolist())])

    dealt = docs.withColumn("_key", key).withColumn("_places", places("_key")).select("*", F.posexplode("_places").alias("_closing", "_block"))
    return dealt.repartition("_block").sortWithinPartitions("_block", "_closing", F.desc("_key"), "text")


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, positions string, edited_positions string")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text, and how alike they are.

    The edited text replaces the last half of the text by the start of the
    next document in descending ``doc_id`` order (after the last one, the
    first). Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    the likeness to the edited text and to the next document, ``positions`` and
    ``edited_positions``. Fingerprints are the hashes of all anchors in the
    order of the text, positions the characters where they start; both are
    little-endian 32-bit integers in base64.
    """
    return compare_with_edits(read_documents(spark, data_dir))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """``fingerprint_documents`` for any frame with ``doc_id`` and ``text`` (null counts as empty)."""
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = in_descending_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = lambda numbers: base64.b64encode(numbers.astype("<u4").tobytes()).decode()
        before = None  # block, doc_id, text and fingerprint of the row whose next document is awaited
        rows, held = [], 0

        def ready() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (
                pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), *[pa.string()] * 2))], names=[
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                "positions", "edited_positions"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("_block", "_closing", "doc_id", "text")]
            for block, closing, doc_id, text in zip(*columns, strict=True):
                if closing and (before is None or before[0] != block):
                    continue  # a repeated row of the document that closed this range
                at, marks = fingerprint(text)
                if before is not None and before[0] == block:
                    _, own_id, own, own_at, own_marks = before
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_at, edited_marks = fingerprint(edited)
                    rows.append((own_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 encoded(own_marks), encoded(edited_marks), likeness(own_marks, edited_marks), likeness(own_marks, marks),
                                 encoded(own_at), encoded(edited_at)))
                    held += 11 * (len(own_marks) + len(edited_marks))
                    if held > BATCH_BYTES:
                        yield ready()
                        rows, held = [], 0
                before = None if closing else (block, doc_id, text, at, marks)
        if rows:
            yield ready()

    return ordered.select("_block", "_closing", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)
