"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1. A trigram is bound into one
vector by rotating its letters' vectors by their place and multiplying them;
a text is the bundle (sum) of its trigrams' vectors. A language's prototype is
the bundle of sample texts in that language, and a text gets the language
whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import read_documents

UNDETERMINED = "und"
DIMENSIONS = 1024
PIECE = 128  # texts profiled at a time
LETTERS = 128  # code points share 127 letter vectors by remainder; 0 is the word boundary


@cache
def _letter_of() -> np.ndarray:
    """Letter class of every code point, 0 for whatever is no letter."""
    points = np.arange(0x110000)
    known = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(known, 1 + points % (LETTERS - 1), 0).astype(np.int64)


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), np.int8)
    return (2 * signs - 1).astype(np.int8)


def _trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigram codes of the lower-cased text and their counts; none without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_of()[points]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.concatenate(([0], letters, [0]))
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]  # one boundary between words
    letters = np.concatenate((letters, np.zeros(max(0, 3 - len(letters)), np.int64)))
    return np.unique((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One unit-length hypervector per text; all zero for a text without letters."""
    counted = [_trigrams(t) for t in texts]
    codes, place = np.unique(np.concatenate([c for c, _ in counted] or [np.zeros(0, np.int64)]), return_inverse=True)
    vectors = _letter_vectors()
    first, second, third = codes // LETTERS ** 2, codes // LETTERS % LETTERS, codes % LETTERS
    bound = np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]
    bound = bound.astype(np.float32)
    out, at = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    for i, (own, counts) in enumerate(counted):
        if len(own):
            total = counts.astype(np.float32) @ bound[place[at:at + len(own)]]
            out[i] = total / max(np.linalg.norm(total), 1e-9)
            at += len(own)
    return out


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def fit_prototypes(labelled: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """Prototype of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Learns from about ``per_language`` texts of each language, chosen by a
    hash of ``doc_id``; rows without a language or text are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    rate = F.lit(1.0)
    for lang, n in counts.items():
        rate = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(rate)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in _in_pieces(batches):
            langs = np.array(batch.column("lang").to_pylist())
            vectors = profiles(batch.column("text").to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [v.tolist() for v in sums.values()]},
                                             pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float32()))]))

    sample = rows.where(share < rate).select("lang", "text").repartition(12)
    prototypes: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(bundle, "lang string, total array<float>").collect():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["total"], np.float32)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if np.linalg.norm(v) > 0}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and ``score``, the cosine with its prototype.

    Only ``text`` is looked at. A text that is null or has no letter gets
    ``und`` and 0; so does every text when there is no prototype.
    """
    names = np.array([*prototypes, UNDETERMINED], object)
    table = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)])

    # Only texts go to Python and only verdicts come back; the columns to keep stay with Spark.
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        preds, scores = [], []
        for at in range(0, len(texts), PIECE):
            vectors = profiles(texts.slice(at, PIECE).to_pylist())
            cosines = vectors @ table.T
            cosines[:, -1] = -2
            best = cosines.argmax(1)
            best[~vectors.any(1) | (len(names) == 1)] = len(names) - 1
            score = np.where(best == len(names) - 1, 0, cosines[np.arange(len(best)), best])
            preds += names[best].tolist()
            scores += np.clip(score, 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(preds, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Marked so that a filter on the verdict does not make Spark predict twice.
    found = docs.select(*keep, predict.asNondeterministic()(F.col("text").cast("string")).alias("_found"))
    return found.select(*keep, "_found.lang_pred", "_found.score")


def is_held_out() -> Column:
    """A fifth of the documents, by checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out.

    Columns: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    docs = read_documents(spark, data_dir)
    prototypes = fit_prototypes(docs.where(~is_held_out()))
    found = predict_language(docs, prototypes)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
