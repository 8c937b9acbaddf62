"""Toxicity as a severity grade, by cumulative-link ordinal regression.

One weight per term, shared by all grades, gives a text its score; ordered
thresholds between the grades turn the score into a probability for each. The
result is the expected severity. All terms that tell more than chance
have a weight; a shrinkage chosen on held-out texts holds back those that tell little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import read_documents
from folioscope.llm.hashing import IS_PUNCTUATION, word_hashes
from folioscope.sources.readers import table_path

SAMPLE = 20_000  # labelled documents that the model is fitted on, at most
SEEN = 5  # of these that a term must be in to get a weight
CLEAR = 4.0  # chi square of such a term, two standard deviations
GRADES = 2  # severities above 0: toxic, and toxic in a text of low quality
SHRINKAGES = (1.0, 0.1, 0.01)  # tried on a fifth of the sample


@dataclass(frozen=True)
class OrdinalModel:
    terms: np.ndarray  # ascending word hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one below each grade from 1 on

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more and so on, a column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - score[:, None], -50, 50)))


def words_of(text: bytes | None) -> np.ndarray:
    """Distinct word hashes of a text, punctuation left out."""
    return np.unique(word_hashes(text or b"", IS_PUNCTUATION))


@dataclass(frozen=True)
class TermTable:
    """Which terms the texts have, as pairs of a text's and a term's number."""

    text: np.ndarray
    term: np.ndarray
    n_texts: int
    n_terms: int

    def of_texts(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's terms."""
        return np.bincount(self.text, weights[self.term], self.n_texts)

    def of_terms(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of each term's texts."""
        return np.bincount(self.term, values[self.text], self.n_terms)


def chi_square(bad: np.ndarray, seen: np.ndarray, rate: float) -> np.ndarray:
    """How far ``bad`` of ``seen`` texts are from what a ``rate`` of toxic texts makes likely; 1 by chance."""
    return (bad - rate * seen) ** 2 / np.maximum(seen * rate * (1 - rate), 1e-9)


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, TermTable]:
    """The terms that get a weight, ascending by hash, and where they are.

    These are all terms that SEEN texts or more have, and that go with toxic
    texts, or with others, clearly more than by chance.
    """
    terms, term, seen = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    sizes = [len(t) for t in texts]
    told = chi_square(np.bincount(term, np.repeat(toxic, sizes), len(terms)), seen, toxic.mean())
    use = (seen >= SEEN) & (told >= CLEAR)
    keep = use[term]
    text = np.repeat(np.arange(len(texts)), sizes)[keep]
    return terms[use], TermTable(text, (np.cumsum(use) - 1)[term[keep]], len(texts), int(use.sum()))


def grade_chances(score: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Probability of grade 0 or more, 1 or more and so on up to one beyond the last, a column each."""
    beyond = 1 / (1 + np.exp(np.clip(cuts[None] - score[:, None], -50, 50)))
    return np.column_stack((np.ones(len(score)), beyond, np.zeros(len(score))))


def fit_ordinal(table: TermTable, grade: np.ndarray, counts: np.ndarray, shrink: float, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the terms and thresholds of the grades 1 to GRADES, by gradient steps (Adam).

    ``counts`` is 1 for texts to learn from and 0 for others. ``shrink`` holds
    the weights back, the less the clearer a term goes with toxic texts or
    with others (by its chi statistic).
    """
    told = chi_square(table.of_terms(counts * (grade > 0)), table.of_terms(counts), float(counts @ (grade > 0) / counts.sum()))
    shrink = shrink / (1 + told) ** 2
    reached = (grade[:, None] > np.arange(GRADES)[None])
    share = np.clip(counts @ reached / counts.sum(), 1e-4, 1 - 1e-4)
    start = np.log((1 - share) / share)
    # The first threshold, then the logarithms of the gaps to the next ones: they stay in order.
    theta = np.concatenate(([start[0]], np.log(np.maximum(np.diff(start), 1e-2)), np.zeros(table.n_terms)))
    mean, spread, rows = np.zeros_like(theta), np.zeros_like(theta), np.arange(len(grade))
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate((theta[:1], np.exp(theta[1:GRADES]))))
        edge = grade_chances(table.of_texts(theta[GRADES:]), cuts)
        slope = edge * (1 - edge)
        per_text = counts / np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9) / counts.sum()
        by_cut = np.zeros_like(edge)
        by_cut[rows, grade] -= slope[rows, grade] * per_text
        by_cut[rows, grade + 1] += slope[rows, grade + 1] * per_text
        after = np.cumsum(by_cut[:, 1:-1].sum(0)[::-1])[::-1]
        upward = (slope[rows, grade] - slope[rows, grade + 1]) * per_text  # of the log-likelihood by the score
        gradient = np.concatenate((after[:1], after[1:] * np.exp(theta[1:GRADES]), table.of_terms(upward) - shrink * theta[GRADES:]))
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return theta[GRADES:], np.cumsum(np.concatenate((theta[:1], np.exp(theta[1:GRADES]))))


def fit_best(texts: list[np.ndarray], grade: np.ndarray) -> OrdinalModel:
    """Fit with the shrinkage under which the held-out fifth of the texts is likeliest."""
    terms, table = telling_terms(texts, grade > 0)
    held, rows = np.arange(len(grade)) % 5 == 0, np.arange(len(grade))

    def likelihood(shrink: float) -> float:
        weights, cuts = fit_ordinal(table, grade, np.where(held, 0.0, 1.0), shrink)
        edge = grade_chances(table.of_texts(weights), cuts)
        return float(np.log(np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9))[held].sum())

    return OrdinalModel(terms, *fit_ordinal(table, grade, np.ones(len(grade)), max(SHRINKAGES, key=likelihood)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel | None:
    """Fit on at most ``sample`` labelled documents, those with the smallest hash of ``doc_id``.

    ``labels`` says of a document whether it is ``toxic`` and of good
    ``quality`` (1 or 0 each). A toxic document has grade 1, one of low quality
    as well grade 2. Of several labels for a document the worst count. Without
    toxic and other documents there is no model.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.when(F.max("toxic") > 0, 1 + F.coalesce(1 - F.min("quality"), F.lit(0))).otherwise(0).cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t.as_py()).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"), pa.array(words, pa.binary())],
                                             names=["doc_id", "grade", "words"])

    # The chosen labels are bounded by ``sample``.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "grade", "text").mapInArrow(run, "doc_id long, grade int, words binary").toPandas())
    rows = rows.sort_values(["doc_id", "words"])
    grade = rows["grade"].to_numpy()
    if not 0 < (grade > 0).sum() < len(grade):
        return None
    return fit_best([np.frombuffer(w, np.uint64) for w in rows["words"]], grade)


def score_toxicity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to GRADES) and ``toxic``, whether a grade above 0 is likelier than not.

    A text that is null or has no known term gets the base rate; without a
    model every severity is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            if model is not None:
                # A last term without weight catches words that come after all others.
                known, weights = np.append(model.terms, np.uint64(2 ** 64 - 1)), np.append(model.weights, 0)
                for i, text in enumerate(batch.column("text").cast(pa.binary())):
                    words = words_of(text.as_py())
                    at = np.searchsorted(known, words)
                    score[i] = weights[at[known[at] == words]].sum()
                chances = model.at_least(score)
            else:
                chances = np.zeros((batch.num_rows, GRADES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances.sum(1)), pa.array(chances[:, 0] >= 0.5)],
                                             names=["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, severity double, toxic boolean")


def grade_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity of every document: ``doc_id``, ``severity``, ``toxic``."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_toxicity(docs, fit_toxicity(docs, labels))
