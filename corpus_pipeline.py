"""A corpus for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and writes its own
result, so a lost executor or a stopped run costs one stage at most. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm import language_id, line_dedup, near_duplicates, packing, source_mix
from folioscope.llm.common import read_documents, stored, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` with ``text`` as the new text and its length."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every text with its language; texts without any (null, or no letter) go."""
    prototypes = language_id.fit_prototypes(docs.where(~language_id.is_held_out()))
    found = language_id.predict_language(docs, prototypes, keep=("doc_id", "text", "source", "n_chars"))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(
        "doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share; a document left without text stays as an empty one."""
    rest = line_dedup.drop_repeated_lines(docs, keep=("lang", "source"))
    return _with_text(rest)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source towards its target weight; some are repeated, some left out."""
    copies = source_mix.mix_sources(docs).select(
        F.col("doc_id").alias("id"), "version", "copies").dropDuplicates(["id", "version"]).where("copies > 0")
    # A row for each document: never broadcast.
    taken = docs.join(copies.hint("merge"), docs["doc_id"].eqNullSafe(F.col("id")) & (F.xxhash64(docs["text"]) == F.col("version")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences; one row per piece, with its token ids."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_documents(spark, sf_dir).select(*COLUMNS), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
