"""Licence statements found by diagonal voting.

All word pairs of all documents are joined with the word pairs of licence
templates: names, opening words, and passages of the full texts. A match of pair i of a template with pair j of a document
votes for the diagonal j - i, the word where the template would start. Votes
are counted per diagonal, diagonals that differ by a few inserted or missing
words are merged, and a span counts when enough of its template stands in it.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.llm.common import ascii_lower, read_documents, whole_text

# Phrases that must stand word for word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
# Opening or naming words of licences; small changes are allowed.
NOTICES = {
    "apache": ("licensed under the apache license version 2 0",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that",),
    "cc-by-nc": ("licensed under cc by nc 4 0",),
    "cc-by-sa": ("licensed under cc by sa 4 0",),
    "mit": ("released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "mpl": ("subject to the terms of the mozilla public license",),
}
# Names of licences; all their word pairs must be found.
NAMES = {
    "apache": ("apache license version 2 0", "apache license 2 0", "apache 2 0"),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "cc-by-nd": ("cc by nd", "cc by nc nd", "creative commons attribution noderivatives"),
    "cc-by-sa": ("cc by sa", "cc by nc sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "mit": ("mit license",),
    "mpl": ("mozilla public license",),
}
TEXTS = Path(__file__).parent / "licenses"  # full texts; a file's name starts with its label
PASSAGE = 24  # words of a full text that make a template
SHARED = 3  # word pairs that stand in more passages than this tell little; they vote only where a passage has few others
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DRIFT = 2  # neighbouring diagonals at most this far apart belong together
COVERED = 0.75  # share of a notice's word pairs that must be found


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), NOT_WORD), "")


def _passages() -> list[tuple[str, list[str]]]:
    """Label and words of every passage of the full texts."""
    out = []
    for file in sorted(TEXTS.glob("*.txt")):
        words = [w for w in re.split(NOT_WORD, file.read_text("utf-8").lower()) if w]
        out += [(file.name.split(".")[0], words[i:i + PASSAGE]) for i in range(0, len(words) - PASSAGE + 1, PASSAGE)]
    return out


def _template_pairs(spark: SparkSession) -> DataFrame:
    passages = _passages()
    common = Counter(pair for _, words in passages for pair in set(zip(words, words[1:])))
    templates = [(label, True, 1.0, phrase.split()) for label, phrase in PHRASES.items()]
    templates += [(label, False, COVERED, notice.split()) for label, notices in NOTICES.items() for notice in notices]
    templates += [(label, False, 1.0, name.split()) for label, names in NAMES.items() for name in names]
    whole = len(templates)
    templates += [(label, False, COVERED, words) for label, words in passages]
    rows = []
    for template, (label, exact, least, words) in enumerate(templates):
        pairs = [(i, *pair) for i, pair in enumerate(zip(words, words[1:]))]
        if template >= whole:
            rarest = sorted(pairs, key=lambda pair: common[pair[1:]])
            pairs = rarest[:max(PASSAGE // 2, sum(common[pair[1:]] <= SHARED for pair in pairs))]
        rows += [(template, label, exact, least, len(words) - 1, len(pairs), *pair) for pair in pairs]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, least double, size int, pairs int, i int, one string, two string")
    return table.withColumn("pair", F.xxhash64("one", "two"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence spans in ``docs``: a row per place where a template is found.

    Returns ``doc_id``, ``version`` (a hash that tells rows of one ``doc_id``
    with different texts apart; repeated rows share their spans), ``label``,
    ``exact`` (a phrase found word for word), ``first_word``, ``last_word``
    (counted from 0) and ``score``, the share of the template found.
    """
    text = docs.select("doc_id", whole_text().alias("text"))
    words = text.select("doc_id", F.xxhash64("text").alias("version"), _words(F.col("text")).alias("words")).where(F.size("words") > 1)
    pairs = words.select("doc_id", "version", F.posexplode(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))).alias("j", "ab"))
    pairs = pairs.select("doc_id", "version", "j", F.xxhash64("ab.a", "ab.b").alias("pair"), "ab")
    # The templates are a fixed list of some ten thousand pairs.
    found = pairs.join(F.broadcast(_template_pairs(docs.sparkSession)), "pair").where("ab.a = one and ab.b = two")
    place = ["doc_id", "version", "template", "label", "exact", "least", "size", "pairs"]
    diagonals = (found.groupBy(*place, (F.col("j") - F.col("i")).alias("start"))
                 .agg(F.collect_set("i").alias("seen"), F.max("j").alias("last")))
    row = Window.partitionBy("doc_id", "version", "template").orderBy("start")
    # A phrase must stand on one diagonal.
    apart = F.col("exact") | F.coalesce(F.col("start") - F.lag("start").over(row) > DRIFT, F.lit(True))
    merged = (diagonals.withColumn("group", F.sum(apart.cast("int")).over(row))
              .groupBy(*place, "group")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("n"), F.min("start").alias("start"), F.max("last").alias("last")))
    return (merged.where((F.col("n") >= F.col("least") * F.col("pairs")) & (F.col("last") - F.col("start") <= 2 * F.col("size")))
            .select("doc_id", "version", "label", "exact", F.greatest("start", F.lit(0)).alias("first_word"),
                    (F.col("last") + 1).alias("last_word"), (F.col("n") / F.col("pairs")).alias("score")))


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of the exact
    phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start), ``base_labels`` (of the exact phrases), ``labels`` (all), ``score``
    (share of its template that the best span covers; 0 without one).
    """
    docs = read_documents(spark, data_dir)
    start = F.when(F.col("exact"), F.col("first_word")).cast("long")
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(which)), ",")
    found = scan_licenses(docs).groupBy("doc_id", "version").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("score").alias("score"))
    text = whole_text()
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"),
                       F.size(_words(text)).cast("long").alias("n_words"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["version"] == found["version"])
    return rows.join(found, same, "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
