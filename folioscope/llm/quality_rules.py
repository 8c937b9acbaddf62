"""Quality rules as one table of thresholds, compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import SPACES, let, read_documents, whole_text

WINDOW = 3

# The commonest stop words of languages written with spaces are short, whatever the language: "of", "и", "ve".
STOP_WORD = r"(?<!\S)\p{L}\p{M}*+(?:\p{L}\p{M}*+){0,2}(?![^\s.,;:!?])"

# Measure, smallest and largest value of a text worth keeping.
THRESHOLDS = (
    ("n_words", 50, None),
    ("repeat_share", None, 0.5),
    ("mean_word_chars", 2, 15),
    ("symbol_share", None, 0.3),
    ("stop_share", 0.02, None),
    ("dup_line_share", None, 0.5),
    ("bar_share", None, 0.2),
    ("shout_share", None, 0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word window found twice or more among ``words``."""
    count = F.size(words) - WINDOW + 1
    windows = F.arrays_zip(*[F.slice(words, i + 1, count).alias(str(i)) for i in range(WINDOW)])
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("at"))))

    def starts(found: Column) -> Column:
        again = F.filter(found, lambda w, i: (w["h"] == F.get(found, i - 1)["h"]) | (w["h"] == F.get(found, i + 1)["h"]))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        # A window adds the words up to the next one's start, three at most.
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda sum_, i: F.struct(
            (sum_["n"] + F.least(F.lit(WINDOW), i - sum_["last"])).alias("n"), i.alias("last")), lambda sum_: sum_["n"])

    return F.when(count > 1, let(let(ordered, starts), covered)).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules are built on, for a text that is not null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "counted": let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "lines": let(lines, lambda v: F.struct(
            F.size(v).alias("n"), (F.size(v) - F.size(F.array_distinct(v))).cast("long").alias("again"))),
        "n_bars": F.regexp_count(text, F.lit(r"\|")),
        "n_stop": F.regexp_count(text, F.lit(STOP_WORD)),
        "n_shout": F.regexp_count(text, F.lit(r"!!")),
    }


def passes(thresholds: tuple[tuple[str, float | None, float | None], ...]) -> Column:
    """The rules of a threshold table as one condition over columns of those names."""
    out = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            out &= F.col(name) >= least
        if most is not None:
            out &= F.col(name) <= most
    return out


def apply_quality_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Measures of every text in ``docs`` (null: no words) and ``kept``, whether all rules hold.

    Stop words are taken to be words of one to three letters, so that no
    language is favoured. Repeated rows get equal verdicts; a text of any
    length is measured whole.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, the ratios the table names, ``kept``.
    """
    found = docs.select("doc_id", *[c.alias(name) for name, c in measures(whole_text()).items()])
    per_word = lambda count: F.col(count) / F.greatest(F.col("n_words"), F.lit(1))
    return (found.select("*", "counted.*", F.col("lines.again").alias("n_dup_lines"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    per_word("n_repeat_words").alias("repeat_share"), per_word("word_chars").alias("mean_word_chars"),
                    (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbol_share"),
                    per_word("n_stop").alias("stop_share"), per_word("n_bars").alias("bar_share"), per_word("n_shout").alias("shout_share"),
                    (F.col("n_dup_lines") / F.greatest(F.col("lines.n"), F.lit(1))).alias("dup_line_share"))
            .withColumn("kept", passes(thresholds)))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or mostly
    repetition), ``kept``.
    """
    short_or_repeated = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        short_or_repeated.alias("base_failed"), (F.col("kept") & ~short_or_repeated).alias("kept"))
