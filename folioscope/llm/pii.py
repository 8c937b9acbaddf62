"""Personal data, and the terms that give it away.

Four kinds of personal data are found by pattern. Other words can disclose
them too: a word that stands in the texts with one phone number again and
again, and hardly elsewhere, names its owner as well as the number does. How
much of an entity's information a term carries is estimated from the corpus:
the pointwise mutual information of the two, as a share of the entity's own
information content. Terms above a threshold are removed from all texts, above
all from those without the number, where nothing else gives its owner away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import let, read_documents, running, stored, whole_text, work_dir

# Patterns start where the last match ended or where no match could have begun earlier, so that
# long runs of letters or digits are read once; possessive repeats never step back.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

HAN = r"\p{IsHan}"
LETTER = r"[\p{L}\p{N}_&&[^\p{IsHan}]]"  # of a word between spaces or marks
TERM = rf"(?<!{LETTER})[\p{{L}}&&[^\p{{IsHan}}]]{LETTER}*+"
CONTEXTS = 4  # different texts in which term and entity must meet
DISCLOSED = 0.9  # share of an entity's information that a term may not reach
SLOTS = 1 << 18  # of the sieve that keeps most rows out of a join
PARTS = 16  # that the rows of one term are split into
BLOCK = 1024  # characters of a text that are looked through for a place in it


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


KINDS = (
    ("email", EMAIL, "@", lambda found: F.lit(True)),
    ("ip", IP, r"[0-9]\.[0-9]", lambda found: found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
    ("card", CARD, r"[0-9][\x20-]?[0-9]", lambda found: F.length(_digits(found)).between(12, 19)
     & F.call_function("luhn_check", _digits(found))),
    ("phone", PHONE, r"\+[0-9]", lambda found: F.length(_digits(found)).between(9, 15)),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"


def spans_of(text: Column, pattern: Column | str, kind: str, rank: int) -> Column:
    """Every match of ``pattern``, left to right, with its place in ``text``.

    The text between the matches gives their offsets.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["found"]), F.lit(0)))
        return F.zip_with(parts, running(lengths, 0, lambda at, length: at + length), lambda part, at: F.struct(
            (at + F.length(part["gap"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (at + F.length(part["gap"]) + F.length(part["found"])).alias("end"), part["found"].alias("found")))

    return F.filter(let(parts, placed), lambda span: span["found"].isNotNull()).cast(SPANS)


def personal_data(text: Column) -> Column:
    """Spans of all four kinds in ``text``, by start, then kind."""
    def of_kind(rank: int, kind: str, pattern: str, hint: str, holds) -> Column:
        found = F.filter(spans_of(text, pattern, kind, rank), lambda span: holds(span["found"]))
        return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS))

    return F.sort_array(F.concat(*[of_kind(rank, *kind) for rank, kind in enumerate(KINDS)]))


def terms_of(text: Column) -> Column:
    """Distinct terms of ``text`` in lower case.

    Chinese is written without spaces: every two and three characters in a row are a term.
    """
    found = lambda pattern, group: F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(group))
    runs = F.when(text.rlike(HAN), F.concat(*[found(f"(?=({HAN}{{{n}}}))", 1) for n in (2, 3)])).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(found(TERM, 0), runs))


def _sieved(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``keys``; none of the others is lost."""
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    # At most SLOTS numbers, however many keys there are.
    return rows.withColumn("slot", slot).join(F.broadcast(keys.select(slot.alias("slot")).distinct()), "slot", "left_semi").drop("slot")


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Terms that give an entity away: ``entity``, ``term``, ``disclosed``.

    ``docs`` is the whole corpus (``version``, ``text``), ``entities`` its texts
    with personal data: ``version``, the ``entities`` and the other ``terms`` in
    it. Equal texts share their ``version`` and count once, so that copies are
    no evidence.
    """
    met = entities.select("version", F.explode("entities").alias("entity")).distinct()
    n_entity = met.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= CONTEXTS)
    known = met.join(n_entity, "entity")
    terms = _sieved(entities.select("version", "terms"), known, "version").dropDuplicates(["version"])
    both = (known.join(terms, "version").select("entity", "n_entity", F.explode("terms").alias("term"))
            .groupBy("entity", "n_entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= CONTEXTS))
    copies = docs.groupBy("version").agg((F.count("*") - 1).alias("more")).where("more > 0")
    copied = _sieved(docs.select("version", "text"), copies, "version").groupBy("version").agg(
        F.first("text").alias("text"), (F.count("*") - 1).alias("more")).where("more > 0")
    # Every row counts, then copies are taken off again: only copied texts have to move.
    counted = docs.select(F.explode(terms_of(F.col("text"))).alias("term"), F.lit(1).cast("long").alias("n")).union(
        copied.select(F.explode(terms_of(F.col("text"))), -F.col("more")))
    n_term = counted.groupBy("term").agg(F.sum("n").alias("n_term"))
    n_docs = F.greatest(F.lit(docs.select("version").distinct().count()), F.col("n_entity") + 1)
    by_chance = F.greatest("n_term", "n_both") * F.col("n_entity") / n_docs
    share = F.log(F.col("n_both") / by_chance) / F.log(n_docs / F.col("n_entity"))
    return (both.join(n_term, "term").select("entity", "term", share.alias("disclosed"))
            .where(F.col("disclosed") >= DISCLOSED))


def places_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``term`` for every document that holds one of ``terms``."""
    terms = terms.select("term").distinct()
    held = _sieved(docs.select("doc_id", "version", F.explode(terms_of(F.col("text"))).alias("term")), terms, "term")
    part = F.pmod(F.xxhash64("doc_id", "version"), F.lit(PARTS)).cast("int")
    return held.withColumn("part", part).join(
        terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["term", "part"]).select("doc_id", "version", "term")


def _redacted(text: Column, spans: Column, mark=lambda kind: F.concat(F.lit("["), kind, F.lit("]"))) -> Column:
    """``text`` with each span replaced by a mark, its kind in brackets; a span inside another one goes with it."""
    def stretch(blocks: Column, start: Column, length: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(length / BLOCK).cast("int") + 2)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, length)

    def rest(blocks: Column) -> Column:
        reached = running(F.transform(spans, lambda s: s["end"]), 0, F.greatest)
        pieces = F.zip_with(spans, reached, lambda s, at: F.when(s["end"] <= at, F.lit("")).otherwise(
            F.concat(stretch(blocks, at, F.greatest(s["start"] - at, F.lit(0))), mark(s["kind"]))))
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text)))

    # Characters are found by counting from the start of a string: in blocks, they are never far from it.
    return F.when(F.size(spans) == 0, text).otherwise(
        let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), rest))


def sanitise(docs: DataFrame) -> DataFrame:
    """Find personal data and disclosing terms in ``docs`` (``doc_id``, ``text``) and blot them out.

    Returns ``doc_id``, ``base`` (spans found by pattern), ``spans`` (those and
    disclosing terms, kind ``term``, by start) and the clean ``text``. Offsets
    count code points, ends are exclusive. A null text is an empty one.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "pii")
    docs = docs.select("doc_id", whole_text().alias("text")).withColumn("version", F.xxhash64("text"))
    found = stored(docs.where(F.col("text").rlike("[0-9@]")).select(
        "doc_id", "version", "text", personal_data(F.col("text")).alias("base")).where(F.size("base") > 0)
        .select("doc_id", "version", "base", F.array_distinct(F.transform("base", lambda s: F.lower(s["found"]))).alias("entities"),
                _redacted(F.col("text"), F.col("base"), lambda kind: F.lit(" ")).alias("rest"))
        .select("doc_id", "version", "base", "entities", terms_of(F.col("rest")).alias("terms")), f"{folder}/found")
    telling = stored(disclosing_terms(docs, found), f"{folder}/terms")
    spans = (found.select("doc_id", "version", "base", F.lit(None).cast("string").alias("term"))
             .union(places_of(docs, telling).select("doc_id", "version", F.lit(None).cast(SPANS), "term"))
             .groupBy("doc_id", "version").agg(F.first("base", True).alias("base"), F.collect_set("term").alias("terms"))
             # The longer of two terms that begin alike comes first.
             .withColumn("terms", F.when(F.size("terms") > 0, F.array_join(F.sort_array("terms", False), "|"))))
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (docs["version"] == spans["version"])
    none = F.array().cast(SPANS)
    # Terms are letters, digits and underscores only: safe inside a pattern.
    pattern = F.concat(F.lit(rf"(?iu)(?:(?={HAN})|(?<!{LETTER}))(?:"), F.col("terms"), F.lit(rf")(?:(?<={HAN})|(?!{LETTER}))"))
    extra = F.when(F.col("terms").isNull(), none).otherwise(spans_of(F.col("text"), pattern, "term", len(KINDS)))
    # Spans grow with the corpus: never broadcast.
    out = docs.join(spans.hint("merge"), same, "left").select(docs["doc_id"], "text", F.coalesce("base", none).alias("base"), extra.alias("extra"))
    out = out.withColumn("spans", F.sort_array(F.concat("base", "extra")))
    return out.select("doc_id", "base", "spans", _redacted(F.col("text"), F.col("spans")).alias("text"))


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256``, a digest of these spans written kind:start:end; ``spans``,
    all spans written likewise, disclosing terms included.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id", *[count(kind) for kind, *_ in KINDS], F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
