"""Removal of lines that many documents share, with levelled runs of line hashes.

Documents come in batches, newest (largest ``doc_id``) first. The hashes of
lines kept so far lie in sorted runs. A batch is anti-joined with the runs:
what they hold is a repetition and goes; the rest is kept and becomes a run of
its own. Runs are merged level by level, so that there are never many.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import SPACES, ascii_lower, let, read_documents, stored, whole_text, work_dir
from folioscope.sources.runs import live_runs, publish_runs

RUN = "key binary, keeper long"
SHARES = 256  # a line with more than this part of all repeated ones is dealt over several tasks


class LineRuns:
    """Sorted runs of line hashes, each with the document that keeps the line.

    Runs of one level are merged into a run of the next when there are
    ``fanout`` of them. A folder that holds runs already is opened with them:
    the file ``live`` in it names those that count.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.live = live_runs(spark, folder)

    def runs(self) -> DataFrame:
        return self._read([name for _, name in self.live])

    def add(self, batch: DataFrame) -> None:
        """Take up the lines of ``batch`` (``key``, ``keeper``) whose key no run holds yet."""
        if self.live:
            batch = batch.join(self.runs().select("key").hint("merge"), "key", "left_anti")
        self.live.append((0, self._write(batch)))
        level = 0
        while len(full := [name for at, name in self.live if at == level]) >= self.fanout:
            merged = self._write(self._read(full))
            self.live = [run for run in self.live if run[0] != level] + [(level + 1, merged)]
            level += 1

    def save(self) -> None:
        """Let the runs count for whoever opens the folder next; until then it is as it was."""
        publish_runs(self.spark, self.folder, self.live)

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], RUN)
        return self.spark.read.schema(RUN).parquet(*[f"{self.folder}/{name}" for name in names])

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.select("key", "keeper").repartition("key").sortWithinPartitions("key").write.parquet(f"{self.folder}/{name}")
        return name


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` less those at the ascending positions ``dropped``: the stretches between them, joined."""
    after = F.concat(F.array(F.lit(-1)), dropped)
    before = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(after, before, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def _matching(lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Those of ``lines`` whose ``key`` is in ``counted`` (``key``, ``count``: the documents with it).

    The lines of a very common key are dealt out by document, over as many
    parts as it has shares of the whole.
    """
    total = counted.agg(F.sum("count")).first()[0] or 0
    parts = F.ceil(F.col("count") * SHARES / F.lit(max(total, 1))).cast("int")
    # Fewer than SHARES keys can have more than one share each.
    hot = F.broadcast(counted.select("key", parts.alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = lines.join(hot, "key", "left").withColumn("part", part).drop("parts")
    return dealt.join(counted.select("key", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), ["key", "part"]).drop("part")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        keep: tuple[str, ...] = (), runs: str | None = None) -> DataFrame:
    """Keep a line found in ``min_docs`` documents or more only in the largest ``doc_id`` holding it.

    Lines are compared without white space at their ends and with A-Z as a-z;
    those shorter than ``min_chars`` after that always stay. A document that
    keeps a line keeps all its copies of it. A null or empty text is one empty
    line. Rows sharing a ``doc_id`` are treated as one document; a row without
    ``doc_id`` keeps all its lines and is not counted.

    ``runs`` names a folder that remembers the repeated lines and their keepers
    for later calls, each with new documents: a line that it knows goes from
    all of them, however few they are. Running a call again changes nothing.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, the remaining ``text`` and
    the columns of ``docs`` named in ``keep``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "line_dedup")
    docs = docs.select("doc_id", whole_text().alias("text"), *keep)
    version = F.xxhash64("text").alias("version")  # tells rows of one doc_id apart
    trimmed = F.btrim("line", F.lit(SPACES))
    lines = (docs.where("doc_id is not null")
             .select("doc_id", version, F.posexplode(_lines(ascii_lower(F.col("text")))).alias("pos", "line"))
             .where(F.length(trimmed) >= min_chars)
             .select("doc_id", "version", "pos", F.unhex(F.md5(trimmed)).alias("key")))
    counted = lines.select("key", "doc_id").distinct().groupBy("key").count()
    kept = LineRuns(spark, runs or f"{folder}/runs")
    if kept.live:
        known = kept.runs().select("key", F.lit(True).alias("known"))
        counted = counted.join(known, "key", "left").where((F.col("count") >= min_docs) | F.col("known")).drop("known")
    else:
        counted = counted.where(F.col("count") >= min_docs)
    repeated = stored(_matching(lines, stored(counted, f"{folder}/counted")), f"{folder}/repeated")

    bounds = repeated.approxQuantile("doc_id", [i / batches for i in range(batches + 1)], 0.01) or [0.0, 0.0]
    cuts = sorted({int(b) for b in bounds[1:-1]}, reverse=True)
    for low, high in zip([*cuts, None], [None, *cuts], strict=True):
        batch = repeated
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        kept.add(batch.groupBy("key").agg(F.max("doc_id").cast("long").alias("keeper")))
    if runs:
        kept.save()

    goes = (repeated.join(kept.runs().withColumnRenamed("keeper", "doc_id"), ["key", "doc_id"], "left_anti")
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    rest = let(_lines(F.col("text")), lambda all_lines: F.array_join(_without(all_lines, F.col("dropped")), "\n"))
    # The list of dropped lines grows with the corpus, so it is never broadcast.
    return (docs.withColumn("version", version).join(goes.hint("merge"), ["doc_id", "version"], "left")
            .select("doc_id", n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"), *keep))


def count_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped per document and a digest of what stays.

    Columns: ``doc_id``, ``n_lines`` (before), ``n_dropped``, ``kept_sha256``.
    """
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
