"""Keyed tables stored as levelled runs of changes.

Every write adds a run: a Parquet folder with the rows it changes, one for each
key. A read combines the runs (for example to the latest row of each key). When a
level holds FANOUT runs, they are combined into one of the next level. So a
write costs in proportion to its own rows, each row is written again a few times
at most, and a read meets few runs however many writes there were.

The file ``live`` names the runs that count. A write replaces it at the very end,
in one step: one that is stopped before leaves the table as it was, and readers
keep the runs they have opened. A table takes one writer at a time. Folders that
``live`` no longer names can be deleted once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from folioscope.sources.tables import file_system, table_exists

FANOUT = 8

Run = tuple[int, str]  # level and folder


def live_runs(spark: SparkSession, path: str) -> list[Run]:
    if not table_exists(spark, f"{path}/live"):
        return []
    fs, live = file_system(spark, f"{path}/live")
    stream = fs.open(live)
    try:
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return [(int(level), name) for level, name in (line.split() for line in lines)]


def publish_runs(spark: SparkSession, path: str, runs: list[Run]) -> None:
    """Name ``runs`` as those that count."""
    fs, written = file_system(spark, f"{path}/live-{uuid.uuid4().hex}")
    stream = fs.create(written)
    stream.write(bytearray("".join(f"{level} {name}\n" for level, name in runs), "utf-8"))
    stream.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(written, file_system(spark, f"{path}/live")[1], overwrite)


def _union(spark: SparkSession, path: str, schema: str, runs: list[Run]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(f"{path}/{name}") for _, name in runs])


def read_runs(spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows of the table at ``path``; none when nothing was written yet.

    Without ``combine``, all that the runs say about a key. A single run needs
    no combining.
    """
    runs = live_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], schema)
    rows = _union(spark, path, schema, runs)
    return combine(rows) if combine and len(runs) > 1 else rows


def add_run(rows: DataFrame, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
            partition_by: Sequence[str] = ()) -> None:
    """Merge ``rows``, one for each key, into the table at ``path``.

    ``combine`` makes one row for each key of what several runs say about it.
    The order of the runs must not matter to it, nor that one comes twice, as
    after a stop between this write and what its caller does next.
    """
    spark = rows.sparkSession

    def write(run: DataFrame, level: int) -> Run:
        name = uuid.uuid4().hex
        run.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(f"{path}/{name}")
        return level, name

    runs, level = [*live_runs(spark, path), write(rows, 0)], 0
    while len(full := [run for run in runs if run[0] == level]) >= FANOUT:
        merged = write(combine(_union(spark, path, schema, full)), level + 1)
        runs = [run for run in runs if run[0] != level] + [merged]
        level += 1
    publish_runs(spark, path, runs)
