"""Stored Parquet logs that jobs append to across runs.

``append_new`` appends rows whose key the table does not hold yet, so that
redeliveries across runs are dropped and writing the same rows again changes
nothing. When the table is partitioned by a column that copies share (a date
derived from the row), the anti-join against the stored rows only reads the
partitions the new rows touch (partition pruning of the stored side).

Tables whose rows change are kept by ``folioscope.sources.runs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with its declared schema (empty when nothing was written yet).

    A partitioned table written from an empty batch holds no files, so the
    schema always comes from the caller, never from inference.
    """
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append the rows whose ``key`` the stored table does not hold yet.

    ``rows`` must already hold one row per key. ``partition_by`` columns must
    be equal for all copies of a key, so that the stored side of the
    anti-join is pruned to the partitions present in ``rows``.
    """
    key = list(key)
    if table_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*partition_by, *key)
        if partition_by:
            # One row per partition value of the batch (days or buckets: a
            # bounded set); the semi-join lets Spark prune the stored
            # partitions to those values before the anti-join.
            present = F.broadcast(rows.select(*partition_by).distinct())
            stored = stored.join(present, list(partition_by), "left_semi")
        rows = rows.join(stored, [*partition_by, *key], "left_anti")
    if partition_by:
        # Rebalance: one writer per small partition value, big ones split by AQE.
        rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        rows.write.mode("append").parquet(path)
