"""Batch readers for the raw Parquet tables (stream readers live in ``folioscope.streaming``).

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files). Readers always pass the declared schema, so Spark never samples
files, and projections and filters written downstream reach the Parquet scan
(``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioscope.sources.schemas import BY_NAME


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(BY_NAME[name]).parquet(table_path(data_dir, name))
