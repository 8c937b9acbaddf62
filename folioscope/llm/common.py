"""Small helpers shared by the training-data operators.

Operators read only the columns they name (``doc_id``, ``text`` and so on),
so further columns of a table, whatever they are called, never clash with
theirs. A null text counts as an empty one unless an operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources.readers import table_path
from folioscope.sources.store import job_dir

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_text(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was.

    Text of ASCII characters alone takes Spark's fast path.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: int, combine: Callable[[Column, Column], Column], stretch: int = 128) -> Column:
    """For each of the integers ``values``, ``combine`` over ``start`` and all values before it.

    Arrays cannot be appended to in place, so results are gathered in short
    stretches: a long array does not take time that grows with its square.
    """
    state = lambda at, seen: F.struct(at.alias("at"), seen.alias("seen"))

    def over_stretch(done: Column, values: Column, first: Column) -> Column:
        one = lambda s, value: state(combine(s["at"], value), F.concat(s["seen"], F.array(s["at"])))
        part = F.aggregate(F.slice(values, first, stretch), state(done["at"], F.array().cast("array<int>")), one)
        return let(part, lambda s: state(s["at"], F.concat(done["seen"], F.array(s["seen"]))))

    return let(values, lambda values: F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(stretch)),
        state(F.lit(start), F.array().cast("array<array<int>>")),
        lambda done, first: over_stretch(done, values, first), lambda done: done["seen"])))


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back.

    The written table cuts the lineage: when an executor is lost, later work
    reads the files again instead of recomputing what led to them.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def work_dir(spark: SparkSession, job: str) -> str:
    return job_dir(spark, f"llm/{job}")
