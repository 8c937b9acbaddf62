"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Variant type names of JSON numbers without a fraction that fit a long.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def _parsed(text: str | Column) -> Column:
    """JSON text as a variant; null when anything but white space follows the value.

    The parser stops at the end of the first value. Set in brackets, the text
    is an array of exactly one element, and of two with another after it, only
    if nothing else is there.
    """
    elements = lambda rest: F.json_array_length(F.concat(F.lit("["), _col(text), F.lit(rest)))
    return F.when((elements("]") == 1) & (elements(",0]") == 2), F.try_parse_json(_col(text)))


def json_string_field(text: str | Column, field: str) -> Column:
    """String value of ``field`` in a JSON object held as text.

    Null when the text is null or not valid JSON, is not an object, the key is
    missing, the value is JSON null, or the value is not a string.
    """
    value = F.variant_get(_parsed(text), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.try_variant_get(value, "$", "string"))


def json_field_is_text(text: str | Column, field: str) -> Column:
    """Whether a JSON object held as text has ``field`` with a string or JSON null; never null itself."""
    value = F.variant_get(_parsed(text), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def json_int_field(text: str | Column, field: str) -> Column:
    """Integer value of ``field`` in a JSON object held as text, else null."""
    value = F.variant_get(_parsed(text), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value).isin(*_INTEGRAL),
                  F.try_variant_get(value, "$", "long"))
