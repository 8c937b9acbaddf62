"""Removal of redelivered rows.

Raw tables carry exact copies of rows. Each table names the columns whose
equality marks a copy (``event_id`` for UI events, ``write_id`` for storage
writes, ``fetch_id`` for crawl rows). Copy removal is a hash aggregate on
those columns, so Spark combines copies map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Columns whose equality marks two rows of a raw table as copies of one row.
COPY_KEYS = {
    "site_pages": ("fetch_id",),
    "section_layouts": ("page_id", "section_pos", "viewport_w"),
    "ui_events": ("event_id",),
    "storage_writes": ("write_id",),
}


def drop_copies(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per copy key (all columns when ``keys`` is None)."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()
