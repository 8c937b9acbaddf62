"""Readers with declared schemas, copy removal and stored tables."""

from folioscope.sources.readers import read_table, table_path
from folioscope.sources.copies import drop_copies

__all__ = ["read_table", "table_path", "drop_copies"]
