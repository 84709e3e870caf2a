"""Readers and writers: history tables, broker records, landing folders, models."""

from sensorcast.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
