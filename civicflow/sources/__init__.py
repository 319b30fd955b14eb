"""Readers for the operational tables, census payload parsing and sinks."""

from civicflow.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
