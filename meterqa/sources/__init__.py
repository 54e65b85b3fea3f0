"""Readers for the registry and the two reading feeds."""

from meterqa.sources.tables import MeterTables, TablesFolder, read_table, read_tables

__all__ = ["MeterTables", "TablesFolder", "read_table", "read_tables"]
