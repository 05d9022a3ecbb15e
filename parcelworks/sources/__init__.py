"""Readers and writers for the appraisal tables."""

from parcelworks.sources.tables import SCHEMAS, read_table, Tables

__all__ = ["SCHEMAS", "read_table", "Tables"]
