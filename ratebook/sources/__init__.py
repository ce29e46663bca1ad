"""Declared schemas, table readers and sinks."""

from ratebook.sources.schemas import SCHEMAS, schema_of
from ratebook.sources.tables import PricingTables, read_table
from ratebook.sources.sinks import scratch_path

__all__ = ["SCHEMAS", "PricingTables", "read_table", "schema_of", "scratch_path"]
