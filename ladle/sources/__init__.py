"""Declared schemas, typed loading, publishing and staging of tables."""

from ladle.sources.schemas import SCHEMAS, DELIVERY_TABLES, LOYALTY_TABLES
from ladle.sources.tables import load_typed, read_table, read_tables
from ladle.sources.publish import publish_table, stage

__all__ = [
    "SCHEMAS", "DELIVERY_TABLES", "LOYALTY_TABLES", "load_typed", "read_table",
    "read_tables", "publish_table", "stage",
]
