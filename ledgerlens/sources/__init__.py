"""Declared schemas and validated readers for the star schema."""

from ledgerlens.sources.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    LOOKUP_SCHEMAS,
)
from ledgerlens.sources.tables import SchemaMismatch, Tables, read_declared

__all__ = [
    "FACT_COLUMNS",
    "FACT_SCHEMA",
    "LOOKUP_SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "read_declared",
]
