"""Readers and writers: raw tables, CSV result tables, profile documents, models."""

from cohortlens.sources.tables import (
    INTAKE_SCHEMA,
    PANEL_ANALYTES,
    PANEL_SCHEMA,
    SCHEMAS,
    read_table,
    table_path,
)

__all__ = [
    "INTAKE_SCHEMA",
    "PANEL_ANALYTES",
    "PANEL_SCHEMA",
    "SCHEMAS",
    "read_table",
    "table_path",
]
