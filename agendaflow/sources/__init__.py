"""Readers for the outbox tables, always with declared schemas."""

from agendaflow.sources.tables import SCHEMAS, TableSource, read_table

__all__ = ["SCHEMAS", "TableSource", "read_table"]
