"""Schemas, readers and ingest jobs for the raw inputs."""

from .readers import load, read_table, table_path, write_text

__all__ = ["load", "read_table", "table_path", "write_text"]
