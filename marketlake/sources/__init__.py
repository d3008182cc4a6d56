"""Sources: landed input tables, raw feed responses, JSON and Parquet files."""

from marketlake.sources.tables import read_input

__all__ = ["read_input"]
