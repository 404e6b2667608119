"""Readers for landed files: exchange trades, vendor downloads, reference rates and payloads."""

from tidemark.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
