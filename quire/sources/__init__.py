"""Readers for the landing tables and the partitioned books store."""

from quire.sources.tables import read_table

__all__ = ["read_table"]
