"""Readers that turn raw inputs into typed DataFrames, with quarantine of bad rows."""

from tessera.sources.tables import read_table

__all__ = ["read_table"]
