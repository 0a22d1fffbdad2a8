"""Readers that turn stored files into typed DataFrames."""

from strataflow.sources.year_file import (
    read_codebook,
    read_linkage,
    read_year_file,
    scan_year_file,
)

__all__ = ["read_codebook", "read_linkage", "read_year_file", "scan_year_file"]
