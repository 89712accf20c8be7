"""Deduplicated source tables with standardized column names and types."""
