"""Readers for the raw tables and atomic writers for all persisted data."""
