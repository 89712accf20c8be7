"""Validation and ingestion of shop exports, fleet feeds and weather responses."""
