"""Readers of the raw exports, validated ingest and the sales table."""
