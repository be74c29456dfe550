"""Structured Streaming over the export feed."""
