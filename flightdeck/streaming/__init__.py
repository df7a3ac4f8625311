"""Structured Streaming versions of ingestion and the continuously maintained reports."""
