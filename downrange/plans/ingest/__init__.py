"""Ingest feed records into the five stored tables."""
