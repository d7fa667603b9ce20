"""Ingest raw CSV exports and the change feed."""
