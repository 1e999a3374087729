"""Structured Streaming versions of the ingest, daily roll-ups, publishing and reports."""
