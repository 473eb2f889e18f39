"""Structured Streaming versions of ingest, de-duplication and the live panels."""
