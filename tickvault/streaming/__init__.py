"""Structured Streaming versions of the ingest, gating, lifecycle and export jobs."""
