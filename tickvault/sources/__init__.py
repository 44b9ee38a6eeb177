"""Readers and writers: input tables, the raw log, the catalog, registries, the archive."""
