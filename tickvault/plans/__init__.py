"""Whole jobs: each takes ``(spark, folder)`` with the input tables and returns a DataFrame."""
