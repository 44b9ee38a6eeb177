"""Saved registries of active markets: loading, bootstrapping, restart diffs,
priorities and catalog reconciliation.

A registry snapshot is ``(fetched_at, markets[(market, yes_asset_id,
no_asset_id)])``.  The jobs here compare it with catalog rows by joins on the
market and on exploded assets; pair order is ignored by comparing sorted pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pair(a, b):
    return F.array_sort(F.array(a, b))


def registry_rows(snapshot: DataFrame) -> DataFrame:
    """Markets of snapshot rows, in stored order."""
    return snapshot.select("snapshot_no", "fetched_at", "fetched_ts", F.posexplode("markets").alias("i", "e")).select(
        "snapshot_no", "fetched_at", "fetched_ts", "i",
        F.col("e.market").alias("market"),
        F.col("e.yes_asset_id").alias("yes_asset_id"),
        F.col("e.no_asset_id").alias("no_asset_id"),
    )


def snapshot_document(registry: DataFrame, fetched_at: str) -> DataFrame:
    """One snapshot row: ``fetched_at`` and the markets sorted by market text."""
    return registry.agg(
        F.array_sort(F.collect_list(F.struct("market", "yes_asset_id", "no_asset_id"))).alias("markets")
    ).select(F.lit(fetched_at).alias("fetched_at"), "markets")


def registry_size_ok(registry: DataFrame) -> None:
    n = registry.count()
