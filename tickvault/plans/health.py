"""Feed-health jobs over frames, controls, queue samples, broker entries and scan runs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import feed, health
from tickvault.plans.feed import events_of
from tickvault.session import tune
from tickvault.sources.tables import load


def snapshots_received(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots kept by subscription, per socket and asset, with their order key."""
    controls = load(spark, folder, "controls")
    token = feed.filter_subscribed(events_of(spark, folder), controls)
    books = token.where(F.col("event_type") == "book")
    return books.select(
        "conn_id", "asset_id", "arrival", "timestamp_received",
        feed.event_order(F.col("arrival"), F.col("message_pos"), F.col("child_pos")).alias("ord"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


def asset_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return health.asset_recoveries(snapshots_received(spark, folder), load(spark, folder, "controls"))


def connection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return health.connection_gaps(
        load(spark, folder, "frames"), snapshots_received(spark, folder), load(spark, folder, "controls")
    )


def route_health(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    tune(spark)
    return health.route_health(snapshots_received(spark, folder), load(spark, folder, "controls"), as_of)


def recovery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return health.recovery_stats(asset_recoveries(spark, folder))


def backlog_pressure(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return health.backlog_pressure(load(spark, folder, "queue_samples"))


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return health.ingest_stats(load(spark, folder, "stream_entries"))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    controls = load(spark, folder, "controls")
    books = snapshots_received(spark, folder)
    gaps = health.connection_gaps(load(spark, folder, "frames"), books, controls)
    return health.feed_gap_report(gaps, health.outages(books, controls), controls)


def catalog_scan_health(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return health.catalog_scan_health(load(spark, folder, "scan_runs"))
