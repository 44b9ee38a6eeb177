"""Catalog, lifecycle and registry jobs over a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import catalog, lifecycle, rawlog, recovery, registry
from tickvault.operators.ordered import number_rows
from tickvault.session import fresh_dir, tune
from tickvault.sources.files import Files
from tickvault.sources.tables import SCHEMAS, load


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return catalog.read_catalog(load(spark, folder, "catalog_pages"))


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return load(spark, folder, "observations")


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Registry snapshots numbered from 0 in file order (file, then row index)."""
    tune(spark)
    snaps = load(spark, folder, "registry_snapshots").select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r")
    )
    numbered = number_rows(snaps, [], ["_f", "_r"], out="_n")
    return numbered.withColumn("snapshot_no", (F.col("_n") - 1).cast("int")).drop("_f", "_r", "_n")


def data_now(spark: SparkSession, folder: str) -> dt.datetime:
    """A repeatable clock: the end of the captured period (latest frame or page time)."""
    frames = load(spark, folder, "frames").agg(F.max("timestamp_received")).first()[0] or 0
    pages = load(spark, folder, "catalog_pages").agg(F.max("timestamp_received")).first()[0] or 0
    ns = max(frames, pages)
    return dt.datetime.fromtimestamp(ns // 1_000_000_000, tz=dt.timezone.utc)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).drop("timestamp_received")


def select_active_markets(spark: SparkSession, folder: str, since=None) -> DataFrame:
    return catalog.select_active_markets(_catalog(spark, folder), since).select("arrival", "position", "market")


def select_resolved_markets(spark: SparkSession, folder: str, since=None) -> DataFrame:
    return catalog.select_resolved_markets(_catalog(spark, folder), since).select("arrival", "position", "market")


def synthesize_new_markets(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.synthesize_new_markets(_catalog(spark, folder))


def synthesize_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.synthesize_resolutions(_catalog(spark, folder))


def coverage_watermark(spark: SparkSession, folder: str, now=None) -> DataFrame:
    tune(spark)
    runs = load(spark, folder, "scan_runs")
    if now is None:
        last = runs.agg(F.max(F.coalesce("finished_at", "started_at"))).first()[0]
        now = last or dt.datetime(1970, 1, 1)
    return catalog.coverage_watermark(runs, now)


def market_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.market_pairs(_obs(spark, folder))


def merge_observations(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.merge_observations(_obs(spark, folder))


def admit_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.admit_lifecycle(_obs(spark, folder))


def active_registry(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    return lifecycle.active_registry(_obs(spark, folder), as_of)


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.registry_problems(snapshots(spark, folder)).select("snapshot_no", "problem", "subject")


def read_registry_snapshot(spark: SparkSession, folder: str, now=None) -> DataFrame:
    now = now or data_now(spark, folder)
    return registry.read_registry_snapshot(snapshots(spark, folder), now).drop("i")


def bootstrap_registry(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = registry.bootstrap_registry(snapshots(spark, folder), _catalog(spark, folder))
    return rows


def diff_restart_snapshot(spark: SparkSession, folder: str, now=None) -> DataFrame:
    now = now or data_now(spark, folder)
    snap = registry.read_registry_snapshot(snapshots(spark, folder), now)
    rows, _ = registry.diff_restart_snapshot(snap, _catalog(spark, folder))
    return rows


def prioritize_markets(spark: SparkSession, folder: str, k: int = 2000) -> DataFrame:
    snap = registry.registry_rows(registry.latest_snapshot(snapshots(spark, folder)))
    return registry.prioritize_markets(snap, _catalog(spark, folder), k)


def reconcile_catalog(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Classify catalog rows against the restart registry; cold start when none is valid."""
    now = now or data_now(spark, folder)
    snap = registry.read_registry_snapshot(snapshots(spark, folder), now)
    cold = snap.limit(1).count() == 0
    return registry.reconcile_catalog(snap, _catalog(spark, folder), cold)


def write_registry_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the active registry when it or the safe watermark changed; return the saved rows."""
    tune(spark)
    reg = lifecycle.active_registry(_obs(spark, folder))
    registry.registry_size_ok(reg)
    # As text: a collected timestamp would be in the zone of the driver's machine.
    wm = coverage_watermark(spark, folder).select(F.date_format("safe_fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]
    path = target or fresh_dir(spark, "registry")
    empty = spark.createDataFrame([], "fetched_at string, market string, yes_asset_id string, no_asset_id string")
    if wm is None:
        return empty
    fetched_at = dt.datetime.fromisoformat(wm).replace(tzinfo=dt.timezone.utc).isoformat()
    doc = registry.snapshot_document(reg, fetched_at)
    try:
        prev = spark.read.parquet(path)
        last = prev.orderBy(F.desc("fetched_at")).limit(1)
        same = last.select("fetched_at", "markets").exceptAll(doc.select("fetched_at", "markets")).count() == 0 and (
            doc.select("fetched_at", "markets").exceptAll(last.select("fetched_at", "markets")).count() == 0
        )
    except Exception:
        same = False
    if not same:
        doc.write.mode("append").parquet(path)
    saved = spark.read.parquet(path).orderBy(F.desc("fetched_at")).limit(1)
    return saved.select("fetched_at", F.inline("markets")).orderBy("market")


def restart_collector(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Restart plan: saved registry (or cold start), catalog reconciliation and the
    next sequence generation, as one row per catalog decision with the generation."""
    now = now or data_now(spark, folder)
    snap = registry.read_registry_snapshot(snapshots(spark, folder), now)
    cold = snap.limit(1).count() == 0
    plan = registry.reconcile_catalog(snap, _catalog(spark, folder), cold)
    gen = rawlog.generation_floor(load(spark, folder, "raw_log")).select("next_generation")
    return plan.crossJoin(F.broadcast(gen)).withColumn("cold_start", F.lit(cold))


def recover_lifecycle_events(spark: SparkSession, folder: str, additions: str | None = None) -> DataFrame:
    """Append the listings and resolutions that only the catalog shows to the log, and return them.

    They go to ``additions`` (default: a new one), a raw log partitioned by hour
    that counts as part of the log from then on. So a second run with the same
    ``additions`` adds nothing, and one after a stop adds what is still missing.
    """
    markets, raw = _catalog(spark, folder), load(spark, folder, "raw_log")
    additions = additions or fresh_dir(spark, "recovered-log")
    if Files(spark, additions).exists(additions):
        earlier = spark.read.schema(SCHEMAS["raw_log"]).parquet(additions)
        raw = raw.unionByName(earlier.select(*raw.columns))
    lost, path = recovery.lost_lifecycle_events(raw, markets), fresh_dir(spark, "recovered")
    lost.write.parquet(path)  # what was lost must not be worked out again once the log has it
    found = spark.read.schema(lost.schema).parquet(path)
    rawlog.write_raw_log(found, additions)
    return found.drop("data")
