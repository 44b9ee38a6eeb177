"""Whole jobs over the raw event log of a table folder.

Each job takes ``(spark, folder)``, reads ``<folder>/raw_log.parquet`` (or the
broker entries) and returns its result as a DataFrame.  Parameters that a
scheduler would pass (the current time, an hour) default to values derived
from the data so that a run is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.values import NS_PER_HOUR, hour_start
from tickvault.operators import books, rawlog, reports, typed
from tickvault.session import fresh_dir, tune
from tickvault.sources.tables import load


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return load(spark, folder, "raw_log")


def log_bounds_ns(raw: DataFrame) -> tuple[int | None, int | None]:
    """Earliest and latest receive time of a log (one aggregate, two numbers)."""
    row = raw.agg(F.min("timestamp_received").alias("lo"), F.max("timestamp_received").alias("hi")).first()
    return row["lo"], row["hi"]


def end_of_log_now(raw: DataFrame) -> int:
    """A clock reading one hour after the last receive time: every full hour is closed."""
    _, hi = log_bounds_ns(raw)
    return (hi or 0) + NS_PER_HOUR


def dedup_retries(spark: SparkSession, folder: str) -> DataFrame:
    return rawlog.dedup_retries(_raw(spark, folder))


def raw_hour_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return rawlog.raw_hour_inventory(_raw(spark, folder))


def scan_raw_hour(spark: SparkSession, folder: str, hour=None, event_type: str | None = None) -> DataFrame:
    """Rows of one receive hour; by default the first populated hour, all types."""
    raw = _raw(spark, folder)
    if hour is None:
        lo, _ = log_bounds_ns(raw)
        hour = (lo or 0) - (lo or 0) % NS_PER_HOUR
    if isinstance(hour, int):
        import datetime as dt

        hour = dt.datetime.fromtimestamp(hour // 1_000_000_000, tz=dt.timezone.utc)
    return rawlog.scan_raw_hour(raw, hour, event_type)


def closed_hours(spark: SparkSession, folder: str, now=None) -> DataFrame:
    raw = _raw(spark, folder)
    return rawlog.closed_hours(raw, end_of_log_now(raw) if now is None else now)


def generation_floor(spark: SparkSession, folder: str, floor: int = 0) -> DataFrame:
    return rawlog.generation_floor(_raw(spark, folder), floor)


def validate_raw_log(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Entry verdicts.  ``on_error="fail"`` raises after reporting any invalid entry."""
    tune(spark)
    out = rawlog.validate_raw_log(load(spark, folder, "stream_entries")).select("entry_id", "valid", "reason")
    if on_error == "fail":
        bad = out.where(~F.col("valid")).limit(5).collect()
        if bad:
            raise ValueError(f"invalid raw log entries, first: {[(r.entry_id, r.reason) for r in bad]}")
    return out


def write_raw_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the raw log to a date/hour-partitioned table and read it back."""
    raw = _raw(spark, folder)
    path = target or fresh_dir(spark, "raw-log")
    rawlog.write_raw_log(raw, path)
    return spark.read.parquet(path).select(
        "timestamp_received", "sequence", "data", F.col("date").cast("date"), F.col("hour").cast("int")
    )


def _projection(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return typed.project(_raw(spark, folder), name)

    job.__name__ = f"project_{name}"
    job.__doc__ = f"The archive's typed ``{name}`` table of the whole raw log, repeats included."
    return job


project_book = _projection("book")
project_price_change = _projection("price_change")
project_last_trade_price = _projection("last_trade_price")
project_tick_size_change = _projection("tick_size_change")
project_best_bid_ask = _projection("best_bid_ask")
project_new_market = _projection("new_market")
project_market_resolved = _projection("market_resolved")


def validate_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return typed.validate_identifiers(_raw(spark, folder))


def enforce_schema(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Check each of the seven typed tables of the log against its contract."""
    raw = _raw(spark, folder)
    p = typed.parse_events(rawlog.dedup_retries(raw)).cache()
    rows = []
    for t in typed.EVENT_TYPES:
        _, reason = typed.enforce_schema(typed.project(p, t, parsed=True), t)
        rows.append((t, reason is None, reason))
    p.unpersist()
    if strict and any(not ok for _, ok, _ in rows):
        raise ValueError(f"schema check failed: {[r for r in rows if not r[1]]}")
    return spark.createDataFrame(rows, "event_type string, ok boolean, reason string")


def recode_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    trades = typed.project(_raw(spark, folder), "last_trade_price")
    return reports.recode_identifiers(trades, "text").select("sequence", "market", "asset_id", "transaction_hash")


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_activity(_raw(spark, folder))


def trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trade_summary(_raw(spark, folder))


def market_lifecycle_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_lifecycle_history(_raw(spark, folder))


def rebuild_books(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return books.rebuild_books(_raw(spark, folder), as_of)


def top_of_book(spark: SparkSession, folder: str) -> DataFrame:
    return books.top_of_book(_raw(spark, folder))


def replay_levels(spark: SparkSession, folder: str) -> DataFrame:
    return books.replay_levels(_raw(spark, folder))


def cluster_for_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ranks of the typed price_change and new_market rows, one per sequence."""
    p = typed.parse_events(rawlog.dedup_retries(_raw(spark, folder)))
    out = None
    for t in ("price_change", "new_market"):
        ranked = reports.cluster_for_archive(typed.project(p, t, parsed=True), t)
        part = ranked.select(F.lit(t).alias("event_type"), "sequence", "hour_start", "rank")
        out = part if out is None else out.unionByName(part)
    return out


def trade_execution_costs(spark: SparkSession, folder: str) -> DataFrame:
    return books.trade_execution_costs(_raw(spark, folder))


def market_activity_by_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_activity_by_lifecycle(_raw(spark, folder))


def lost_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lost_sequences(_raw(spark, folder))


def feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_delay(_raw(spark, folder))


def price_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_calibration(_raw(spark, folder))


def snapshot_levels_at_hour_start(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset's book at the first sequence of each receive hour, so that a replay can start there."""
    raw = _raw(spark, folder)
    known = typed.parse_events(raw).where(F.col("e.event_type").isin(typed.EVENT_TYPES))
    # One row per hour of the log.
    hours = known.groupBy(hour_start("timestamp_received").alias("hour_start")).agg(F.min("sequence").alias("first_sequence"))
    hours = spark.createDataFrame(hours.collect(), hours.schema)
    cuts = sorted({r.first_sequence for r in hours.collect()})
    found = books.books_at(raw, cuts).withColumnRenamed("cut", "first_sequence")
    return found.join(F.broadcast(hours), "first_sequence").select("hour_start", "first_sequence", "market", "asset_id", "segment", "bids", "asks")


def hourly_slippage(spark: SparkSession, folder: str, size=1000) -> DataFrame:
    """What an order of ``size`` shares would have cost in every asset at the start of each hour."""
    return books.slippage(snapshot_levels_at_hour_start(spark, folder), size)


def check_books_against_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return books.check_books_against_quotes(_raw(spark, folder))
