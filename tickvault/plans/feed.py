"""Collector jobs over captured frames, socket controls and lifecycle observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import feed
from tickvault.session import fresh_dir, tune
from tickvault.sources.tables import load


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return load(spark, folder, "frames")


def _controls(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "controls")


def events_of(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized wire events of all kept frames."""
    return feed.normalize_events(feed.parse_frames(feed.read_frames(_frames(spark, folder))))


def staged_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Normalized events written once as a Parquet table in the shared folder.

    Jobs that make several ordered passes over the events (subscription,
    snapshot gate, disconnects, listeners, numbering) read this table rather
    than parsing the frames again in every pass, and a lost executor
    recomputes from it instead of from the frames.  ``columns`` keeps only
    what the job reads, so the table (and the parse behind it) stays narrow.
    """
    path = fresh_dir(spark, "events")
    events = events_of(spark, folder)
    (events.select(*columns) if columns else events).write.parquet(path)
    return spark.read.parquet(path)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return feed.read_frames(_frames(spark, folder))


def parse_frames(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_frames(feed.read_frames(_frames(spark, folder))).select(
        "arrival", "conn_id", "message_pos", "event_type", "message"
    )


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    return events_of(spark, folder).select(
        "arrival",
        "message_pos",
        "child_pos",
        "conn_id",
        "event_type",
        "market",
        "asset_id",
        "timestamp",
        "price",
        "size",
        "side",
    )


def filter_subscribed(spark: SparkSession, folder: str) -> DataFrame:
    kept = feed.filter_subscribed(events_of(spark, folder), _controls(spark, folder))
    return kept.select("arrival", "message_pos", "child_pos", "event_type", "asset_id")


def gated_events(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["arrival", "message_pos", "child_pos", "conn_id", "event_type", "asset_id"]
    return feed.admit_token_events(staged_events(spark, folder, cols), _controls(spark, folder))


def gate_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return gated_events(spark, folder).select(
        "arrival", "message_pos", "child_pos", "conn_id", "event_type", "asset_id"
    )


def filter_authoritative_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    kept = feed.filter_authoritative_lifecycle(staged_events(spark, folder), _controls(spark, folder))
    return kept.select("arrival", "message_pos", "event_type", "market")


def admitted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Token events that pass subscription and the gate, plus admitted feed lifecycle events."""
    from tickvault.operators import lifecycle

    controls = _controls(spark, folder)
    events = staged_events(spark, folder)
    token = feed.admit_token_events(events, controls)
    life = feed.filter_authoritative_lifecycle(events, controls)
    admitted = lifecycle.admit_feed_events(life)
    cols = token.columns
    return token.unionByName(admitted.select(*cols))


def assign_sequence(spark: SparkSession, folder: str, generation: int = 1, start: int = 0) -> DataFrame:
    seq = feed.assign_sequence(admitted_events(spark, folder), generation, start)
    return seq.select("arrival", "message_pos", "child_pos", "sequence")


def to_raw_log(spark: SparkSession, folder: str, generation: int = 1) -> DataFrame:
    return feed.to_raw_log(feed.assign_sequence(admitted_events(spark, folder), generation))


def collect_feed(spark: SparkSession, folder: str, generation: int | None = None) -> DataFrame:
    """The whole collector: frames, controls and observations to sequenced raw log rows.

    Feed lifecycle events are admitted together with catalog and bootstrap
    observations; the generation defaults to one above the existing raw log's.
    """
    from tickvault.operators import lifecycle, rawlog

    if generation is None:
        raw = load(spark, folder, "raw_log")
        generation = int(rawlog.generation_floor(raw).first()["next_generation"])
    controls = _controls(spark, folder)
    events = staged_events(spark, folder)
    token = feed.admit_token_events(events, controls)
    life = feed.filter_authoritative_lifecycle(events, controls)
    obs = load(spark, folder, "observations")
    admitted = lifecycle.admit_feed_events(life, obs)
    allrows = token.unionByName(admitted.select(*token.columns))
    return feed.to_raw_log(feed.assign_sequence(allrows, generation)).select(
        "timestamp_received", "sequence", "data"
    ).withColumn("sequence", F.col("sequence").cast("decimal(20,0)"))
