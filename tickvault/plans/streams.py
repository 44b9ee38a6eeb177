"""Streaming jobs over a table folder, each run over what is there and read back.

Every job keeps its output and checkpoint in a ``work`` folder. A run that is given
the folder of an earlier one goes on where that one stopped; without it a fresh
shared folder is taken. ``max_files`` limits the files that a micro-batch reads.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.values import NS_PER_HOUR, hour_start_ns
from tickvault.operators import archive as ops
from tickvault.operators import feed, rawlog, typed
from tickvault.plans import archive as archive_jobs
from tickvault.session import fresh_dir, tune
from tickvault.sources import archive as layout
from tickvault.sources.files import Files
from tickvault.sources.tables import RAW_LOG, load, load_stream
from tickvault.streaming import jobs

LOG_FILES = "timestamp_received long, sequence decimal(20,0), data string, date date, hour int"


def stream_raw_log(spark: SparkSession, folder: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream broker entries into a partitioned raw log; return the log read back."""
    tune(spark)
    work = work or fresh_dir(spark, "stream-raw-log")
    entries = load_stream(spark, folder, "stream_entries", max_files)
    writer = jobs.stream_raw_log(entries, f"{work}/raw", f"{work}/quarantine", f"{work}/ckpt")
    writer.trigger(availableNow=True).start().awaitTermination()
    log = spark.read.schema(RAW_LOG).parquet(f"{work}/raw") if Files(spark, work).exists(f"{work}/raw") else spark.createDataFrame([], RAW_LOG)
    return rawlog.dedup_retries(log.select("timestamp_received", "sequence", "data"))


def stream_dedup_retries(spark: SparkSession, folder: str, delay_hours: int = 1, work: str | None = None) -> DataFrame:
    """Stream the raw log without its retries; a run given the ``work`` folder of an earlier one goes on from there."""
    tune(spark)
    work = work or fresh_dir(spark, "stream-dedup")
    writer = jobs.stream_dedup_retries(load_stream(spark, folder, "raw_log"), f"{work}/out", f"{work}/ckpt", delay_hours)
    writer.trigger(availableNow=True).start().awaitTermination()
    if not Files(spark, work).exists(f"{work}/out"):
        return spark.createDataFrame([], RAW_LOG)
    return spark.read.schema(RAW_LOG).parquet(f"{work}/out").select("timestamp_received", "sequence", "data")


def stream_gate_deltas(spark: SparkSession, folder: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Frames and controls as streams through the stateful snapshot gate."""
    tune(spark)
    work = work or fresh_dir(spark, "stream-gate")
    events = feed.normalize_events(feed.parse_frames(feed.read_frames(load_stream(spark, folder, "frames", max_files))))
    out = jobs.gate_stream(events, load_stream(spark, folder, "controls", max_files))
    return jobs.run_to_parquet(out, f"{work}/out", f"{work}/ckpt", spark)


def stream_admit_lifecycle(spark: SparkSession, folder: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Observations as a stream through lifecycle admission: one row per emitted decision."""
    tune(spark)
    work = work or fresh_dir(spark, "stream-admit")
    writer = jobs.stream_admit_lifecycle(load_stream(spark, folder, "observations", max_files), f"{work}/out", f"{work}/ckpt")
    writer.trigger(availableNow=True).start().awaitTermination()
    log = spark.read.schema(jobs.ADMIT_OUTPUT).parquet(f"{work}/out") if Files(spark, work).exists(f"{work}/out") else spark.createDataFrame([], jobs.ADMIT_OUTPUT)
    return log.where("kind <> 'active'").dropDuplicates(["market", "kind"]).select("market", "kind", "arrival", "position")


def retention_for(spark: SparkSession, raw: DataFrame, root: str, now_ns: int, hours: int) -> DataFrame:
    """Expiry decision per populated raw hour against an archive root."""
    raw_hours = raw.select(hour_start_ns("timestamp_received").alias("hour_ns")).distinct()
    vm = ops.validate_manifests(spark, root).select(ops.folder_hour_ns("folder").alias("hour_ns"), F.col("valid").alias("manifest_valid"))
    vf = ops.verify_archive(spark, root).withColumn(
        "hour_ns", F.unix_micros(F.to_timestamp(F.substring("hour_utc", 1, 19), "yyyy-MM-dd'T'HH:mm:ss")) * 1000
    ).groupBy("hour_ns").agg(F.min(F.col("ok").cast("int")).cast("boolean").alias("files_verified"))
    late = late_rows(spark, raw, root)
    return ops.retention_decisions(raw_hours, vm, vf, late, now_ns, hours)


def late_rows(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Per manifested hour: known-type sequences of the raw log missing from its files."""
    folders = [r["folder"] for r in layout.manifest_hours_ns(spark, root).collect()]
    manifested = layout.manifest_hours_ns(spark, root).select("hour_ns")
    base = root.rstrip("/")
    archived = (
        spark.read.schema("sequence decimal(20,0)").parquet(*[f"{base}/{f}/*.parquet" for f in folders])
        if folders
        else spark.createDataFrame([], "sequence decimal(20,0)")
    )
    known = typed.parse_events(raw).where(F.col("e.event_type").isin(typed.EVENT_TYPES)).select("hour_ns", "sequence")
    return ops.late_rows(known.join(F.broadcast(manifested), "hour_ns", "left_semi"), archived)


def publish_due(spark: SparkSession, work: str, now_ns: int, retention_hours: int = 3) -> None:
    """Publish the closed hours of the durable log in ``work`` and expire archived ones.

    Needs no new input, so an hour that closes in a quiet feed is published too.
    Nothing happens in the first five minutes of an hour.
    """
    raw_path, root = f"{work}/raw", f"{work}/archive"
    if now_ns % NS_PER_HOUR < 5 * 60 * 1_000_000_000 or not Files(spark, work).exists(raw_path):
        return
    log = spark.read.schema(LOG_FILES).parquet(raw_path).select("timestamp_received", "sequence", "data")
    archive_jobs.run_backfill(spark, log, root, now_ns)
    expired = retention_for(spark, log, root, now_ns, retention_hours).where("expire").collect()
    archive_jobs.drop_raw_hours(spark, raw_path, f"{work}/set-aside", [layout.hour_dt(int(d["hour_ns"])) for d in expired])


def stream_export(
    spark: SparkSession, folder: str, clock=None, retention_hours: int = 3, work: str | None = None, max_files: int | None = None, poll_seconds: int = 60
) -> DataFrame:
    """Append the raw log durably, publish each closed hour once and expire archived raw hours.

    ``clock()`` gives the processing time in epoch ns; by default a clock ten
    minutes into the hour after the last receive hour.  Hours are looked for every
    ``poll_seconds`` while the stream runs, and once more when its input ends.  The
    raw log copy and the archive live in the ``work`` folder, so expiring raw
    partitions only moves files the job wrote itself.
    """
    tune(spark)
    work = work or fresh_dir(spark, "stream-export")
    if clock is None:
        hi = load(spark, folder, "raw_log").agg(F.max("timestamp_received")).first()[0] or 0
        fixed = hi - hi % NS_PER_HOUR + NS_PER_HOUR + 10 * 60 * 1_000_000_000

        def clock():
            return fixed

    busy = Lock()  # hours are not expired while a batch is appended

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with busy:
            rawlog.write_raw_log(batch, f"{work}/raw")

    rows = load_stream(spark, folder, "raw_log", max_files)
    q = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start()
    ended = False
    while not ended:
        ended = q.awaitTermination(poll_seconds)
        with busy:
            publish_due(spark, work, clock(), retention_hours)
    root = f"{work}/archive"
    m = layout.read_manifests(spark, root).select(
        ops.folder_hour_ns("folder").alias("hour_ns"), "row_count", "min_sequence", "max_sequence"
    )
    log = spark.read.schema(LOG_FILES).parquet(f"{work}/raw") if Files(spark, work).exists(f"{work}/raw") else spark.createDataFrame([], RAW_LOG)
    late = late_rows(spark, log.select("timestamp_received", "sequence", "data"), root)
    return m.join(late, "hour_ns", "left").select(
        F.timestamp_micros(F.call_function("div", F.col("hour_ns"), F.lit(1000))).alias("hour_start"),
        "row_count", "min_sequence", "max_sequence",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )
