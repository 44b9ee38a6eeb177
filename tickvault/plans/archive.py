"""Archive jobs: export hours of the raw log, backfill, verify, read back and expire.

An export reduces the hour's raw rows to one per sequence, parses each
payload once (persisted for the seven writes), refuses the hour when any
identifier is malformed, writes the seven typed files, measures them and
publishes the manifest last.  A failure before the manifest leaves the hour
unpublished, so a rerun starts it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.values import NS_PER_HOUR, hour_start_ns
from tickvault.operators import archive as ops
from tickvault.operators import rawlog, reports, typed
from tickvault.sources import archive as layout
from tickvault.sources.files import Files
from tickvault.session import fresh_dir, tune
from tickvault.sources.tables import load


#: Hours that a backfill parses and publishes together.
HOURS_AT_ONCE = 8


class ExportError(RuntimeError):
    """An hour that must not be published (bad identifiers, an existing manifest)."""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return load(spark, folder, "raw_log")


def _hours_rows(raw: DataFrame, hours: list[int]) -> DataFrame:
    lo, hi = min(hours), max(hours) + NS_PER_HOUR
    # The range test reaches the Parquet scan; the list test picks the hours.
    rows = raw.where((F.col("timestamp_received") >= lo) & (F.col("timestamp_received") < hi))
    return rows.where(hour_start_ns("timestamp_received").isin(hours))


def bad_id_hours(parsed: DataFrame) -> DataFrame:
    """Hours holding a known-type row with a malformed identifier."""
    known = parsed.where(F.col("e.event_type").isin(typed.EVENT_TYPES))
    return known.where(typed.id_problem("e").isNotNull()).select("hour_ns").distinct()


def export_hours(
    spark: SparkSession, raw: DataFrame, root: str, hours: list[int], stop_at_bad: bool = False
) -> list[dict]:
    """Export the given hours (epoch ns) in one pass; returns per-hour totals.

    The hours are parsed once and that parse serves both the identifier check
    and the seven typed writes.  An hour holding a malformed identifier cannot
    be published: by default the whole call is refused; with ``stop_at_bad``
    the hours before the first such hour are exported and the rest left for a
    later run.
    """
    if not hours:
        return []
    files = Files(spark, root)
    for h in hours:
        if files.exists(f"{root}/{layout.manifest_name(h)}"):
            raise ExportError(f"{layout.hour_text(h)} already has a manifest")
    parsed = typed.parse_events(rawlog.dedup_retries(_hours_rows(raw, hours))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = sorted(int(r["hour_ns"]) for r in bad_id_hours(parsed).collect())
        if bad and not stop_at_bad:
            raise ExportError(f"{layout.hour_text(bad[0])} holds a malformed identifier")
        if bad:
            hours = [h for h in hours if h < bad[0]]
            if not hours:
                return []
        tables = {}
        for t in typed.EVENT_TYPES:
            rows = typed.typed_rows(parsed, t)
            tables[t] = rows.select(*[f.name for f in typed.ARCHIVE_SCHEMAS[t].fields], "hour_ns")
        placed = layout.write_typed_hours(spark, tables, hours, root)
    finally:
        parsed.unpersist()
    stats = ops.file_stats(spark, root, sorted(placed.values())).collect()
    by_hour: dict[str, list[dict]] = {}
    for r in stats:
        by_hour.setdefault(r["file"][:13], []).append(r.asDict())
    created = dt.datetime.now(dt.timezone.utc).isoformat()
    out = []
    for h in hours:
        entries = by_hour.get(layout.hour_folder(h), [])
        if len(entries) != len(typed.EVENT_TYPES):
            raise ExportError(f"{layout.hour_text(h)}: expected seven files, measured {len(entries)}")
        # The manifest is written last: its presence publishes the hour.
        files.write_text(f"{root}/{layout.manifest_name(h)}", layout.manifest_json(h, entries, created))
        nonempty = [e for e in entries if e["row_count"] > 0]
        out.append(
            {
                "hour_ns": h,
                "row_count": sum(e["row_count"] for e in entries),
                "min_sequence": min((e["min_sequence"] for e in nonempty), default=None),
                "max_sequence": max((e["max_sequence"] for e in nonempty), default=None),
                "entries": entries,
            }
        )
    return out


def _first_hour(raw: DataFrame) -> int:
    lo = raw.agg(F.min(hour_start_ns("timestamp_received"))).first()[0]
    if lo is None:
        raise ExportError("the raw log is empty")
    return int(lo)


def _end_now(raw: DataFrame) -> int:
    hi = raw.agg(F.max("timestamp_received")).first()[0] or 0
    return int(hi) + NS_PER_HOUR


def export_hour(spark: SparkSession, folder: str, hour=None, root: str | None = None) -> DataFrame:
    """Publish one closed hour (default: the first populated hour) into a new archive root."""
    raw = _raw(spark, folder)
    h = rawlog.hour_ns_of(hour) if hour is not None else _first_hour(raw)
    root = root or fresh_dir(spark, "archive")
    res = export_hours(spark, raw, root, [h])
    rows = [
        (e["event_type"], e["file"], e["row_count"], e["min_sequence"], e["max_sequence"], e["byte_size"], e["sha256"])
        for r in res
        for e in r["entries"]
    ]
    return spark.createDataFrame(
        rows,
        "event_type string, file string, row_count bigint, min_sequence decimal(20,0), "
        "max_sequence decimal(20,0), byte_size bigint, sha256 string",
    )


def latest_closed_ns(raw: DataFrame, now_ns: int) -> int | None:
    hi = raw.agg(F.max("timestamp_received")).first()[0]
    if hi is None:
        return None
    return min(hi - hi % NS_PER_HOUR, now_ns - now_ns % NS_PER_HOUR) - NS_PER_HOUR


def first_invalid_manifest_ns(spark: SparkSession, root: str) -> int | None:
    """The first hour whose manifest is invalid or lists a file that is gone."""
    invalid = ops.validate_manifests(spark, root).where(~F.col("valid")).select("folder")
    gone = ops.verify_archive(spark, root, deep=False).where(~F.col("ok")).select(F.translate(F.substring("hour_utc", 1, 13), "T", "/").alias("folder"))
    row = invalid.unionByName(gone).select(ops.folder_hour_ns("folder").alias("h")).agg(F.min("h")).first()
    return None if row is None or row[0] is None else int(row[0])


def pending_hour_list(spark: SparkSession, raw: DataFrame, root: str, now_ns: int) -> DataFrame:
    closed = latest_closed_ns(raw, now_ns)
    invalid = first_invalid_manifest_ns(spark, root)
    return ops.pending_hours(raw, layout.manifest_hours_ns(spark, root), closed, invalid)


def _published(spark: SparkSession, root: str, hour: int) -> list[dict]:
    """Totals of an hour by its manifest; nothing without one."""
    if not Files(spark, root).exists(f"{root}/{layout.manifest_name(hour)}"):
        return []
    found = layout.read_manifests(spark, root).where(F.col("folder") == layout.hour_folder(hour))
    return [{"hour_ns": hour, **r.asDict()} for r in found.select("row_count", "min_sequence", "max_sequence").collect()]


def run_backfill(spark: SparkSession, raw: DataFrame, root: str, now_ns: int) -> list[dict]:
    """Export every pending hour in order up to the first hour that cannot be published.

    Hours go in groups, so one group at a time is parsed and held. A group that
    fails is exported again hour by hour, so all hours before the one at fault
    are published.
    """
    pending = pending_hour_list(spark, raw, root, now_ns)
    hours = sorted(int(r["hour_ns"]) for r in pending.collect())
    done: list[dict] = []
    for at in range(0, len(hours), HOURS_AT_ONCE):
        group = hours[at : at + HOURS_AT_ONCE]
        try:
            done += export_hours(spark, raw, root, group, stop_at_bad=True)
        except Exception:
            if len(group) == 1:
                raise
            for h in group:
                done += _published(spark, root, h) or export_hours(spark, raw, root, [h], stop_at_bad=True)
                if done[-1:] == [] or done[-1]["hour_ns"] != h:
                    break
        if len(done) < at + len(group):
            break
    return done


def _hour_rows_df(spark: SparkSession, res: list[dict]) -> DataFrame:
    rows = [
        (dt.datetime.fromtimestamp(r["hour_ns"] // 1_000_000_000, tz=dt.timezone.utc), r["row_count"], r["min_sequence"], r["max_sequence"])
        for r in res
    ]
    return spark.createDataFrame(
        rows, "hour_start timestamp, row_count bigint, min_sequence decimal(20,0), max_sequence decimal(20,0)"
    )


def backfill(spark: SparkSession, folder: str, now=None, root: str | None = None) -> DataFrame:
    """Export all closed hours lacking a manifest into ``root`` (default: a new one)."""
    raw = _raw(spark, folder)
    now_ns = rawlog._now_ns(now) if now is not None else _end_now(raw)
    root = root or fresh_dir(spark, "archive")
    return _hour_rows_df(spark, run_backfill(spark, raw, root, now_ns))


def pending_hours(spark: SparkSession, folder: str, now=None, root: str | None = None) -> DataFrame:
    raw = _raw(spark, folder)
    now_ns = rawlog._now_ns(now) if now is not None else _end_now(raw)
    root = root or fresh_dir(spark, "archive")
    hours = pending_hour_list(spark, raw, root, now_ns)
    return hours.select(F.timestamp_micros(F.call_function("div", F.col("hour_ns"), F.lit(1000))).alias("hour_start"))


def backfilled_root(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    raw = _raw(spark, folder)
    root = fresh_dir(spark, "archive")
    run_backfill(spark, raw, root, _end_now(raw))
    return raw, root


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    _, root = backfilled_root(spark, folder)
    paths = [r["f"] for r in layout.read_manifests(spark, root).select(F.explode("files").alias("t", "e")).select(
        F.col("e.file").alias("f")).collect()]
    if not paths:
        return spark.createDataFrame([], "hour_start timestamp, event_type string, row_count bigint, "
                                     "min_sequence decimal(20,0), max_sequence decimal(20,0), byte_size bigint, sha256 string")
    return ops.file_stats(spark, root, paths).drop("file")


def build_manifests(spark: SparkSession, folder: str) -> DataFrame:
    _, root = backfilled_root(spark, folder)
    paths = [r["f"] for r in layout.read_manifests(spark, root).select(F.explode("files").alias("t", "e")).select(
        F.col("e.file").alias("f")).collect()]
    stats = ops.file_stats(spark, root, paths)
    return ops.build_manifests(stats, spark).drop("files_map")


def validate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    _, root = backfilled_root(spark, folder)
    return ops.validate_manifests(spark, root).drop("folder")


def recover_generation(spark: SparkSession, folder: str, root: str | None = None, floor: int = 0) -> DataFrame:
    """The next generation by an archive's manifests; by default one that is made of the raw log."""
    if root is None:
        _, root = backfilled_root(spark, folder)
    return ops.recover_generation(spark, root, floor)


def verify_archive(spark: SparkSession, folder: str, deep: bool = True) -> DataFrame:
    _, root = backfilled_root(spark, folder)
    return ops.verify_archive(spark, root, deep)


def read_archive_table(spark: SparkSession, root: str, event_type: str, start_ns: int | None = None, end_ns: int | None = None) -> DataFrame:
    """Rows of one type from manifested hours in ``[start, end)``."""
    hours = layout.manifest_hours_ns(spark, root)
    if start_ns is not None:
        hours = hours.where(F.col("hour_ns") >= start_ns)
    if end_ns is not None:
        hours = hours.where(F.col("hour_ns") < end_ns)
    # One path per manifested hour: a short list, bounded by the hours asked for.
    folders = sorted(r["folder"] for r in hours.collect())
    schema = typed.ARCHIVE_SCHEMAS[event_type]
    if not folders:
        return spark.createDataFrame([], schema)
    base = root.rstrip("/")
    return spark.read.schema(schema).parquet(*[f"{base}/{f}/{event_type}.parquet" for f in folders])


def read_archive(spark: SparkSession, folder: str, event_type: str = "price_change", start=None, end=None) -> DataFrame:
    """Backfill the log into a new root, then read one type back over ``[start, end)``."""
    _, root = backfilled_root(spark, folder)
    s = rawlog.hour_ns_of(start) if start is not None else None
    e = rawlog.hour_ns_of(end) if end is not None else None
    return read_archive_table(spark, root, event_type, s, e)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, read every type back and compare with the typed raw log of exported hours."""
    raw, root = backfilled_root(spark, folder)
    exported = layout.manifest_hours_ns(spark, root).select("hour_ns")
    known = typed.parse_events(raw).select("hour_ns", "sequence", F.col("e.event_type").alias("event_type")).where(F.col("event_type").isin(typed.EVENT_TYPES))
    # Only sequences are compared, all types at once, so no payload is shuffled; retries fall together here.
    rows = known.join(F.broadcast(exported), "hour_ns", "left_semi").select("event_type", "sequence", F.lit(0).alias("got"), F.lit(1).alias("want"))
    for t in typed.EVENT_TYPES:
        rows = rows.unionByName(read_archive_table(spark, root, t).select(F.lit(t).alias("event_type"), "sequence", F.lit(1).alias("got"), F.lit(0).alias("want")))
    each = rows.groupBy("event_type", "sequence").agg(F.sum("got").alias("got"), F.max("want").alias("want"))
    found = each.groupBy("event_type").agg(
        F.sum("got").alias("archived"), F.sum("want").alias("expected"),
        F.count_if(F.col("got") == 0).alias("missing"), F.sum(F.when(F.col("want") == 0, F.col("got"))).alias("extra"))
    types = spark.createDataFrame([(t,) for t in typed.EVENT_TYPES], "event_type string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("archived", "expected", "missing", "extra")]
    return types.join(found, "event_type", "left").select("event_type", *counts)


def merge_by_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then restore one accepted order over all archived rows."""
    _, root = backfilled_root(spark, folder)
    tables = {t: read_archive_table(spark, root, t) for t in typed.EVENT_TYPES}
    return reports.merge_by_sequence(tables).select("sequence", "event_type", "timestamp_received", "rank")


def write_event_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the typed tables of every populated hour, then count each file as read back."""
    raw = _raw(spark, folder)
    parsed = typed.parse_events(rawlog.dedup_retries(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    hours = sorted(int(r["hour_ns"]) for r in parsed.select("hour_ns").distinct().collect())
    tables = {}
    for t in typed.EVENT_TYPES:
        rows = typed.project(parsed, t, parsed=True).withColumn("hour_ns", hour_start_ns("timestamp_received"))
        tables[t] = rows
    root = root or fresh_dir(spark, "tables")
    placed = layout.write_typed_hours(spark, tables, hours, root)
    parsed.unpersist()
    base = root.rstrip("/")
    counts = spark.read.schema("sequence decimal(20,0)").parquet(*[f"{base}/{p}" for p in sorted(placed.values())])
    counts = counts.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("sequence").alias("n"))
    grid = spark.createDataFrame(
        [(layout.hour_dt(h), t, p) for (h, t), p in placed.items()], "hour_start timestamp, event_type string, file string"
    )
    rel = F.regexp_extract("path", r"([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}/[a-z_]+\.parquet)$", 1)
    got = counts.select(rel.alias("file"), "n")
    return grid.join(got, "file", "left").select(
        "hour_start", "event_type", "file", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
    )


def drop_raw_hours(spark: SparkSession, raw_path: str, aside: str, hours: list[dt.datetime]) -> None:
    """Drop receive hours of a partitioned raw log that this run wrote.

    No archive holds rows of unknown event types, so those are first appended to ``aside``.
    """
    files = Files(spark, raw_path)
    for h in hours:
        part = f"{raw_path}/date={h:%Y-%m-%d}/hour={h.hour}"
        if files.exists(part):
            rows = spark.read.parquet(part).select("timestamp_received", "sequence", "data")
            known = F.coalesce(F.get_json_object("data", "$.event_type").isin(typed.EVENT_TYPES), F.lit(False))
            rawlog.write_raw_log(rows.where(~known), aside)
            files.delete_own(part)


def apply_retention(spark: SparkSession, folder: str, now=None, hours: int = 3, dry_run: bool = True, work: str | None = None) -> DataFrame:
    """Decide which raw hours may expire: old enough, not the newest, manifest
    valid, files verified, and every known-type sequence of the hour archived.

    Without ``dry_run`` the log is first copied to ``<work>/raw``, partitioned by
    hour, and expired hours are dropped from that copy; their rows of unknown
    types move to ``<work>/set-aside``. The input table is never changed.
    """
    raw, root = backfilled_root(spark, folder)
    now_ns = rawlog._now_ns(now) if now is not None else _end_now(raw) + 3 * NS_PER_HOUR
    raw_hours = raw.select(hour_start_ns("timestamp_received").alias("hour_ns")).distinct()
    vm = ops.validate_manifests(spark, root).select(ops.folder_hour_ns("folder").alias("hour_ns"), F.col("valid").alias("manifest_valid"))
    vf = ops.verify_archive(spark, root).withColumn(
        "hour_ns", F.unix_micros(F.to_timestamp(F.substring("hour_utc", 1, 19), "yyyy-MM-dd'T'HH:mm:ss")) * 1000
    ).groupBy("hour_ns").agg(F.min(F.col("ok").cast("int")).cast("boolean").alias("files_verified"))
    known = typed.parse_events(raw).where(F.col("e.event_type").isin(typed.EVENT_TYPES)).select("hour_ns", "sequence")
    manifested = layout.manifest_hours_ns(spark, root).select("hour_ns")
    files = [r["folder"] for r in layout.manifest_hours_ns(spark, root).collect()]
    base = root.rstrip("/")
    archived = (
        spark.read.schema("sequence decimal(20,0)").parquet(*[f"{base}/{f}/*.parquet" for f in files])
        if files
        else spark.createDataFrame([], "sequence decimal(20,0)")
    )
    late = ops.late_rows(known.join(F.broadcast(manifested), "hour_ns", "left_semi"), archived)
    decisions = ops.retention_decisions(raw_hours, vm, vf, late, now_ns, hours)
    if dry_run:
        return decisions.select("hour_start", "expire")
    decided = decisions.select("hour_start", "expire", F.unix_seconds("hour_start").alias("s")).collect()  # one row an hour
    work = work or fresh_dir(spark, "retention")
    if Files(spark, work).exists(f"{work}/raw"):
        raise ExportError(f"{work}/raw exists already")
    rawlog.write_raw_log(raw, f"{work}/raw")
    drop_raw_hours(spark, f"{work}/raw", f"{work}/set-aside", [layout.hour_dt(r["s"] * 1_000_000_000) for r in decided if r["expire"]])
    return spark.createDataFrame([(r["s"], r["expire"]) for r in decided], "s bigint, expire boolean").select(
        F.timestamp_seconds("s").alias("hour_start"), "expire")
