"""Archive bookkeeping as DataFrame jobs: file statistics, manifest checks,
verification against the stored bytes, pending hours and retention decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.values import NS_PER_HOUR, hour_start_ns, idiv
from tickvault.operators.rawlog import next_generation
from tickvault.operators.typed import ARCHIVE_SCHEMAS, EVENT_TYPES, SORT_KEYS
from tickvault.sources.archive import SOURCE_TABLE, read_manifests
from tickvault.sources.files import Files


def expected_entries(spark: SparkSession) -> DataFrame:
    """The contract of each of the seven files: columns and sort key per type."""
    rows = [(t, [f.name for f in ARCHIVE_SCHEMAS[t].fields], SORT_KEYS[t]) for t in EVENT_TYPES]
    return spark.createDataFrame(rows, "event_type string, columns array<string>, order_by array<string>")


def file_stats(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Rows, sequence bounds, bytes and SHA-256 of archive files.

    Rows and bounds come from reading only the ``sequence`` column of every
    file at once; bytes and digest from a ``binaryFile`` scan of the same files.
    """
    base = root.rstrip("/")
    full = [f"{base}/{p}" for p in paths]
    seq = spark.read.schema("sequence decimal(20,0)").parquet(*full).select(
        "sequence", F.col("_metadata.file_path").alias("path")
    )
    counts = seq.groupBy("path").agg(
        F.count("sequence").alias("row_count"), F.min("sequence").alias("min_sequence"), F.max("sequence").alias("max_sequence")
    )
    blobs = spark.read.format("binaryFile").load(full).select(
        "path", F.col("length").alias("byte_size"), F.sha2("content", 256).alias("sha256")
    )
    rel = F.regexp_extract(F.col("path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}/[a-z_]+\.parquet)$", 1)
    stats = blobs.withColumn("file", rel).join(counts.withColumn("file", rel).drop("path"), "file", "left")
    etype = F.regexp_extract("file", r"/([a-z_]+)\.parquet$", 1)
    hour = F.to_timestamp(F.substring("file", 1, 13), "yyyy-MM-dd/HH")
    return stats.select(
        hour.alias("hour_start"),
        etype.alias("event_type"),
        "file",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "min_sequence",
        "max_sequence",
        "byte_size",
        "sha256",
    )


def build_manifests(stats: DataFrame, spark: SparkSession) -> DataFrame:
    """One manifest per hour from the per-file statistics of its seven files."""
    e = stats.join(F.broadcast(expected_entries(spark)), "event_type")
    entry = F.struct(
        "file", "row_count", "byte_size", "sha256", "min_sequence", "max_sequence", "columns", "order_by"
    )
    agg = e.groupBy("hour_start").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.min(F.when(F.col("row_count") > 0, F.col("min_sequence"))).alias("min_sequence"),
        F.max(F.when(F.col("row_count") > 0, F.col("max_sequence"))).alias("max_sequence"),
        F.map_from_entries(F.collect_list(F.struct("event_type", entry))).alias("files_map"),
    )
    return agg.select(
        F.date_format("hour_start", "yyyy-MM-dd'T'HH:00:00+00:00").alias("hour_utc"),
        "row_count",
        "min_sequence",
        "max_sequence",
        F.size("files_map").alias("files"),
        F.lit(SOURCE_TABLE).alias("source_table"),
        "files_map",
    )


def validate_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Identity, schema and arithmetic checks of every manifest under ``root``."""
    m = read_manifests(spark, root)
    exp_hour = F.concat(F.regexp_replace("folder", "/", "T"), F.lit(":00:00+00:00"))
    entries = m.select("folder", "hour_utc", F.explode_outer("files").alias("event_type", "e"))
    exp = expected_entries(spark)
    j = entries.join(F.broadcast(exp.withColumnRenamed("columns", "x_cols").withColumnRenamed("order_by", "x_order")),
                     "event_type", "left")
    want_file = F.concat(F.col("folder"), F.lit("/"), F.col("event_type"), F.lit(".parquet"))
    bounds_null = F.col("e.min_sequence").isNull() & F.col("e.max_sequence").isNull()
    bounds_ok = F.when(F.col("e.row_count") == 0, bounds_null).otherwise(
        F.col("e.min_sequence").isNotNull() & F.col("e.max_sequence").isNotNull() & (F.col("e.min_sequence") <= F.col("e.max_sequence"))
    )
    problem = (
        F.when(F.col("x_cols").isNull(), F.lit("unknown file entry"))
        .when(~F.col("e.file").eqNullSafe(want_file), F.lit("wrong path"))
        .when(~F.col("e.columns").eqNullSafe(F.col("x_cols")), F.lit("wrong columns"))
        .when(~F.col("e.order_by").eqNullSafe(F.col("x_order")), F.lit("wrong sort key"))
        .when(~F.coalesce(F.col("e.byte_size") > 0, F.lit(False)), F.lit("byte_size not positive"))
        .when(~F.coalesce(F.col("e.sha256").rlike(r"^[0-9a-f]{64}\z"), F.lit(False)), F.lit("bad sha256"))
        .when(F.col("e.row_count").isNull() | (F.col("e.row_count") < 0), F.lit("bad row_count"))
        .when(~F.coalesce(bounds_ok, F.lit(False)), F.lit("bad bounds"))
    )
    per_entry = j.select("folder", "event_type", "e", problem.alias("p"))
    sums = per_entry.groupBy("folder").agg(
        F.count("event_type").alias("n"),
        F.count_distinct("event_type").alias("types"),
        F.sum("e.row_count").alias("rows"),
        F.min(F.when(F.col("e.row_count") > 0, F.col("e.min_sequence"))).alias("lo"),
        F.max(F.when(F.col("e.row_count") > 0, F.col("e.max_sequence"))).alias("hi"),
        F.min(F.when(F.col("p").isNotNull(), F.concat(F.col("event_type"), F.lit(": "), F.col("p")))).alias("entry_problem"),
    )
    v = m.join(sums, "folder", "left")
    reason = (
        F.when(F.col("hour_utc").isNull() | (F.col("hour_utc") != exp_hour), F.lit("hour_utc does not match its folder"))
        .when(F.coalesce(F.col("source_table"), F.lit("")) != SOURCE_TABLE, F.lit("wrong source_table"))
        .when((F.coalesce(F.col("n"), F.lit(0)) != 7) | (F.col("types") != 7), F.lit("must list exactly seven files"))
        .when(F.col("entry_problem").isNotNull(), F.col("entry_problem"))
        .when(~F.coalesce(F.col("row_count") == F.col("rows"), F.lit(False)), F.lit("row_count is not the sum of files"))
        .when(~F.col("min_sequence").eqNullSafe(F.col("lo")), F.lit("min_sequence is not the minimum of files"))
        .when(~F.col("max_sequence").eqNullSafe(F.col("hi")), F.lit("max_sequence is not the maximum of files"))
    )
    return v.select(
        F.coalesce("hour_utc", exp_hour).alias("hour_utc"), reason.isNull().alias("valid"), reason.alias("reason"), "folder"
    )


def recover_generation(spark: SparkSession, root: str, floor: int = 0) -> DataFrame:
    """The next sequence generation, from the manifests alone, when the raw log is lost.

    A manifest that can't be read or isn't valid is an error: without it the
    generation could come out too low, and archived sequences would be used again.
    """
    bad = validate_manifests(spark, root).where("not valid").first()
    if bad:
        raise ValueError(f"manifest of {bad.hour_utc}: {bad.reason}")
    found = read_manifests(spark, root).agg(F.count("*").alias("archived_hours"), F.max("max_sequence").alias("max_sequence"))
    return next_generation(found, floor).select("archived_hours", "max_sequence", "base", "next_generation")


def verify_archive(spark: SparkSession, root: str, deep: bool = True) -> DataFrame:
    """Per manifest entry: does the file exist and, in deep mode, match size and digest?"""
    m = read_manifests(spark, root)
    entries = m.select("hour_utc", F.explode("files").alias("event_type", "e")).select(
        "hour_utc", "event_type", F.col("e.file").alias("file"), F.col("e.byte_size").alias("want_size"),
        F.col("e.sha256").alias("want_sha"),
    )
    base = root.rstrip("/")
    if Files(spark, root).glob(f"{base}/[0-9]*/*/*.parquet"):
        scan = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{base}/[0-9]*/*/")
    else:  # nothing archived yet, or every file gone
        scan = spark.createDataFrame([], "path string, length bigint, content binary")
    cols = [F.col("path"), F.col("length").alias("size")]
    if deep:
        cols.append(F.sha2("content", 256).alias("sha"))
    else:
        cols.append(F.lit(None).cast("string").alias("sha"))
    found = scan.select(*cols).withColumn(
        "file", F.regexp_extract("path", r"([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}/[a-z_]+\.parquet)$", 1)
    )
    j = entries.join(found.drop("path"), "file", "left")
    exists = F.col("size").isNotNull()
    size_ok = F.when(F.lit(deep) & exists, F.col("size") == F.col("want_size"))
    digest_ok = F.when(F.lit(deep) & exists, F.col("sha") == F.col("want_sha"))
    ok = exists & (F.lit(not deep) | (F.coalesce(size_ok, F.lit(False)) & F.coalesce(digest_ok, F.lit(False))))
    return j.select(
        "hour_utc", "event_type", exists.alias("exists"), size_ok.alias("size_ok"), digest_ok.alias("digest_ok"),
        ok.alias("ok"),
    )


def pending_hours(raw: DataFrame, manifest_hours: DataFrame, latest_closed_ns: int | None, invalid_from_ns: int | None = None) -> DataFrame:
    """Closed hours from the earliest populated raw hour without a manifest.

    ``manifest_hours`` has ``hour_ns``.  Empty hours in between are included;
    listing stops before the first hour whose manifest is invalid.
    """
    lo = raw.agg(F.min(hour_start_ns("timestamp_received")).alias("lo"))
    hi = F.lit(latest_closed_ns).cast("bigint")
    if invalid_from_ns is not None:
        hi = F.least(hi, F.lit(invalid_from_ns - NS_PER_HOUR))
    hours = lo.select(
        F.explode(
            F.when(
                F.col("lo").isNotNull() & hi.isNotNull() & (F.col("lo") <= hi),
                F.sequence(F.col("lo"), hi, F.lit(NS_PER_HOUR)),
            ).otherwise(F.array().cast("array<bigint>"))
        ).alias("hour_ns")
    )
    return hours.join(manifest_hours.select("hour_ns"), "hour_ns", "left_anti")


def late_rows(raw_known: DataFrame, archived: DataFrame) -> DataFrame:
    """Per raw hour: sequences of known types missing from that hour's archive files."""
    missing = raw_known.select("hour_ns", "sequence").distinct().join(archived.select("sequence"), "sequence", "left_anti")
    return missing.groupBy("hour_ns").agg(F.count(F.lit(1)).alias("late_rows"))


def retention_decisions(
    raw_hours: DataFrame,
    manifest_ok: DataFrame,
    files_ok: DataFrame,
    late: DataFrame,
    now_ns: int,
    retention_hours: int,
) -> DataFrame:
    """``expire`` per populated raw hour (see :func:`plans.archive.apply_retention`)."""
    newest = raw_hours.agg(F.max("hour_ns").alias("newest"))
    j = (
        raw_hours.crossJoin(F.broadcast(newest))
        .join(manifest_ok, "hour_ns", "left")
        .join(files_ok, "hour_ns", "left")
        .join(late, "hour_ns", "left")
    )
    old_enough = (F.col("hour_ns") + F.lit(NS_PER_HOUR)) <= F.lit(now_ns - retention_hours * NS_PER_HOUR)
    expire = (
        F.lit(retention_hours > 0)
        & old_enough
        & (F.col("hour_ns") != F.col("newest"))
        & F.coalesce(F.col("manifest_valid"), F.lit(False))
        & F.coalesce(F.col("files_verified"), F.lit(False))
        & (F.coalesce(F.col("late_rows"), F.lit(0)) == 0)
    )
    return j.select(
        F.timestamp_micros(idiv(F.col("hour_ns"), 1000)).alias("hour_start"), F.coalesce(expire, F.lit(False)).alias("expire"),
        "hour_ns",
    )


def folder_hour_ns(folder_col: str = "folder"):
    ts = F.to_timestamp(F.concat(F.regexp_replace(folder_col, "/", " "), F.lit(":00:00")), "yyyy-MM-dd HH:mm:ss")
    return F.unix_micros(ts) * 1000
