"""The hourly archive: seven typed Parquet files and a manifest per UTC hour.

Layout under a root: ``YYYY-MM-DD/HH/<type>.parquet`` for each of the seven
event types (empty files included) and ``YYYY-MM-DD/HH/manifest.json``,
published last.  An hour without a manifest is not part of the archive.

Each type is written by one Spark job over all hours being exported (the seven
jobs run concurrently): rows are partitioned by hour and sorted by the archive
keys, so every hour's file is produced by one task in parallel with the others.  Files are written
to a staging folder and then renamed into place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.values import NS_PER_HOUR
from tickvault.operators.typed import ARCHIVE_SCHEMAS, EVENT_TYPES, SORT_KEYS, contract_rows
from tickvault.sources.files import Files

SOURCE_TABLE = "raw_log"
ZSTD_LEVEL = "9"
ROW_GROUP_ROWS = 1_048_576

FILE_ENTRY = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("min_sequence", T.DecimalType(20, 0)),
        T.StructField("max_sequence", T.DecimalType(20, 0)),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("order_by", T.ArrayType(T.StringType())),
    ]
)
MANIFEST = T.StructType(
    [
        T.StructField("hour_utc", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("min_sequence", T.DecimalType(20, 0)),
        T.StructField("max_sequence", T.DecimalType(20, 0)),
        T.StructField("files", T.MapType(T.StringType(), FILE_ENTRY)),
        T.StructField("source_table", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)


def hour_dt(hour_ns: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(hour_ns // 1_000_000_000, tz=dt.timezone.utc)


def hour_folder(hour_ns: int) -> str:
    h = hour_dt(hour_ns)
    return f"{h:%Y-%m-%d}/{h:%H}"


def hour_text(hour_ns: int) -> str:
    return hour_dt(hour_ns).strftime("%Y-%m-%dT%H:00:00+00:00")


def file_name(hour_ns: int, event_type: str) -> str:
    return f"{hour_folder(hour_ns)}/{event_type}.parquet"


def manifest_name(hour_ns: int) -> str:
    return f"{hour_folder(hour_ns)}/manifest.json"


def hour_folder_col(hour_ns_col) -> "F.Column":
    """``YYYY-MM-DD/HH`` of an hour given in epoch nanoseconds (UTC)."""
    ts = F.timestamp_micros(F.call_function("div", hour_ns_col, F.lit(1000)))
    return F.concat(F.date_format(ts, "yyyy-MM-dd"), F.lit("/"), F.date_format(ts, "HH"))


def writer_options(df: DataFrame):
    return (
        df.write.option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", ZSTD_LEVEL)
        .option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS))
    )


def write_typed_hours(
    spark: SparkSession, tables: dict[str, DataFrame], hours: list[int], root: str
) -> dict[tuple[int, str], str]:
    """Write every (hour, type) file for ``hours`` and move it into place.

    ``tables`` holds each type's rows with an ``hour_ns`` column.  Returns the
    relative file name of each (hour, type).  Missing combinations get an empty
    file with the type's schema. Rows that break the archive's contract fail the
    write. Files that an unfinished run left in an hour's folder are set aside
    under ``_replaced``.
    """
    files = Files(spark, root)
    run = uuid.uuid4().hex
    staging = f"{root.rstrip('/')}/_staging/{run}"
    wanted = set(hours)

    def place(put, source: str, name: str) -> None:
        if files.exists(f"{root}/{name}"):
            files.move(f"{root}/{name}", f"{root}/_replaced/{run}/{name}")
        put(source, f"{root}/{name}")

    def write_type(t: str) -> dict[tuple[int, str], str]:
        cols = [f.name for f in ARCHIVE_SCHEMAS[t].fields]
        df = tables[t].where(F.col("hour_ns").isin(list(wanted))) if wanted else tables[t].limit(0)
        # One task per hour writes that hour's whole file, sorted by the keys.
        ordered = contract_rows(df, t, "hour_ns").repartition("hour_ns").sortWithinPartitions("hour_ns", *SORT_KEYS[t]).select("hour_ns", *cols)
        out = f"{staging}/{t}"
        writer_options(ordered).partitionBy("hour_ns").mode("overwrite").parquet(out)
        done: dict[tuple[int, str], str] = {}
        for h in hours:
            parts = files.list_files(f"{out}/hour_ns={h}", ".parquet")
            if len(parts) > 1:
                raise RuntimeError(f"expected one file for {t} at {hour_text(h)}, found {len(parts)}")
            if parts:
                place(files.move, parts[0], file_name(h, t))
                done[(h, t)] = file_name(h, t)
        missing = [h for h in hours if (h, t) not in done]
        if missing:
            empty_dir = f"{staging}/empty-{t}"
            empty = spark.createDataFrame([], ARCHIVE_SCHEMAS[t])
            writer_options(empty.coalesce(1)).mode("overwrite").parquet(empty_dir)
            template = files.list_files(empty_dir, ".parquet")[0]
            for h in missing:
                place(files.copy, template, file_name(h, t))
                done[(h, t)] = file_name(h, t)
        return done

    # The seven types are independent writes of the same input; submitting
    # them as concurrent jobs lets the scheduler fill every executor instead of
    # waiting on the slowest hour of one type before starting the next.
    placed: dict[tuple[int, str], str] = {}
    with ThreadPoolExecutor(max_workers=len(EVENT_TYPES)) as pool:
        for done in pool.map(write_type, EVENT_TYPES):
            placed.update(done)
    files.delete_own(staging)
    return placed


def manifest_json(hour_ns: int, entries: list[dict], created_at: str) -> str:
    """The manifest document of one hour from its seven file entries."""
    nonempty = [e for e in entries if e["row_count"] > 0]
    doc = {
        "hour_utc": hour_text(hour_ns),
        "row_count": sum(e["row_count"] for e in entries),
        "min_sequence": min((int(e["min_sequence"]) for e in nonempty), default=None),
        "max_sequence": max((int(e["max_sequence"]) for e in nonempty), default=None),
        "files": {
            e["event_type"]: {
                "file": e["file"],
                "row_count": e["row_count"],
                "byte_size": e["byte_size"],
                "sha256": e["sha256"],
                "min_sequence": None if e["min_sequence"] is None else int(e["min_sequence"]),
                "max_sequence": None if e["max_sequence"] is None else int(e["max_sequence"]),
                "columns": [f.name for f in ARCHIVE_SCHEMAS[e["event_type"]].fields],
                "order_by": SORT_KEYS[e["event_type"]],
            }
            for e in entries
        },
        "source_table": SOURCE_TABLE,
        "created_at": created_at,
    }
    return json.dumps(doc, separators=(",", ":"))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every published manifest with the hour folder it was found in."""
    files = Files(spark, root)
    if not files.glob(f"{root.rstrip('/')}/*/*/manifest.json"):
        empty = T.StructType(list(MANIFEST.fields) + [T.StructField("folder", T.StringType())])
        return spark.createDataFrame([], empty)
    df = spark.read.schema(MANIFEST).option("multiLine", "true").json(f"{root.rstrip('/')}/*/*/manifest.json")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/manifest\.json$", 1)
    return df.select("*", folder.alias("folder"))


def manifest_hours_ns(spark: SparkSession, root: str) -> DataFrame:
    """Hours (epoch ns) that have a manifest file, from the folder names."""
    m = read_manifests(spark, root)
    ts = F.to_timestamp(F.concat(F.regexp_replace("folder", "/", " "), F.lit(":00:00")), "yyyy-MM-dd HH:mm:ss")
    return m.select((F.unix_micros(ts) * 1000).alias("hour_ns"), "folder")


def hour_ns_list(lo: int, hi: int) -> list[int]:
    return list(range(lo, hi + 1, NS_PER_HOUR)) if lo <= hi else []
