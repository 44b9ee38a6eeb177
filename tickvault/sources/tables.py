"""Input tables with explicit schemas.

Every read names its schema so nothing is inferred and column pruning reaches
the Parquet scan.  ``load(spark, folder, name)`` reads ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LOG = T.StructType(
    [
        T.StructField("timestamp_received", T.LongType()),
        T.StructField("sequence", T.DecimalType(20, 0)),
        T.StructField("data", T.StringType()),
    ]
)

STREAM_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.BinaryType())),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("conn_id", T.IntegerType()),
        T.StructField("timestamp_received", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

CONTROLS = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("conn_id", T.IntegerType()),
        T.StructField("timestamp_received", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("listener", T.BooleanType()),
    ]
)

CATALOG_PAGES = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("timestamp_received", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("assets_ids", T.ArrayType(T.StringType())),
        T.StructField("outcomes", T.ArrayType(T.StringType())),
        T.StructField("timestamp_received", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

REGISTRY_SNAPSHOTS = T.StructType(
    [
        T.StructField("fetched_at", T.StringType()),
        T.StructField(
            "markets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("market", T.StringType()),
                        T.StructField("yes_asset_id", T.StringType()),
                        T.StructField("no_asset_id", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

SCAN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
    ]
)

QUEUE_SAMPLES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("used", T.LongType()),
        T.StructField("capacity", T.LongType()),
    ]
)

SCHEMAS = {
    "raw_log": RAW_LOG,
    "stream_entries": STREAM_ENTRIES,
    "frames": FRAMES,
    "controls": CONTROLS,
    "catalog_pages": CATALOG_PAGES,
    "observations": OBSERVATIONS,
    "registry_snapshots": REGISTRY_SNAPSHOTS,
    "scan_runs": SCAN_RUNS,
    "queue_samples": QUEUE_SAMPLES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema."""
    # A file stream watches a folder; the glob filter picks this table's files.
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder.rstrip("/"))
