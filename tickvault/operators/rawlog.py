"""Jobs over the raw event log: retries, hours, generations and entry checks.

The raw log is ``(timestamp_received ns, sequence, data)``.  ``sequence`` is the
only replay order; a retry repeats a row with the same sequence, so duplicates
are removed by sequence and never by payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.values import NS_PER_HOUR, hour_start, hour_start_ns, idiv

GENERATION_BITS = 48
MAX_GENERATION = 65535


def dedup_retries(raw: DataFrame) -> DataFrame:
    """One row per sequence; equal payloads under different sequences all stay.

    Rows sharing a sequence are identical retries, so any one is kept.  The
    shuffle is on ``sequence`` (unique apart from retries, hence never skewed)
    and Spark keeps the first row per key on the map side before shuffling.
    """
    return raw.dropDuplicates(["sequence"])


def hour_ns_of(ts) -> int:
    """Epoch nanoseconds of a whole UTC hour; anything else is an error."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    if ts.minute or ts.second or ts.microsecond:
        raise ValueError(f"{ts.isoformat()} is not a whole UTC hour")
    ns = int(ts.timestamp()) * 1_000_000_000
    if ns % NS_PER_HOUR:
        raise ValueError(f"{ts.isoformat()} is not a whole UTC hour")
    return ns


def scan_raw_hour(raw: DataFrame, hour, event_type: str | None = None) -> DataFrame:
    """Rows received in ``[hour, hour + 1h)``, repeats included, optionally one type.

    The bounds compare nanoseconds, so Parquet row-group statistics on
    ``timestamp_received`` prune the scan; the type test reads only the tag.
    """
    lo = hour_ns_of(hour)
    rows = raw.where((F.col("timestamp_received") >= lo) & (F.col("timestamp_received") < lo + NS_PER_HOUR))
    if event_type is not None:
        rows = rows.where(F.get_json_object("data", "$.event_type") == F.lit(event_type))
    return rows.select("timestamp_received", "sequence", "data")


def raw_hour_inventory(raw: DataFrame) -> DataFrame:
    """Populated UTC receive hours with epoch-second IDs and earliest/latest flags."""
    hours = raw.select(hour_start_ns("timestamp_received").alias("h")).distinct()
    bounds = hours.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    return hours.crossJoin(F.broadcast(bounds)).select(
        F.timestamp_micros(idiv(F.col("h"), 1000)).alias("hour_start"),
        idiv(F.col("h"), 1_000_000_000).alias("hour_id"),
        (F.col("h") == F.col("lo")).alias("earliest"),
        (F.col("h") == F.col("hi")).alias("latest"),
    )


def closed_hours(raw: DataFrame, now) -> DataFrame:
    """The latest complete receive hour: ``min(hour(max receive), hour(now)) - 1h``."""
    now_ns = _now_ns(now)
    now_hour = now_ns - now_ns % NS_PER_HOUR
    m = raw.agg(F.max("timestamp_received").alias("mx"))
    latest = F.when(
        F.col("mx").isNotNull(),
        F.least(hour_start_ns("mx"), F.lit(now_hour)) - F.lit(NS_PER_HOUR),
    )
    return m.select(F.timestamp_micros(idiv(latest, 1000)).alias("latest_closed"))


def _now_ns(now) -> int:
    if isinstance(now, int):
        return now
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    delta = now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000


def generation_floor(raw: DataFrame, floor: int = 0) -> DataFrame:
    """Next sequence generation after a restart, above every one in the log.

    ``observed = max(sequence) div 2^48`` (0 for an empty log), ``base`` is that
    raised to ``floor`` and ``next_generation = base + 1``; beyond 65535 fails.
    """
    return next_generation(raw.agg(F.max("sequence").alias("max_sequence")), floor).select("observed", "base", "next_generation")


def next_generation(highest: DataFrame, floor: int = 0) -> DataFrame:
    """Add ``observed``, ``base`` and ``next_generation`` to a row with the ``max_sequence`` in use."""
    observed = F.coalesce(idiv(F.col("max_sequence"), F.lit(2**GENERATION_BITS).cast("decimal(20,0)")), F.lit(0)).cast("bigint")
    out = highest.withColumn("observed", observed).withColumn("base", F.greatest("observed", F.lit(floor).cast("bigint")))
    exhausted = F.raise_error(F.lit("sequence generations exhausted (next would exceed 65535)"))
    return out.withColumn("next_generation", F.when(F.col("base") + 1 <= MAX_GENERATION, (F.col("base") + 1).cast("int")).otherwise(exhausted))


def with_partitions(raw: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour`` partition columns of the receive time."""
    ts = hour_start("timestamp_received")
    return raw.withColumn("date", F.to_date(ts)).withColumn("hour", F.hour(ts))


def write_raw_log(raw: DataFrame, path: str, most_rows: int = 0) -> None:
    """Append rows to a raw log partitioned by receive ``date`` and ``hour``.

    Each file holds the rows of one hour from one run of 2^20 sequence numbers,
    sorted, so a busy hour is written by many tasks and sequence range reads skip
    files and row groups.  With ``most_rows`` no file holds more.  Payloads are
    written unchanged; nothing is deduplicated here.
    """
    parts = with_partitions(raw.select("timestamp_received", "sequence", "data"))
    (
        parts.repartition("date", "hour", F.floor(F.col("sequence") / (1 << 20)))
        .sortWithinPartitions("date", "hour", "sequence")
        .write.mode("append")
        .option("maxRecordsPerFile", most_rows)
        .partitionBy("date", "hour")
        .parquet(path)
    )


RAW_FIELDS = ["data", "sequence", "timestamp_received"]
MAX_U64 = "18446744073709551615"
MAX_I63 = "9223372036854775807"


def _fits(text, limit: str):
    digits = F.regexp_replace(text, "^0+(?=[0-9])", "")
    return (F.length(digits) < len(limit)) | ((F.length(digits) == len(limit)) & (digits <= F.lit(limit)))


def validate_raw_log(entries: DataFrame) -> DataFrame:
    """Check each broker entry's three fields before it may enter the raw log.

    Valid: exactly the keys ``timestamp_received``, ``sequence`` and ``data``,
    each valid UTF-8; the time plain digits in ``0..2^63-1``; the sequence plain
    digits in ``0..2^64-1``; ``data`` one JSON object (surrounding white space
    allowed and kept).  Returns ``entry_id``, ``valid``, ``reason`` and the typed
    ``timestamp_received``, ``sequence`` and ``data`` (null when invalid).
    """
    fields = F.col("fields")
    keys_ok = F.array_sort(F.map_keys(fields)) == F.array(*[F.lit(k) for k in RAW_FIELDS])
    ts_b, seq_b, data_b = (fields.getItem(k) for k in ("timestamp_received", "sequence", "data"))
    # A binary-to-string cast keeps the bytes as they are; is_valid_utf8 then
    # checks them.
    ts_s, seq_s, data_s = ts_b.cast("string"), seq_b.cast("string"), data_b.cast("string")
    utf8 = F.is_valid_utf8(ts_s) & F.is_valid_utf8(seq_s) & F.is_valid_utf8(data_s)
    ts_ok = ts_s.rlike(r"^[0-9]+\z") & _fits(ts_s, MAX_I63)
    seq_ok = seq_s.rlike(r"^[0-9]+\z") & _fits(seq_s, MAX_U64)
    trimmed = F.regexp_replace(data_s, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    # Wrapping in brackets makes the parser reject text after the object; the
    # single element must then be an object.
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    elems = F.try_variant_get(wrapped, "$", "array<variant>")
    json_ok = (
        trimmed.startswith("{")
        & (F.size(elems) == 1)
        & F.schema_of_variant(F.try_element_at(elems, F.lit(1))).startswith("OBJECT")
    )

    def ok(c):
        return F.coalesce(c, F.lit(False))

    reason = (
        F.when(~ok(keys_ok), F.lit("fields must be exactly timestamp_received, sequence and data"))
        .when(~ok(utf8), F.lit("a field is not valid UTF-8"))
        .when(~ok(ts_ok), F.lit("timestamp_received is not an integer in 0..2^63-1"))
        .when(~ok(seq_ok), F.lit("sequence is not an integer in 0..2^64-1"))
        .when(~ok(json_ok), F.lit("data is not one JSON object"))
    )
    out = entries.select("entry_id", reason.alias("reason"), ts_s.alias("_t"), seq_s.alias("_s"), data_s.alias("_d"))
    valid = F.col("reason").isNull()
    return out.select(
        "entry_id",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("_t").cast("bigint")).alias("timestamp_received"),
        F.when(valid, F.col("_s").cast("decimal(20,0)")).alias("sequence"),
        F.when(valid, F.col("_d")).alias("data"),
    )
