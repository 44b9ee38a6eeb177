"""Typed event tables from the raw log.

The raw log holds one compact JSON event per row.  The archive publishes seven
typed tables, one per event type, with fixed column order and exact decimals.
``parse_events`` reads every payload once with a superset schema; each
``project_*`` function then selects one type and types its fields.

Identifiers are strict and values lenient: a malformed market, asset or trade
hash fails that row's receive hour for the type (the hour is left out and
reported by :func:`failed_hours`), while a malformed number becomes 0 (or null
for optional quotes) and a malformed source time becomes the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.values import (
    asset_to_bytes,
    asset_to_bytes_expr,
    hex_to_bytes,
    hour_start,
    hour_start_ns,
    parse_decimal,
    source_time,
    valid_asset,
    valid_hash,
    valid_market,
)

# The seven published event types, in archive order.
EVENT_TYPES = [
    "book",
    "price_change",
    "last_trade_price",
    "tick_size_change",
    "best_bid_ask",
    "new_market",
    "market_resolved",
]
TOKEN_TYPES = ["book", "price_change", "last_trade_price", "tick_size_change", "best_bid_ask"]
LIFECYCLE_TYPES = ["new_market", "market_resolved"]

PRICE = T.DecimalType(9, 4)
SIZE = T.DecimalType(18, 6)
LEVEL = T.StructType([T.StructField("price", PRICE, False), T.StructField("size", SIZE, False)])

# Superset of every event's fields, as they appear in the raw log payload.
PAYLOAD = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("best_bid", T.StringType()),
        T.StructField("best_ask", T.StringType()),
        T.StructField("spread", T.StringType()),
        T.StructField("fee_rate_bps", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("old_tick_size", T.StringType()),
        T.StructField("new_tick_size", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("assets_ids", T.ArrayType(T.StringType())),
        T.StructField("outcomes", T.ArrayType(T.StringType())),
        T.StructField("question", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("winning_asset_id", T.StringType()),
        T.StructField("winning_outcome", T.StringType()),
        T.StructField("bids", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("asks", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

PREFIX = [
    T.StructField("timestamp_received", T.LongType(), False),
    T.StructField("sequence", T.DecimalType(20, 0), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("market", T.BinaryType(), False),
]

# Archive schemas: column order and nullability are part of the contract.
ARCHIVE_SCHEMAS = {
    "book": T.StructType(
        PREFIX
        + [
            T.StructField("asset_id", T.BinaryType(), False),
            T.StructField("bids", T.ArrayType(LEVEL, False), False),
            T.StructField("asks", T.ArrayType(LEVEL, False), False),
        ]
    ),
    "price_change": T.StructType(
        PREFIX
        + [
            T.StructField("asset_id", T.BinaryType(), False),
            T.StructField("price", PRICE, False),
            T.StructField("size", SIZE, False),
            T.StructField("side", T.StringType(), False),
            T.StructField("best_bid", PRICE, True),
            T.StructField("best_ask", PRICE, True),
        ]
    ),
    "last_trade_price": T.StructType(
        PREFIX
        + [
            T.StructField("asset_id", T.BinaryType(), False),
            T.StructField("price", PRICE, False),
            T.StructField("size", SIZE, False),
            T.StructField("side", T.StringType(), False),
            T.StructField("fee_rate_bps", T.IntegerType(), False),
            T.StructField("transaction_hash", T.BinaryType(), False),
        ]
    ),
    "tick_size_change": T.StructType(
        PREFIX
        + [
            T.StructField("asset_id", T.BinaryType(), False),
            T.StructField("old_tick_size", PRICE, False),
            T.StructField("new_tick_size", PRICE, False),
        ]
    ),
    "best_bid_ask": T.StructType(
        PREFIX
        + [
            T.StructField("asset_id", T.BinaryType(), False),
            T.StructField("best_bid", PRICE, True),
            T.StructField("best_ask", PRICE, True),
            T.StructField("spread", PRICE, True),
        ]
    ),
    "new_market": T.StructType(
        PREFIX
        + [
            T.StructField("id", T.StringType(), False),
            T.StructField("assets_ids", T.ArrayType(T.BinaryType(), False), False),
            T.StructField("outcomes", T.ArrayType(T.StringType(), False), False),
            T.StructField("question", T.StringType(), True),
            T.StructField("slug", T.StringType(), True),
        ]
    ),
    "market_resolved": T.StructType(
        PREFIX
        + [
            T.StructField("id", T.StringType(), False),
            T.StructField("assets_ids", T.ArrayType(T.BinaryType(), False), False),
            T.StructField("winning_asset_id", T.BinaryType(), True),
            T.StructField("winning_outcome", T.StringType(), True),
        ]
    ),
}

# Sort keys of the archive files.
SORT_KEYS = {t: ["market", "asset_id", "sequence"] for t in TOKEN_TYPES}
SORT_KEYS.update({t: ["market", "sequence"] for t in LIFECYCLE_TYPES})


def parse_events(raw: DataFrame) -> DataFrame:
    """Raw log rows with their payload parsed once into ``e`` and the receive hour."""
    return raw.select(
        "timestamp_received",
        "sequence",
        "data",
        F.from_json("data", PAYLOAD).alias("e"),
        hour_start_ns("timestamp_received").alias("hour_ns"),
    )


def _all_assets_valid(arr: Column) -> Column:
    return F.coalesce(F.forall(arr, lambda a: valid_asset(a)), F.lit(True))


def id_problem(event_type: Column | str) -> Column:
    """Name of the first invalid identifier field of a parsed event, else null.

    Checked in order: market, asset_id (token events), assets_ids and the
    winner (lifecycle events), transaction_hash (trades).
    """
    t = F.col("e.event_type") if isinstance(event_type, str) else event_type
    is_token = t.isin(TOKEN_TYPES)
    is_life = t.isin(LIFECYCLE_TYPES)
    winner = F.col("e.winning_asset_id")
    return (
        F.when(~valid_market("e.market"), F.lit("market"))
        .when(is_token & ~valid_asset("e.asset_id"), F.lit("asset_id"))
        .when(is_life & ~_all_assets_valid(F.col("e.assets_ids")), F.lit("assets_ids"))
        .when(
            (t == "market_resolved") & winner.isNotNull() & (winner != "") & ~valid_asset(winner),
            F.lit("winning_asset_id"),
        )
        .when((t == "last_trade_price") & ~valid_hash("e.transaction_hash"), F.lit("transaction_hash"))
    )


def _assets_bytes(arr: str) -> Column:
    return F.expr(f"transform(coalesce({arr}, array()), a -> {asset_to_bytes_expr('a')})")


def _typed_columns(event_type: str) -> list[Column]:
    def dec0(name, p, s):
        return F.coalesce(parse_decimal(F.col(f"e.{name}"), p, s), F.lit(0).cast(f"decimal({p},{s})"))

    def dec(name):
        return parse_decimal(F.col(f"e.{name}"), 9, 4)

    def levels(name):
        return F.transform(
            F.coalesce(F.col(f"e.{name}"), F.array().cast("array<array<string>>")),
            lambda lv: F.struct(
                F.coalesce(parse_decimal(lv.getItem(0), 9, 4), F.lit(0).cast(PRICE)).alias("price"),
                F.coalesce(parse_decimal(lv.getItem(1), 18, 6), F.lit(0).cast(SIZE)).alias("size"),
            ),
        )

    asset = F.col("asset_bytes").alias("asset_id")
    if event_type == "book":
        return [asset, levels("bids").alias("bids"), levels("asks").alias("asks")]
    if event_type == "price_change":
        return [
            asset,
            dec0("price", 9, 4).alias("price"),
            dec0("size", 18, 6).alias("size"),
            F.coalesce(F.col("e.side"), F.lit("")).alias("side"),
            dec("best_bid").alias("best_bid"),
            dec("best_ask").alias("best_ask"),
        ]
    if event_type == "last_trade_price":
        fee = F.when(F.col("e.fee_rate_bps").rlike(r"^[0-9]{1,5}\z"), F.col("e.fee_rate_bps").try_cast("int"))
        fee = F.when((fee >= 0) & (fee <= 65535), fee).otherwise(F.lit(0))
        return [
            asset,
            dec0("price", 9, 4).alias("price"),
            dec0("size", 18, 6).alias("size"),
            F.coalesce(F.col("e.side"), F.lit("")).alias("side"),
            fee.cast("int").alias("fee_rate_bps"),
            hex_to_bytes(F.col("e.transaction_hash")).alias("transaction_hash"),
        ]
    if event_type == "tick_size_change":
        return [
            asset,
            dec0("old_tick_size", 9, 4).alias("old_tick_size"),
            dec0("new_tick_size", 9, 4).alias("new_tick_size"),
        ]
    if event_type == "best_bid_ask":
        return [asset, dec("best_bid").alias("best_bid"), dec("best_ask").alias("best_ask"), dec("spread").alias("spread")]
    if event_type == "new_market":
        return [
            F.coalesce(F.col("e.id"), F.lit("")).alias("id"),
            _assets_bytes("e.assets_ids").alias("assets_ids"),
            F.coalesce(F.col("e.outcomes"), F.array().cast("array<string>")).alias("outcomes"),
            F.col("e.question").alias("question"),
            F.col("e.slug").alias("slug"),
        ]
    if event_type == "market_resolved":
        w = F.nullif(F.col("e.winning_asset_id"), F.lit(""))
        return [
            F.coalesce(F.col("e.id"), F.lit("")).alias("id"),
            _assets_bytes("e.assets_ids").alias("assets_ids"),
            F.when(valid_asset(w), F.expr(asset_to_bytes_expr("nullif(e.winning_asset_id, '')"))).alias(
                "winning_asset_id"
            ),
            F.nullif(F.col("e.winning_outcome"), F.lit("")).alias("winning_outcome"),
        ]
    raise ValueError(f"unknown event type {event_type!r}")


def typed_rows(parsed: DataFrame, event_type: str) -> DataFrame:
    """Rows of one type, typed, with ``hour_ns`` and the ``id_problem`` column kept."""
    rows = parsed.where(F.col("e.event_type") == event_type).select(
        "timestamp_received",
        "sequence",
        "hour_ns",
        "e",
        F.col("e.asset_id").alias("asset_text"),
        id_problem(F.lit(event_type)).alias("id_problem"),
    )
    if event_type in TOKEN_TYPES:
        rows = with_asset_bytes(rows, "asset_text", "asset_bytes")
    return rows.select(
        "timestamp_received",
        "sequence",
        source_time(F.col("e.timestamp")).alias("timestamp"),
        hex_to_bytes(F.col("e.market")).alias("market"),
        *_typed_columns(event_type),
        "hour_ns",
        "id_problem",
        "asset_text",
    )


def with_asset_bytes(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add the 32-byte form of a decimal asset column (null unless valid).

    The exact conversion is costly per value and assets repeat across millions
    of events, so only the distinct valid assets are converted and joined back.
    The conversion table has one row per asset; adaptive execution broadcasts
    it when it is small and splits a hot asset's rows otherwise.
    """
    ids = df.select(F.col(text_col).alias("_asset")).where(valid_asset("_asset")).distinct()
    conv = ids.select(F.col("_asset"), asset_to_bytes("_asset").alias(out))
    return df.join(conv, df[text_col] == conv["_asset"], "left").drop("_asset")


def failed_hours(typed: DataFrame) -> DataFrame:
    """Receive hours (``hour_ns``) holding at least one row with a bad identifier.

    One row per hour at most, so the result stays small however large the log.
    """
    return typed.where(F.col("id_problem").isNotNull()).select("hour_ns").distinct()


def project(raw_or_parsed: DataFrame, event_type: str, parsed: bool = False) -> DataFrame:
    """The archive table of ``event_type``; hours with a bad identifier are left out."""
    p = raw_or_parsed if parsed else parse_events(raw_or_parsed)
    typed = typed_rows(p, event_type)
    bad = failed_hours(typed)
    # The failed-hour list has at most one row per hour of the log, so it is
    # broadcast; the event rows never move.
    kept = typed.join(F.broadcast(bad), "hour_ns", "left_anti")
    cols = [f.name for f in ARCHIVE_SCHEMAS[event_type].fields]
    return kept.select(*cols)


def project_book(raw: DataFrame) -> DataFrame:
    return project(raw, "book")


def project_price_change(raw: DataFrame) -> DataFrame:
    return project(raw, "price_change")


def project_last_trade_price(raw: DataFrame) -> DataFrame:
    return project(raw, "last_trade_price")


def project_tick_size_change(raw: DataFrame) -> DataFrame:
    return project(raw, "tick_size_change")


def project_best_bid_ask(raw: DataFrame) -> DataFrame:
    return project(raw, "best_bid_ask")


def project_new_market(raw: DataFrame) -> DataFrame:
    return project(raw, "new_market")


def project_market_resolved(raw: DataFrame) -> DataFrame:
    return project(raw, "market_resolved")


def validate_identifiers(raw: DataFrame) -> DataFrame:
    """One row per distinct sequence of a known type holding an invalid identifier."""
    p = parse_events(raw).where(F.col("e.event_type").isin(EVENT_TYPES))
    bad = p.select(
        "sequence",
        hour_start("timestamp_received").alias("hour_start"),
        F.col("e.event_type").alias("event_type"),
        id_problem("e").alias("field"),
    ).where(F.col("field").isNotNull())
    bad = bad.dropDuplicates(["sequence"])
    return bad.withColumn("reason", F.concat(F.lit("malformed "), F.col("field")))


def enforce_schema(table: DataFrame, event_type: str) -> tuple[DataFrame, str | None]:
    """Check a typed table against its archive contract.

    Returns the table cast to the contract types and a reason (None when it
    passes).  Names, count and order are compared on the schema; null checks at
    every non-null depth run as one aggregate over the data.
    """
    want = ARCHIVE_SCHEMAS[event_type]
    have = [f.name for f in table.schema.fields]
    names = [f.name for f in want.fields]
    if have != names:
        return table, f"columns {have} differ from {names}"
    cast = table.select(*[F.col(f.name).cast(_nullable(f.dataType)).alias(f.name) for f in want.fields])
    first = cast.select(contract_problem(event_type).alias("p")).where(F.col("p").isNotNull()).limit(1).collect()
    return cast, (first[0]["p"] if first else None)


def contract_problem(event_type: str) -> Column:
    """The first field of a typed row that is null where the archive allows none, else null."""
    want = ARCHIVE_SCHEMAS[event_type]
    checks = []
    for f in want.fields:
        c = F.col(f.name)
        if not f.nullable:
            checks.append(F.when(c.isNull(), F.lit(f"null {f.name}")))
        dt = f.dataType
        if isinstance(dt, T.ArrayType):
            if not dt.containsNull:
                checks.append(F.when(F.exists(c, lambda x: x.isNull()), F.lit(f"null element in {f.name}")))
            if isinstance(dt.elementType, T.StructType):
                for sf in dt.elementType.fields:
                    if not sf.nullable:
                        checks.append(
                            F.when(F.exists(c, _field_is_null(sf.name)), F.lit(f"null {f.name}.{sf.name}"))
                        )
    return F.coalesce(*checks)


def contract_rows(table: DataFrame, event_type: str, *more: str) -> DataFrame:
    """The archive columns of a typed table, then ``more``; a row that breaks the contract fails the job that reads it."""
    problem = contract_problem(event_type)
    stop = F.raise_error(F.concat(F.lit(f"{event_type}: "), problem)).cast("decimal(20,0)")
    fields = {f.name: F.col(f.name).cast(_nullable(f.dataType)) for f in ARCHIVE_SCHEMAS[event_type].fields}
    fields["sequence"] = F.when(problem.isNull(), fields["sequence"]).otherwise(stop)
    return table.select(*[c.alias(name) for name, c in fields.items()], *more)


def _nullable(dt: T.DataType) -> T.DataType:
    """The same type with every level nullable: casts change values, not nullability."""
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_nullable(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, _nullable(dt.valueType), True)
    return dt


def _field_is_null(name: str):
    def test(x):
        return x.getField(name).isNull()

    return test
