"""Listings and resolutions that the catalog shows but the event log lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators import catalog, typed
from tickvault.operators.ordered import number_rows
from tickvault.operators.rawlog import GENERATION_BITS, generation_floor
from tickvault.session import fresh_dir


def lost_lifecycle_events(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """One new log row for each market event that only the catalog ``markets`` show.

    A listing is lost if the log has no lifecycle event of its market, a resolution
    if the log has none and the listing is in the log or lost too. The earliest
    catalog entry with valid identifiers counts. Rows are numbered in a new
    generation, listings first; ``data`` is the payload for the log.
    """
    path = fresh_dir(raw.sparkSession, "catalog")
    markets.write.parquet(path)  # the pages are parsed once, not for every condition below
    markets = raw.sparkSession.read.schema(markets.schema).parquet(path)
    listings = catalog.synthesize_new_markets(markets, "id").withColumn("event_type", F.lit("new_market"))
    endings = catalog.synthesize_resolutions(markets, "id").withColumn("event_type", F.lit("market_resolved"))
    shown = listings.unionByName(endings, allowMissingColumns=True).withColumns({"market": F.lower("market"), "timestamp": F.col("event_time")})
    fields = ["id", "assets_ids", "outcomes", "question", "slug", "winning_asset_id", "winning_outcome"]
    payload = F.struct("event_type", "market", F.unix_millis("timestamp").cast("string").alias("timestamp"), *fields)
    absent = [F.lit(None).cast("string").alias(name) for name in ("asset_id", "transaction_hash")]
    ids = F.struct("event_type", "market", "assets_ids", "winning_asset_id", *absent)
    shown = shown.withColumns({"data": F.to_json(payload), "e": ids})
    entry = F.struct("arrival", "position", "timestamp_received", "timestamp", *fields, "data")
    first = shown.where(typed.id_problem("e").isNull()).groupBy("market", "event_type").agg(F.min_by(entry, F.struct("arrival", "position")).alias("c"))

    # The plain text test spares the parser nearly all rows of the log.
    kind = F.get_json_object("data", "$.event_type")
    events = raw.where(F.col("data").contains("new_market") | F.col("data").contains("market_resolved"))
    events = events.select(kind.alias("kind"), F.lower(F.get_json_object("data", "$.market")).alias("market"))
    logged = events.where(F.col("kind").isin(typed.LIFECYCLE_TYPES)).groupBy("market").agg(
        F.max(F.col("kind") == "new_market").alias("listed"), F.max(F.col("kind") == "market_resolved").alias("resolved"))

    listing = F.col("event_type") == "new_market"
    offered = F.max(listing).over(Window.partitionBy("market"))  # two rows a market at most
    known = first.withColumn("offered", offered).join(logged, "market", "left").fillna(False, ["listed", "resolved"])
    lost = known.where(~F.col("resolved") & F.when(listing, ~F.col("listed")).otherwise(F.col("listed") | F.col("offered")))
    lost = lost.select("market", "event_type", "c.*", (~listing).alias("ending"))
    numbered = number_rows(lost, [], ["ending", "arrival", "position", "market"], out="n")
    start = generation_floor(raw).select((F.col("next_generation").cast("decimal(20,0)") * (1 << GENERATION_BITS)).alias("start"))
    sequence = (F.col("start") + F.col("n") - 1).cast("decimal(20,0)").alias("sequence")
    return numbered.crossJoin(F.broadcast(start)).select(  # one row
        sequence, "timestamp_received", "event_type", "market", "id", "timestamp", "assets_ids", "outcomes", "winning_asset_id", "winning_outcome", "data")
