"""Structured Streaming jobs.

* ``stream_raw_log``: validate broker entries per micro-batch, append valid ones
  to the date/hour-partitioned raw log and quarantine the rest; the checkpoint
  advances the source only after the batch is written.
* ``stream_dedup_retries``: drop transport retries; late rows are kept.
* ``gate_stream``: the snapshot gate; each socket's state holds all its assets, so
  one disconnect reaches them all.
* ``stream_admit_lifecycle``: lifecycle admission with state per market, and the
  owners of every asset in the log of decisions.
* ``stream_export``: append the log durably, publish hours as they close and
  expire raw hours that are verifiably archived.

Each job takes the stream, an output folder and a checkpoint folder; a restart
with the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvault.functions.values import NS_PER_HOUR, hour_start_ns
from tickvault.operators import lifecycle, rawlog
from tickvault.sources.archive import hour_dt
from tickvault.sources.files import Files

# The per-group state functions below run in Python workers, which may not
# have this package installed; ship them by value with each query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- raw log intake


def stream_raw_log(entries: DataFrame, path: str, quarantine: str, checkpoint: str, trigger_seconds: int = 2, most_rows: int = 50_000):
    """Validate entries per micro-batch and append them to the raw log.

    A batch starts every ``trigger_seconds`` and is written in files of at most
    ``most_rows``; the source's own options limit what a batch reads.

    Duplicate deliveries and batch replays may append a row twice; readers
    reduce the log to one row per sequence (:func:`rawlog.dedup_retries`).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = rawlog.validate_raw_log(batch.dropDuplicates(["entry_id"]))
        good = checked.where(F.col("valid")).select("timestamp_received", "sequence", "data")
        rawlog.write_raw_log(good, path, most_rows)
        bad = checked.where(~F.col("valid")).select("entry_id", "reason", F.lit(batch_id).alias("batch_id"))
        bad.write.mode("append").parquet(quarantine)

    return (
        entries.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )


# ---------------------------------------------------------------- live dedup


def stream_dedup_retries(raw: DataFrame, path: str, checkpoint: str, delay_hours: int = 1):
    """Append each sequence of the stream to ``path`` once, however late it comes.

    A retry repeats its row, receive time included, so an earlier copy lies in the
    same receive hour of the output. Each micro-batch is compared with those hours
    alone, back to ``delay_hours`` before its newest one; rows of older hours are
    appended unseen, so they may repeat but are never lost. A batch that runs again
    after a failure finds what it has already written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = rawlog.with_partitions(rawlog.dedup_retries(batch.select("timestamp_received", "sequence", "data")))
        hours = [tuple(r) for r in batch.select(hour_start_ns("timestamp_received").alias("h")).distinct().collect()]
        if hours and Files(spark, path).exists(path):
            newest = max(h for (h,) in hours)
            near = [hour_dt(h) for (h,) in hours if h >= newest - delay_hours * NS_PER_HOUR]
            emitted = spark.read.schema("sequence decimal(20,0), date date, hour int").parquet(path)
            wanted = reduce(Column.__or__, [(F.col("date") == F.lit(h.date())) & (F.col("hour") == h.hour) for h in near])
            rows = rows.join(emitted.where(wanted).select("sequence"), "sequence", "left_anti")
        rawlog.write_raw_log(rows, path)

    return raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


# ---------------------------------------------------------------- snapshot gate

GATE_INPUT = ["conn_id", "asset_id", "arrival", "message_pos", "child_pos", "kind"]
GATE_OUTPUT = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("message_pos", T.IntegerType()),
        T.StructField("child_pos", T.IntegerType()),
        T.StructField("conn_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("asset_id", T.StringType()),
    ]
)
#: JSON of each asset's ``[subscribed, ready, last arrival]``.
GATE_STATE = T.StructType([T.StructField("assets", T.StringType())])
TOKEN_KINDS = {"book", "price_change", "last_trade_price", "tick_size_change", "best_bid_ask"}


def gate_socket(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One socket's rows of a micro-batch, applied in arrival order.

    Rows of a batch come unordered, so they are sorted first; rows older than
    what their asset's state has seen are rejected as late.
    """
    (conn_id,) = key
    rows = pd.concat(list(frames), ignore_index=True)
    rows = rows.sort_values(["arrival", "message_pos", "child_pos"], kind="stable")
    assets = json.loads(state.get[0]) if state.exists else {}
    kept = []
    for at, (arrival, asset, kind) in enumerate(zip(rows["arrival"].tolist(), rows["asset_id"].tolist(), rows["kind"].tolist(), strict=True)):
        if kind == "disconnect":
            for known in assets.values():
                if arrival >= known[2]:
                    known[1:] = False, arrival
            continue
        known = assets.get(asset)
        if kind == "subscribe" and known is None:
            assets[asset] = [True, False, arrival]
        if known is None or arrival < known[2]:
            continue
        known[2] = arrival
        if kind == "subscribe":
            if not known[0]:
                known[:2] = True, False
        elif kind == "unsubscribe":
            known[:2] = False, False
        elif known[0]:
            known[1] = known[1] or kind == "book"
            if known[1] or kind != "price_change":
                kept.append(at)
    state.update((json.dumps(assets),))
    out = rows.iloc[kept].rename(columns={"kind": "event_type"})
    yield out.assign(conn_id=conn_id)[GATE_OUTPUT.names].astype({"arrival": "int64", "message_pos": "int32", "child_pos": "int32", "conn_id": "int32"})


def gate_stream(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Token events that are subscribed and pass the snapshot gate, from events and controls as one stream."""
    rows = events.where(F.col("event_type").isin(*TOKEN_KINDS)).withColumn("kind", F.col("event_type")).select(*GATE_INPUT)
    steps = controls.where(F.col("kind").isin("subscribe", "unsubscribe", "disconnect")).withColumns({"message_pos": F.lit(0), "child_pos": F.lit(0)})
    return rows.unionByName(steps.select(*GATE_INPUT)).groupBy("conn_id").applyInPandasWithState(
        gate_socket, GATE_OUTPUT, GATE_STATE, "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------- lifecycle

ADMIT_OUTPUT = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("assets_ids", T.ArrayType(T.StringType())),
    ]
)
ADMIT_STATE = T.StructType(
    [
        T.StructField("active", T.BooleanType()),
        T.StructField("from_bootstrap", T.BooleanType()),
        T.StructField("pair", T.StringType()),
        T.StructField("seen_listing", T.BooleanType()),
        T.StructField("resolved", T.BooleanType()),
        T.StructField("last_arrival", T.LongType()),
    ]
)
SOURCE_ORDER = {"feed": 0, "catalog": 1, "bootstrap": 2}


class AdmissionError(ValueError):
    pass


def admit_group(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One market's observations of a micro-batch, judged one by one in order."""
    (market,) = key
    rows = pd.concat(list(frames), ignore_index=True)
    rows["_rank"] = rows["source"].map(SOURCE_ORDER).fillna(2)
    rows = rows.sort_values(["arrival", "_rank", "position"], kind="stable")
    if state.exists:
        active, from_boot, pair, seen, resolved, last = state.get
    else:
        active, from_boot, pair, seen, resolved, last = False, False, "", False, False, -1
    out = []
    blank_market = not str(market or "").strip()
    for r in rows.itertuples(index=False):
        if r.arrival < last:
            continue
        last = r.arrival
        assets = list(r.assets_ids) if r.assets_ids is not None else []
        outcomes = list(r.outcomes) if r.outcomes is not None else []
        this_pair = "|".join(sorted(assets))
        if r.kind == "new_market":
            if r.source == "catalog" and active:
                continue
            if r.source == "bootstrap":
                if resolved:
                    continue
                if blank_market or len(assets) != 2 or any(not str(a or "").strip() for a in assets) or assets[0] == assets[1]:
                    raise AdmissionError(f"bootstrapped market {market!r} has blank or equal IDs")
                if active:
                    if this_pair != pair:
                        raise AdmissionError(f"bootstrap pair of {market} differs from the active one")
                    continue
                active, from_boot, pair = True, True, this_pair
                out.append((market, "active", int(r.arrival), int(r.position), r.source, assets))
                continue
            if blank_market or seen:
                continue
            if resolved:
                seen = True
                continue
            if len(outcomes) != 2 or len(assets) != 2:
                continue
            if any(not str(a).strip() for a in assets) or assets[0] == assets[1]:
                raise AdmissionError(f"listing of {market} has blank or equal assets")
            if active and from_boot and this_pair != pair:
                raise AdmissionError(f"listing of {market} differs from its bootstrapped pair")
            seen = True
            if not active:
                active, pair = True, this_pair
                out.append((market, "active", int(r.arrival), int(r.position), r.source, assets))
            out.append((market, "new_market", int(r.arrival), int(r.position), r.source, None))
        elif r.kind == "market_resolved":
            if r.source == "catalog" and not active:
                continue
            if blank_market:
                raise AdmissionError("resolution with an empty market")
            if resolved:
                continue
            resolved, active = True, False
            out.append((market, "market_resolved", int(r.arrival), int(r.position), r.source, None))
    state.update((bool(active), bool(from_boot), pair, bool(seen), bool(resolved), int(last)))
    yield pd.DataFrame(out, columns=ADMIT_OUTPUT.names).astype(
        {"arrival": "int64", "position": "int32"}
    )


def admit_stream(observations: DataFrame) -> DataFrame:
    """Lifecycle admission with per-market state; resolved markets stay remembered.

    Besides the emitted decisions (``new_market``, ``market_resolved``) a row of kind
    ``active`` tells when a market takes its assets.
    """
    obs = observations.select(
        "market", "kind", "source", "arrival", "position",
        F.coalesce("assets_ids", F.array().cast("array<string>")).alias("assets_ids"),
        F.coalesce("outcomes", F.array().cast("array<string>")).alias("outcomes"),
    )
    return obs.groupBy("market").applyInPandasWithState(
        admit_group, ADMIT_OUTPUT, ADMIT_STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_admit_lifecycle(observations: DataFrame, path: str, checkpoint: str):
    """Append admission's decisions to ``path``, the log of who owns which asset.

    A market that takes an asset of another active market stops the query, also
    when the two were admitted in different batches. A batch that runs again after
    a failure may repeat its rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        log = rows
        if Files(rows.sparkSession, path).exists(path):
            log = rows.unionByName(rows.sparkSession.read.schema(ADMIT_OUTPUT).parquet(path))
        taken = rows.where("kind = 'active'").select(F.explode("assets_ids").alias("asset")).distinct()
        # Only markets that hold an asset taken in this batch can clash with it.
        log = log.withColumn("ord", lifecycle.order_key())
        held = log.where("kind = 'active'").select("market", "ord", "assets_ids", F.explode("assets_ids").alias("asset"))
        held = held.join(taken, "asset", "left_semi").groupBy("market").agg(F.min("ord").alias("a"), F.min_by("assets_ids", "ord").alias("assets_ids"))
        ends = log.where("kind = 'market_resolved'").groupBy("market").agg(F.min("ord").alias("r"))
        r_end = F.coalesce("r", F.lit(str(lifecycle.OPEN_END)).cast("decimal(38,0)")).alias("r_end")
        clash = lifecycle.overlaps(held.join(ends, "market", "left").select("market", "a", r_end, "assets_ids")).first()
        if clash:
            raise AdmissionError(f"asset {clash.asset_id} is owned by two active markets")
        rows.write.mode("append").parquet(path)
        rows.unpersist()

    return admit_stream(observations).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def run_to_parquet(stream: DataFrame, path: str, checkpoint: str, spark: SparkSession) -> DataFrame:
    """Run a stream over everything available now into Parquet, then read the result."""
    q = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(stream.schema).parquet(path)
