"""Feed health: asset outages and recoveries, silence before reconnects, routing
state, windowed recovery and queue statistics, log-writer intake and catalog
scan health.

Readiness follows the snapshot gate: a subscription starts not ready, a
``book`` makes it ready, a disconnect makes every asset of the socket not
ready and an unsubscribe forgets it.  A disconnect that finds an asset ready
opens an outage; the asset's next snapshot on that socket closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.values import idiv
from tickvault.operators.feed import _state_before, event_order
from tickvault.operators.ordered import carry_value, carry_values
from tickvault.operators.rawlog import validate_raw_log

NS_PER_MINUTE = 60_000_000_000


def subscription_intervals(controls: DataFrame) -> DataFrame:
    """``[start_ord, end_ord)`` of each subscription of ``(conn_id, asset_id)``.

    A subscribe starts one unless already subscribed; the next unsubscribe
    ends it (null end: still subscribed).  Controls are far fewer than frames,
    so this runs on the control rows alone.
    """
    rows = controls.where(F.col("kind").isin("subscribe", "unsubscribe")).select(
        "conn_id", "asset_id", "market", "kind", "timestamp_received",
        event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord"),
    )
    rows = _state_before(rows, ["conn_id", "asset_id"], F.col("kind"), "prev_kind")
    starts = rows.where((F.col("kind") == "subscribe") & (F.coalesce("prev_kind", F.lit("none")) != "subscribe"))
    ends = rows.where(F.col("kind") == "unsubscribe").select("conn_id", "asset_id", F.col("ord").alias("end_ord"))
    marks = starts.select("conn_id", "asset_id", "market", "ord", F.col("ord").alias("start_ord"), F.lit(None).cast("decimal(38,0)").alias("end_mark")).unionByName(
        ends.select("conn_id", "asset_id", F.lit(None).cast("string").alias("market"), F.col("end_ord").alias("ord"),
                    F.lit(None).cast("decimal(38,0)").alias("start_ord"), F.col("end_ord").alias("end_mark"))
    )
    marks = carry_value(marks, ["conn_id", "asset_id"], "ord", F.col("end_mark"), "end_ord", direction="next")
    return marks.where(F.col("start_ord").isNotNull()).select("conn_id", "asset_id", "market", "start_ord", "end_ord")


def _asset_timeline(books: DataFrame, controls: DataFrame) -> DataFrame:
    """Per (conn, asset): subscription starts, books, disconnects (expanded to the
    socket's subscribed assets) and unsubscribes, in arrival order."""
    subs = subscription_intervals(controls)
    disc = controls.where(F.col("kind") == "disconnect").select(
        "conn_id", "timestamp_received", event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord"), "arrival"
    )
    # Each disconnect affects the assets subscribed on its socket at that moment.
    expanded = disc.join(subs, "conn_id").where(
        (F.col("start_ord") < F.col("ord")) & (F.col("end_ord").isNull() | (F.col("ord") < F.col("end_ord")))
    ).select("conn_id", "asset_id", "ord", "timestamp_received", "arrival", F.lit("disc").alias("kind"))
    starts = subs.select("conn_id", "asset_id", F.col("start_ord").alias("ord"), F.lit(None).cast("bigint").alias("timestamp_received"),
                         F.lit(None).cast("bigint").alias("arrival"), F.lit("start").alias("kind"))
    unsub = controls.where(F.col("kind") == "unsubscribe").select(
        "conn_id", "asset_id", event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord"), "timestamp_received", "arrival",
        F.lit("unsub").alias("kind"),
    )
    bk = books.select("conn_id", "asset_id", "ord", "timestamp_received", "arrival", F.lit("book").alias("kind"))
    return expanded.unionByName(starts).unionByName(unsub).unionByName(bk)


def outages(books: DataFrame, controls: DataFrame) -> DataFrame:
    """Every disconnect row per (conn, asset) with ``ready_before`` and the closing snapshot."""
    t = _asset_timeline(books, controls)
    keys = ["conn_id", "asset_id"]
    t = carry_values(
        t,
        keys,
        "ord",
        [
            (F.when(F.col("kind") == "book", F.col("ord")), "last_book", "before"),
            (F.when(F.col("kind") == "start", F.col("ord")), "last_start", "before"),
            (F.when(F.col("kind") == "disc", F.col("ord")), "last_disc", "before"),
            (F.when(F.col("kind") == "book", F.struct("ord", "timestamp_received")), "next_book", "next"),
            (F.when(F.col("kind").isin("unsub", "start"), F.col("ord")), "next_end", "next"),
        ],
    )
    d = t.where(F.col("kind") == "disc")
    reset = F.greatest("last_start", "last_disc")
    ready = F.col("last_book").isNotNull() & (reset.isNull() | (F.col("last_book") > reset))
    closes = F.col("next_book").isNotNull() & (F.col("next_end").isNull() | (F.col("next_book.ord") < F.col("next_end")))
    return d.select(
        "conn_id", "asset_id", "arrival", F.col("timestamp_received").alias("start_ns"),
        F.coalesce(ready, F.lit(False)).alias("ready_before"),
        F.when(closes, F.col("next_book.timestamp_received")).alias("end_ns"),
    )


def asset_recoveries(books: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per closed outage of a ready asset: start, end and latency in µs."""
    o = outages(books, controls).where(F.col("ready_before") & F.col("end_ns").isNotNull())
    return o.select(
        "conn_id", "asset_id", "start_ns", "end_ns", idiv(F.col("end_ns") - F.col("start_ns"), 1000).alias("latency_us")
    )


def connection_gaps(frames: DataFrame, books: DataFrame, controls: DataFrame) -> DataFrame:
    """Per disconnect: time since the socket's previous frame and assets invalidated."""
    disc = controls.where(F.col("kind") == "disconnect").select(
        "conn_id", "arrival", "timestamp_received", F.lit(True).alias("is_disc")
    )
    fr = frames.select("conn_id", "arrival", "timestamp_received", F.lit(False).alias("is_disc"))
    merged = disc.unionByName(fr).withColumn("ord", event_order(F.col("arrival"), F.lit(0), F.lit(0)))
    merged = _state_before(merged, ["conn_id"], F.when(~F.col("is_disc"), F.col("timestamp_received")), "last_frame_ns")
    gaps = merged.where(F.col("is_disc")).select(
        "conn_id", "arrival", (F.col("timestamp_received") - F.col("last_frame_ns")).alias("silence_ns")
    )
    inv = outages(books, controls).where(F.col("ready_before")).groupBy("conn_id", "arrival").agg(
        F.count(F.lit(1)).alias("invalidated")
    )
    return gaps.join(inv, ["conn_id", "arrival"], "left").select(
        "conn_id", "arrival", "silence_ns", F.coalesce("invalidated", F.lit(0)).cast("bigint").alias("invalidated")
    )


def route_health(books: DataFrame, controls: DataFrame, as_of: int | None = None) -> DataFrame:
    """One-row routing snapshot at ``as_of`` (an arrival; default everything)."""
    ctl = controls if as_of is None else controls.where(F.col("arrival") <= as_of)
    bk = books if as_of is None else books.where(F.col("arrival") <= as_of)
    cut = event_order(F.lit(as_of), F.lit(0), F.lit(0)) if as_of is not None else None
    subs = subscription_intervals(ctl)
    live = subs.where(F.col("end_ord").isNull()) if cut is None else subs.where(F.col("end_ord").isNull() | (F.col("end_ord") > cut))
    conn_rows = ctl.where(F.col("kind").isin("connect", "disconnect", "stop"))
    latest = conn_rows.groupBy("conn_id").agg(
        F.max_by("kind", "arrival").alias("state"),
        F.max_by(F.when(F.col("kind") == "connect", F.coalesce("listener", F.lit(False))), F.when(F.col("kind") == "connect", F.col("arrival"))).alias("listens"),
        F.max(F.when(F.col("kind") == "connect", 1)).alias("has_connect"),
    )
    holding = live.select("conn_id").distinct().withColumn("holds", F.lit(True))
    socket = latest.join(holding, "conn_id", "left")
    last_book = bk.groupBy("conn_id", "asset_id").agg(F.max("ord").alias("last_book"))
    last_disc = ctl.where(F.col("kind") == "disconnect").groupBy("conn_id").agg(
        F.max(event_order(F.col("arrival"), F.lit(0), F.lit(0))).alias("last_disc")
    )
    ls = live.join(last_book, ["conn_id", "asset_id"], "left").join(last_disc, "conn_id", "left")
    reset = F.greatest("start_ord", "last_disc")
    ready = F.col("last_book").isNotNull() & (F.col("last_book") > reset)
    not_ready = ls.agg(F.count(F.when(~F.coalesce(ready, F.lit(False)), 1)).alias("not_ready"),
                       F.count_distinct("market").alias("markets"))
    sock = socket.agg(
        F.count(F.when(F.col("has_connect") == 1, 1)).alias("connections"),
        F.count(F.when((F.col("state") == "connect") & F.coalesce("listens", F.lit(False)), 1)).alias("listeners"),
        F.count(F.when((F.col("state") == "disconnect") & F.coalesce("holds", F.lit(False)), 1)).alias("down_with_assets"),
    )
    discs = ctl.where(F.col("kind") == "disconnect").agg(F.count(F.lit(1)).alias("disconnects"))
    return not_ready.crossJoin(sock).crossJoin(discs).select(
        F.col("markets").cast("bigint"), F.col("connections").cast("bigint"), F.col("listeners").cast("bigint"),
        F.col("down_with_assets").cast("bigint"), F.col("not_ready").cast("bigint"), F.col("disconnects").cast("bigint"),
    )


def recovery_stats(recoveries: DataFrame, window_ns: int = NS_PER_MINUTE) -> DataFrame:
    """Per tumbling window of recovery end times: count, mean and max latency (ms), running total.

    Every window from the first to the last one with a recovery appears.
    """
    w = recoveries.select((F.col("end_ns") - F.pmod("end_ns", F.lit(window_ns))).alias("w"), "latency_us")
    agg = w.groupBy("w").agg(
        F.count(F.lit(1)).alias("recoveries"),
        F.avg(F.col("latency_us") / 1000.0).alias("mean_ms"),
        F.max(F.col("latency_us") / 1000.0).alias("max_ms"),
    )
    span = w.agg(F.min("w").alias("lo"), F.max("w").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.lit(window_ns))).alias("w"))
    full = grid.join(agg, "w", "left").select(
        "w",
        F.coalesce("recoveries", F.lit(0)).cast("bigint").alias("recoveries"),
        F.coalesce("mean_ms", F.lit(0.0)).alias("mean_ms"),
        F.coalesce("max_ms", F.lit(0.0)).alias("max_ms"),
    )
    # The window grid has one row per minute of the covered span.
    run = Window.orderBy("w").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        F.timestamp_micros(idiv(F.col("w"), 1000)).alias("window_start"),
        "recoveries", "mean_ms", "max_ms", F.sum("recoveries").over(run).cast("bigint").alias("total"),
    )


def backlog_pressure(samples: DataFrame, window: str = "60 seconds") -> DataFrame:
    """Per host, queue and tumbling window: last depth, high-water mark, percent of capacity, alert."""
    s = samples.dropDuplicates()
    agg = s.groupBy("host", "queue", F.window("ts", window).alias("win")).agg(
        F.max_by("used", "ts").alias("last_used"),
        F.max("used").alias("high_water"),
        F.max_by("capacity", "ts").alias("capacity"),
    )
    pct = F.when(F.col("capacity") != 0, F.col("high_water") * 100.0 / F.col("capacity"))
    return agg.select(
        "host", "queue", F.col("win.start").alias("window_start"), "last_used", "high_water", "capacity",
        pct.alias("pct"), F.coalesce(pct >= 50, F.lit(False)).alias("alert"),
    )


def ingest_stats(entries: DataFrame, batch_ms: int = 2_000) -> DataFrame:
    """Per 60-second window of broker time: entries read, committed and rejected,
    running totals and the largest writer batch.

    Broker time is the millisecond part of the entry ID.  A batch is the
    entries of one ``batch_ms`` interval;
    duplicate deliveries are read but committed once.
    """
    v = validate_raw_log(entries)
    ms = F.split("entry_id", "-").getItem(0).try_cast("bigint")
    seq_in_id = F.split("entry_id", "-").getItem(1).try_cast("bigint")
    rows = v.select("entry_id", "valid", "sequence", ms.alias("ms"), seq_in_id.alias("n"))
    rows = rows.withColumn("first_delivery", F.row_number().over(Window.partitionBy("entry_id").orderBy("ms")) == 1)
    rows = rows.withColumn("batch", idiv(F.col("ms"), batch_ms)).withColumn("win", idiv(F.col("ms"), 60_000))
    per_batch = rows.groupBy("win", "batch").agg(F.count(F.lit(1)).alias("n"))
    agg = rows.groupBy("win").agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("valid") & F.col("first_delivery"), 1)).alias("committed"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
    ).join(per_batch.groupBy("win").agg(F.max("n").alias("largest_batch")), "win", "left")
    run = Window.orderBy("win").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select(
        F.timestamp_millis(F.col("win") * 60_000).alias("window_start"),
        "read", "committed", "rejected",
        F.sum("read").over(run).alias("read_total"),
        F.sum("committed").over(run).alias("committed_total"),
        F.sum("rejected").over(run).alias("rejected_total"),
        "largest_batch",
    )


def feed_gap_report(gaps: DataFrame, outage_rows: DataFrame, controls: DataFrame) -> DataFrame:
    """Per socket and UTC hour: disconnects, longest silence, recoveries, longest
    latency and outages that never close."""
    from tickvault.functions.values import hour_start

    disc = controls.where(F.col("kind") == "disconnect").select("conn_id", "arrival", "timestamp_received")
    d = disc.join(gaps, ["conn_id", "arrival"], "left").select(
        "conn_id", hour_start("timestamp_received").alias("hour_start"), "silence_ns"
    )
    dh = d.groupBy("conn_id", "hour_start").agg(F.count(F.lit(1)).alias("disconnects"), F.max("silence_ns").alias("max_silence_ns"))
    started = outage_rows.where(F.col("ready_before"))
    closed = started.where(F.col("end_ns").isNotNull()).select(
        "conn_id", hour_start("end_ns").alias("hour_start"), idiv(F.col("end_ns") - F.col("start_ns"), 1000).alias("lat")
    )
    ch = closed.groupBy("conn_id", "hour_start").agg(F.count(F.lit(1)).alias("recoveries"), F.max("lat").alias("max_latency_us"))
    opened = started.where(F.col("end_ns").isNull()).select("conn_id", hour_start("start_ns").alias("hour_start"))
    oh = opened.groupBy("conn_id", "hour_start").agg(F.count(F.lit(1)).alias("open_outages"))
    out = dh.join(ch, ["conn_id", "hour_start"], "full").join(oh, ["conn_id", "hour_start"], "full")
    return out.select(
        "conn_id", "hour_start",
        F.coalesce("disconnects", F.lit(0)).cast("bigint").alias("disconnects"),
        "max_silence_ns",
        F.coalesce("recoveries", F.lit(0)).cast("bigint").alias("recoveries"),
        "max_latency_us",
        F.coalesce("open_outages", F.lit(0)).cast("bigint").alias("open_outages"),
    )


def catalog_scan_health(runs: DataFrame) -> DataFrame:
    """Per scan kind: runs, failures, unfinished runs and the longest gap between ok runs."""
    ok = runs.where(F.col("ok"))
    w = Window.partitionBy("kind").orderBy("started_at", "run_id")
    gaps = ok.select("kind", (F.unix_micros("started_at") - F.unix_micros(F.lag("started_at").over(w))).alias("gap_us"))
    g = gaps.groupBy("kind").agg(F.max(F.floor(F.col("gap_us") / 1_000_000)).cast("bigint").alias("max_gap_s"))
    base = runs.groupBy("kind").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.count(F.when(F.col("finished_at").isNull(), 1)).alias("unfinished"),
    )
    return base.join(g, "kind", "left").select("kind", "runs", "failed", "unfinished", "max_gap_s")
