"""The collector's work over captured frames and socket controls.

Frames are text received on feed sockets; controls record subscribe,
unsubscribe, connect, disconnect and stop.  Both share one ``arrival`` order.
The chain is: read and trim frames, parse wire messages, fan ``price_change``
entries out, keep token events of subscribed assets, gate book deltas on a
fresh snapshot, keep lifecycle events from entitled sockets, number admitted
events into sequences and encode them as raw log rows.

Per-socket and per-asset state is computed with the bucketed carry of
:mod:`ordered`, so a hot socket or asset does not run in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.ordered import carry_value, carry_values, number_rows
from tickvault.operators.typed import LIFECYCLE_TYPES, TOKEN_TYPES

# Room for message and child positions inside a combined order key.
POS_BITS = 20
WHITE = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# Wire decimal text: digits with an optional fraction.
WIRE_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def read_frames(frames: DataFrame) -> DataFrame:
    """Frames trimmed of white space, without blank and ``PONG`` frames."""
    t = F.regexp_replace("text", WHITE, "")
    return frames.select("arrival", "conn_id", "timestamp_received", t.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != "PONG")
    )


# ---------------------------------------------------------------- parsing

# Every declared wire field as text; one cast per message reads them all.
WIRE_STRUCT = (
    "struct<event_type:string,market:string,timestamp:string,asset_id:string,"
    "bids:array<struct<price:string,size:string>>,asks:array<struct<price:string,size:string>>,"
    "price_changes:array<struct<asset_id:string,price:string,size:string,side:string,best_bid:string,best_ask:string>>,"
    "price:string,size:string,side:string,fee_rate_bps:string,transaction_hash:string,"
    "old_tick_size:string,new_tick_size:string,best_bid:string,best_ask:string,spread:string,"
    "id:string,assets_ids:array<string>,outcomes:array<string>,question:string,slug:string,"
    "winning_asset_id:string,winning_outcome:string>"
)


def _kind(v: Column, path: str = "$") -> Column:
    """JSON type at ``path`` (``STRING``, ``VOID`` for null, ...); null where there is nothing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _text(v: Column, path: str) -> Column:
    return _kind(v, path) == "STRING"


def _opt_text(v: Column, path: str) -> Column:
    return F.coalesce(_kind(v, path), F.lit("VOID")).isin("STRING", "VOID")


def _decimal(v: Column, path: str) -> Column:
    return _text(v, path) & F.try_variant_get(v, path, "string").rlike(WIRE_DECIMAL)


def _opt_decimal(v: Column, path: str) -> Column:
    return F.coalesce(_kind(v, path), F.lit("VOID")).eqNullSafe("VOID") | _decimal(v, path)


def _each(v: Column, path: str, check) -> Column:
    """Whether ``path`` holds an array whose every element passes ``check``."""
    return F.forall(F.try_variant_get(v, path, "array<variant>"), lambda x: F.coalesce(check(x), F.lit(False)))


def _opt_texts(v: Column, path: str) -> Column:
    return _kind(v, path).isNull() | _each(v, path, lambda x: _text(x, "$"))


def message_ok(v: Column, event_type: Column) -> Column:
    """Whether the wire message ``v`` is well formed for its event type.

    Every declared field is looked up by itself, so undeclared fields can hold
    anything. Lists may be left out of lifecycle messages, but not be null.
    """
    common = _text(v, "$.event_type") & _text(v, "$.market") & _text(v, "$.timestamp")
    token, life = _text(v, "$.asset_id"), _text(v, "$.id")

    def levels(path):
        return _each(v, path, lambda x: _decimal(x, "$.price") & _decimal(x, "$.size"))

    def entry(x):
        return (
            _text(x, "$.asset_id") & _decimal(x, "$.price") & _decimal(x, "$.size") & _text(x, "$.side")
            & _opt_decimal(x, "$.best_bid") & _opt_decimal(x, "$.best_ask")
        )

    rule = (
        F.when(event_type == "book", token & levels("$.bids") & levels("$.asks"))
        .when(event_type == "price_change", _each(v, "$.price_changes", entry))
        .when(
            event_type == "last_trade_price",
            token & _decimal(v, "$.price") & _decimal(v, "$.size") & _text(v, "$.side") & _text(v, "$.fee_rate_bps")
            & _text(v, "$.transaction_hash"),
        )
        .when(event_type == "tick_size_change", token & _decimal(v, "$.old_tick_size") & _decimal(v, "$.new_tick_size"))
        .when(
            event_type == "best_bid_ask",
            token & _opt_decimal(v, "$.best_bid") & _opt_decimal(v, "$.best_ask") & _opt_decimal(v, "$.spread"),
        )
        .when(
            event_type == "new_market",
            life & _opt_texts(v, "$.assets_ids") & _opt_texts(v, "$.outcomes") & _opt_text(v, "$.question") & _opt_text(v, "$.slug"),
        )
        .when(
            event_type == "market_resolved",
            life & _opt_texts(v, "$.assets_ids") & _opt_text(v, "$.winning_asset_id") & _opt_text(v, "$.winning_outcome"),
        )
        .otherwise(F.lit(False))
    )
    return F.coalesce(common & rule, F.lit(False))


def _message_struct(m: Column) -> Column:
    """The accepted fields of a message as text, undeclared fields dropped."""
    t = m.getField("event_type")

    def only(types, name):
        return F.when(t.isin(types), m.getField(name)).alias(name)

    def listed(types, name):
        return F.when(t.isin(types), F.coalesce(m.getField(name), F.array().cast("array<string>"))).alias(name)

    return F.struct(
        t.alias("event_type"),
        m.getField("market").alias("market"),
        m.getField("timestamp").alias("timestamp"),
        only(TOKEN_TYPES, "asset_id"),
        only(["book"], "bids"),
        only(["book"], "asks"),
        only(["price_change"], "price_changes"),
        only(["last_trade_price"], "price"),
        only(["last_trade_price"], "size"),
        only(["last_trade_price"], "side"),
        only(["last_trade_price"], "fee_rate_bps"),
        only(["last_trade_price"], "transaction_hash"),
        only(["tick_size_change"], "old_tick_size"),
        only(["tick_size_change"], "new_tick_size"),
        only(["best_bid_ask"], "best_bid"),
        only(["best_bid_ask"], "best_ask"),
        only(["best_bid_ask"], "spread"),
        only(LIFECYCLE_TYPES, "id"),
        listed(LIFECYCLE_TYPES, "assets_ids"),
        listed(["new_market"], "outcomes"),
        only(["new_market"], "question"),
        only(["new_market"], "slug"),
        only(["market_resolved"], "winning_asset_id"),
        only(["market_resolved"], "winning_outcome"),
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """One row per well-formed wire message of the (trimmed) frames.

    Invalid JSON loses the frame; a malformed message loses only itself.
    Returns ``arrival, conn_id, timestamp_received, message_pos, event_type,
    m`` (the accepted fields) and ``message`` (compact JSON of them).
    """
    # Wrapping the text in brackets makes trailing junk a parse error.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit("]")))
    top = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.try_element_at(top, F.lit(1))
    kind = F.schema_of_variant(first)
    msgs = (
        F.when(F.size(top) != 1, F.lit(None))
        .when(kind.startswith("ARRAY"), F.try_variant_get(first, "$", "array<variant>"))
        .otherwise(F.array(first))
    )
    exploded = frames.select("arrival", "conn_id", "timestamp_received", F.posexplode_outer(msgs).alias("message_pos", "v"))
    exploded = exploded.where(F.col("v").isNotNull())
    typed = exploded.select(
        "arrival", "conn_id", "timestamp_received", "message_pos", "v",
        F.try_variant_get("v", "$", WIRE_STRUCT).alias("vm"),
    )
    ok = typed.where(message_ok(F.col("v"), F.try_variant_get("v", "$.event_type", "string")))
    out = ok.select(
        "arrival",
        "conn_id",
        "timestamp_received",
        F.col("message_pos").cast("int").alias("message_pos"),
        _message_struct(F.col("vm")).alias("m"),
    )
    return out.select("*", F.col("m.event_type").alias("event_type"), F.to_json("m").alias("message"))


def normalize_events(messages: DataFrame) -> DataFrame:
    """One event per message, or per entry of a ``price_change`` in array order."""
    entries = F.when(
        F.col("event_type") == "price_change",
        F.col("m.price_changes"),
    ).otherwise(F.array(F.struct(*[F.lit(None).cast("string").alias(n) for n in ("asset_id", "price", "size", "side", "best_bid", "best_ask")])))
    x = messages.select("*", F.posexplode(entries).alias("child_pos", "c"))
    is_pc = F.col("event_type") == "price_change"

    def pick(name):
        return F.when(is_pc, F.col(f"c.{name}")).otherwise(F.col(f"m.{name}"))

    return x.select(
        "arrival",
        "message_pos",
        F.col("child_pos").cast("int").alias("child_pos"),
        "conn_id",
        "timestamp_received",
        "event_type",
        F.col("m.market").alias("market"),
        pick("asset_id").alias("asset_id"),
        F.col("m.timestamp").alias("timestamp"),
        pick("price").alias("price"),
        pick("size").alias("size"),
        pick("side").alias("side"),
        pick("best_bid").alias("best_bid"),
        pick("best_ask").alias("best_ask"),
        F.col("m.spread").alias("spread"),
        F.col("m.fee_rate_bps").alias("fee_rate_bps"),
        F.col("m.transaction_hash").alias("transaction_hash"),
        F.col("m.old_tick_size").alias("old_tick_size"),
        F.col("m.new_tick_size").alias("new_tick_size"),
        F.col("m.bids").alias("bids"),
        F.col("m.asks").alias("asks"),
        F.col("m.id").alias("id"),
        F.col("m.assets_ids").alias("assets_ids"),
        F.col("m.outcomes").alias("outcomes"),
        F.col("m.question").alias("question"),
        F.col("m.slug").alias("slug"),
        F.col("m.winning_asset_id").alias("winning_asset_id"),
        F.col("m.winning_outcome").alias("winning_outcome"),
    )


# ---------------------------------------------------------------- routing state


def event_order(arrival: Column, message_pos: Column, child_pos: Column) -> Column:
    """One exact order key: arrival, then message and child position."""
    big = arrival.cast("decimal(38,0)") * F.lit(1 << (2 * POS_BITS)).cast("decimal(38,0)")
    return big + (message_pos.cast("decimal(38,0)") * F.lit(1 << POS_BITS)) + child_pos.cast("decimal(38,0)")


def _state_before(df: DataFrame, keys: list[str], value: Column, out: str) -> DataFrame:
    """Last non-null ``value`` strictly before each row (by ``ord``) within ``keys``."""
    return carry_value(df, keys, "ord", value, out, direction="before")


def filter_subscribed(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Keep token events whose asset is subscribed on their socket at their arrival.

    The subscription state of ``(conn_id, asset_id)`` at an event is the kind of
    its latest subscribe or unsubscribe row before it: an as-of lookup done by
    carrying the last control kind along the merged, ordered rows.
    Lifecycle events pass through unchanged.
    """
    ev = events.withColumn("ord", event_order(F.col("arrival"), F.col("message_pos"), F.col("child_pos")))
    ctl = controls.where(F.col("kind").isin("subscribe", "unsubscribe")).select(
        "conn_id", "asset_id", F.col("kind").alias("ctl"), event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord")
    )
    # Lifecycle events ride along in the same pass (their asset is null, so
    # they never meet a control row); reading the events once keeps the
    # parse of the frames from running twice.
    merged = ev.withColumn("ctl", F.lit(None).cast("string")).unionByName(ctl, allowMissingColumns=True)
    state = carry_value(merged, ["conn_id", "asset_id"], "ord", F.col("ctl"), "sub_state")
    is_token = F.col("event_type").isin(TOKEN_TYPES)
    keep = F.col("event_type").isNotNull() & (~is_token | (F.col("sub_state") == "subscribe"))
    return state.where(keep).drop("ctl", "sub_state", "ord")


def readiness(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Each subscribed token event with ``ready_before``: was the asset ready just before it?

    Ready means a snapshot arrived on that socket after both the start of the
    current subscription and the socket's last disconnect.
    """
    ev = events.withColumn("ord", event_order(F.col("arrival"), F.col("message_pos"), F.col("child_pos")))
    ev = ev.withColumn("book_ord", F.when(F.col("event_type") == "book", F.col("ord")))
    subs = _subscription_start_rows(controls)
    merged = ev.unionByName(subs, allowMissingColumns=True)
    merged = carry_values(
        merged,
        ["conn_id", "asset_id"],
        "ord",
        [(F.col("start_ord"), "last_start", "last"), (F.col("book_ord"), "last_book", "before")],
    )
    kept = merged.where(F.col("event_type").isNotNull())
    disc = controls.where(F.col("kind") == "disconnect").select(
        "conn_id", event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord"), F.lit(True).alias("is_disc")
    )
    disc = disc.withColumn("disc_ord", F.col("ord"))
    m2 = kept.unionByName(disc, allowMissingColumns=True)
    m2 = carry_value(m2, ["conn_id"], "ord", F.col("disc_ord"), "last_disc")
    out = m2.where(F.col("event_type").isNotNull()).drop("is_disc", "disc_ord", "start_ord")
    reset = F.greatest(F.col("last_start"), F.col("last_disc"))
    ready = F.col("last_book").isNotNull() & (reset.isNull() | (F.col("last_book") > reset))
    return out.withColumn("ready_before", F.coalesce(ready, F.lit(False)))


def _subscription_start_rows(controls: DataFrame) -> DataFrame:
    """Subscribe rows that begin a subscription (not a repeat), with ``start_ord``."""
    rows = controls.where(F.col("kind").isin("subscribe", "unsubscribe")).select(
        "conn_id", "asset_id", "kind", event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord")
    )
    rows = _state_before(rows, ["conn_id", "asset_id"], F.col("kind"), "prev_kind")
    starts = rows.where((F.col("kind") == "subscribe") & (F.coalesce(F.col("prev_kind"), F.lit("none")) != "subscribe"))
    return starts.select("conn_id", "asset_id", "ord", F.col("ord").alias("start_ord"))


def gate_deltas(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Token events kept by the snapshot gate (input: subscribed token events).

    Books are always kept and make the asset ready; a ``price_change`` entry is
    kept only while ready; trades, ticks and quotes are always kept.
    """
    token = events.where(F.col("event_type").isin(TOKEN_TYPES))
    r = readiness(token, controls)
    keep = (F.col("event_type") != "price_change") | F.col("ready_before")
    return r.where(keep).drop("ord", "book_ord", "last_start", "last_book", "last_disc", "ready_before")


def _control_rows(controls: DataFrame) -> DataFrame:
    """Subscribe and unsubscribe rows with ``ctl`` (their kind) and ``start_ord``
    (set when the row begins a subscription rather than repeating one)."""
    rows = controls.where(F.col("kind").isin("subscribe", "unsubscribe")).select(
        "conn_id", "asset_id", F.col("kind").alias("ctl"), event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord")
    )
    rows = _state_before(rows, ["conn_id", "asset_id"], F.col("ctl"), "prev_kind")
    starts = (F.col("ctl") == "subscribe") & (F.coalesce(F.col("prev_kind"), F.lit("none")) != "subscribe")
    return rows.select("conn_id", "asset_id", "ctl", "ord", F.when(starts, F.col("ord")).alias("start_ord"))


def admit_token_events(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Token events that are subscribed on their socket and pass the snapshot gate.

    The same result as :func:`gate_deltas` over :func:`filter_subscribed`, in
    one ordered pass per ``(conn_id, asset_id)`` (subscription state, start of
    the current subscription and last snapshot together) and one per socket
    (last disconnect).  Gating before the subscription filter is exact: a
    snapshot that arrives while unsubscribed is always followed by a new
    subscription start before any kept event, which resets readiness.
    """
    ev = events.where(F.col("event_type").isin(TOKEN_TYPES))
    ev = ev.withColumn("ord", event_order(F.col("arrival"), F.col("message_pos"), F.col("child_pos")))
    ev = ev.withColumn("book_ord", F.when(F.col("event_type") == "book", F.col("ord")))
    merged = ev.unionByName(_control_rows(controls), allowMissingColumns=True)
    merged = carry_values(
        merged,
        ["conn_id", "asset_id"],
        "ord",
        [
            (F.col("ctl"), "sub_state", "last"),
            (F.col("start_ord"), "last_start", "last"),
            (F.col("book_ord"), "last_book", "before"),
        ],
    )
    kept = merged.where(F.col("event_type").isNotNull() & (F.col("sub_state") == "subscribe"))
    kept = kept.drop("ctl", "start_ord", "sub_state")
    r = _with_last_disconnect(kept, controls)
    reset = F.greatest(F.col("last_start"), F.col("last_disc"))
    ready = F.col("last_book").isNotNull() & (reset.isNull() | (F.col("last_book") > reset))
    keep = (F.col("event_type") != "price_change") | F.coalesce(ready, F.lit(False))
    return r.where(keep).drop("ord", "book_ord", "last_start", "last_book", "last_disc")


def _with_last_disconnect(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Events (with ``ord``) and ``last_disc``: their socket's latest disconnect before them."""
    disc = controls.where(F.col("kind") == "disconnect").select(
        "conn_id", event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord")
    ).withColumn("disc_ord", F.col("ord"))
    m = events.unionByName(disc, allowMissingColumns=True)
    m = carry_value(m, ["conn_id"], "ord", F.col("disc_ord"), "last_disc")
    return m.where(F.col("event_type").isNotNull()).drop("disc_ord")


def listener_state(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Events with ``listener``: whether the socket's latest connect before them listens."""
    ev = events.withColumn("ord", event_order(F.col("arrival"), F.col("message_pos"), F.col("child_pos")))
    conn = controls.where(F.col("kind") == "connect").select(
        "conn_id",
        event_order(F.col("arrival"), F.lit(0), F.lit(0)).alias("ord"),
        F.coalesce(F.col("listener"), F.lit(False)).alias("lst"),
    )
    merged = ev.unionByName(conn, allowMissingColumns=True)
    merged = carry_value(merged, ["conn_id"], "ord", F.col("lst"), "listener")
    return merged.where(F.col("event_type").isNotNull()).drop("lst")


def filter_authoritative_lifecycle(events: DataFrame, controls: DataFrame) -> DataFrame:
    """Keep lifecycle events only from sockets entitled to report them.

    ``new_market`` only from listener sockets; ``market_resolved`` when the
    socket holds a subscription to any of its assets at that arrival, or when
    its asset list is empty and the socket listens.
    """
    life = events.where(F.col("event_type").isin(LIFECYCLE_TYPES))
    life = listener_state(life, controls)
    # Subscription test per listed asset: explode, then the same as-of lookup as
    # filter_subscribed, then keep the event if any of its assets is held.
    assets = life.select("arrival", "message_pos", "child_pos", "conn_id", F.explode("assets_ids").alias("asset_id"))
    assets = assets.withColumn("event_type", F.lit("book"))
    held = filter_subscribed(assets, controls).select("arrival", "message_pos").distinct().withColumn("holds", F.lit(True))
    j = life.join(held, ["arrival", "message_pos"], "left")
    holds = F.coalesce(F.col("holds"), F.lit(False))
    lst = F.coalesce(F.col("listener"), F.lit(False))
    keep = F.when(F.col("event_type") == "new_market", lst).otherwise(
        holds | ((F.size("assets_ids") == 0) & lst)
    )
    return j.where(keep).drop("holds", "listener", "ord")


def assign_sequence(events: DataFrame, generation: int, start: int = 0) -> DataFrame:
    """Number admitted events densely in arrival order as ``generation * 2^48 + start + n``.

    A listing that arrives behind token events of its own market in one frame moves
    to just before the first of them; it passes no other event.  Reaching 2^48
    within the generation is an error.
    """
    if not 0 <= generation <= 65535:
        raise ValueError("generation must be in 0..65535")
    place = F.struct("message_pos", "child_pos")
    listing = F.col("event_type") == "new_market"
    # One frame's events of one market: never more than a frame holds.
    frame = Window.partitionBy("arrival", "market")
    first_token = F.min(F.when(F.col("event_type").isin(TOKEN_TYPES), place)).over(frame)
    placed = events.withColumn("_at", F.when(listing, F.least(place, first_token)).otherwise(place))
    staged = placed.select(
        *events.columns,
        F.col("_at.message_pos").alias("_message"),
        F.col("_at.child_pos").alias("_child"),
        F.when(listing, 0).otherwise(1).alias("_behind"),
    )
    numbered = number_rows(staged, [], ["arrival", "_message", "_child", "_behind", "message_pos", "child_pos"], out="_n")
    n = F.col("_n") - 1 + F.lit(start)
    base = F.lit(generation).cast("decimal(20,0)") * F.lit(1 << 48).cast("decimal(20,0)")
    seq = F.when(n < F.lit(1 << 48), (base + n.cast("decimal(20,0)")).cast("decimal(20,0)")).otherwise(
        F.raise_error(F.lit("sequence counter overflow within the generation")).cast("decimal(20,0)")
    )
    return numbered.withColumn("sequence", seq).drop("_n", "_message", "_child", "_behind")


def to_raw_log(events: DataFrame) -> DataFrame:
    """Compact JSON payloads of sequenced events, original strings kept.

    A ``price_change`` entry becomes its own flat object; book levels become
    ``[price, size]`` pairs in source order; absent optional fields are omitted.
    """
    t = F.col("event_type")

    def only(types, c):
        return F.when(t.isin(types), c)

    def pairs(name):
        return F.transform(F.col(name), lambda lv: F.array(lv.getField("price"), lv.getField("size")))

    payload = F.struct(
        t.alias("event_type"),
        F.col("market").alias("market"),
        F.col("timestamp").alias("timestamp"),
        only(TOKEN_TYPES, F.col("asset_id")).alias("asset_id"),
        only(["book"], pairs("bids")).alias("bids"),
        only(["book"], pairs("asks")).alias("asks"),
        only(["price_change", "last_trade_price"], F.col("price")).alias("price"),
        only(["price_change", "last_trade_price"], F.col("size")).alias("size"),
        only(["price_change", "last_trade_price"], F.col("side")).alias("side"),
        only(["last_trade_price"], F.col("fee_rate_bps")).alias("fee_rate_bps"),
        only(["last_trade_price"], F.col("transaction_hash")).alias("transaction_hash"),
        only(["tick_size_change"], F.col("old_tick_size")).alias("old_tick_size"),
        only(["tick_size_change"], F.col("new_tick_size")).alias("new_tick_size"),
        only(["price_change", "best_bid_ask"], F.col("best_bid")).alias("best_bid"),
        only(["price_change", "best_bid_ask"], F.col("best_ask")).alias("best_ask"),
        only(["best_bid_ask"], F.col("spread")).alias("spread"),
        only(LIFECYCLE_TYPES, F.col("id")).alias("id"),
        only(LIFECYCLE_TYPES, F.col("assets_ids")).alias("assets_ids"),
        only(["new_market"], F.col("outcomes")).alias("outcomes"),
        only(["new_market"], F.col("question")).alias("question"),
        only(["new_market"], F.col("slug")).alias("slug"),
        only(["market_resolved"], F.col("winning_asset_id")).alias("winning_asset_id"),
        only(["market_resolved"], F.col("winning_outcome")).alias("winning_outcome"),
    )
    return events.select("timestamp_received", "sequence", F.to_json(payload).alias("data"))
