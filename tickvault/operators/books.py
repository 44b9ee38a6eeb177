"""Order-book replay from the raw log.

A ``book`` event replaces all depth of an asset; a ``price_change`` sets the
absolute size of one ``(side, price)`` level and size 0 deletes it.  ``BUY`` is
the bid side.  Deltas before an asset's first snapshot are ignored and an empty
snapshot clears the book.  Only ``sequence`` orders events.

Both replays are set-based: the book at a cut keeps, per level, its latest
state (``max_by``) if that state is not older than the asset's last snapshot,
and the full replay finds each event's snapshots with the skew-safe carry of
:mod:`ordered` and pairs each level state with the next one.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.values import hour_start, parse_decimal, valid_asset, valid_market
from tickvault.operators.ordered import carry_values, in_ranges
from tickvault.operators.rawlog import dedup_retries
from tickvault.operators.typed import PAYLOAD, PRICE, SIZE, parse_events, typed_rows

# Type of the level states one book event yields.
_STATES = "array<struct<side:string,price:decimal(9,4),size:decimal(18,6),pos:int,market:string>>"


def _price(c: Column) -> Column:
    return F.coalesce(parse_decimal(c, 9, 4), F.lit(0).cast(PRICE))


def _size(c: Column) -> Column:
    return F.coalesce(parse_decimal(c, 18, 6), F.lit(0).cast(SIZE))


def book_inputs(raw: DataFrame, as_of=None, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Snapshots and deltas with valid identifiers, one row per sequence.

    Snapshots: ``sequence, market, asset_id, bids, asks`` with levels as
    ``struct(pos, price, size)``.  Deltas: ``sequence, asset_id, side, price, size``
    for sides ``BUY`` and ``SELL`` only.  IDs stay in their text form (valid
    asset text is already canonical); markets are lowercased.
    """
    rows = raw if deduplicated else dedup_retries(raw)
    if as_of is not None:
        rows = rows.where(F.col("sequence") <= F.lit(as_of).cast("decimal(20,0)"))
    p = parse_events(rows).where(F.col("e.event_type").isin("book", "price_change"))
    p = p.where(valid_market("e.market") & valid_asset("e.asset_id"))

    def levels(name):
        arr = F.coalesce(F.col(f"e.{name}"), F.array().cast("array<array<string>>"))
        return F.transform(
            arr,
            lambda lv, i: F.struct(i.alias("pos"), _price(lv.getItem(0)).alias("price"), _size(lv.getItem(1)).alias("size")),
        )

    books = p.where(F.col("e.event_type") == "book").select(
        "sequence",
        F.lower("e.market").alias("market"),
        F.col("e.asset_id").alias("asset_id"),
        levels("bids").alias("bids"),
        levels("asks").alias("asks"),
    )
    deltas = p.where((F.col("e.event_type") == "price_change") & F.col("e.side").isin("BUY", "SELL")).select(
        "sequence",
        F.col("e.asset_id").alias("asset_id"),
        F.col("e.side").alias("side"),
        _price(F.col("e.price")).alias("price"),
        _size(F.col("e.size")).alias("size"),
    )
    return books, deltas


def _states() -> Column:
    """The states that a parsed event ``e`` gives the levels of its book; see :func:`level_states`."""
    t = F.col("e.event_type")
    valid = valid_market("e.market") & valid_asset("e.asset_id")

    def state(side, price, size, pos, market=None):
        return F.struct(
            side.alias("side"),
            price.alias("price"),
            size.alias("size"),
            pos.cast("int").alias("pos"),
            (market if market is not None else F.lit(None).cast("string")).alias("market"),
        )

    def levels(name, side):
        arr = F.coalesce(F.col(f"e.{name}"), F.array().cast("array<array<string>>"))
        return F.transform(arr, lambda lv, i: state(F.lit(side), _price(lv.getItem(0)), _size(lv.getItem(1)), i))

    marker = state(
        F.lit(None).cast("string"), F.lit(None).cast(PRICE), F.lit(None).cast(SIZE), F.lit(-1), F.lower("e.market")
    )
    return (
        F.when(valid & (t == "book"), F.concat(F.array(marker), levels("bids", "BUY"), levels("asks", "SELL")))
        .when(
            valid & (t == "price_change") & F.col("e.side").isin("BUY", "SELL"),
            F.array(state(F.col("e.side"), _price(F.col("e.price")), _size(F.col("e.size")), F.lit(0))),
        )
        .otherwise(F.array().cast(_STATES))
    )


def level_states(raw: DataFrame, as_of=None) -> DataFrame:
    """Every state a book event gives a level, in one pass over the log.

    A snapshot yields an anchor marker (``side`` and ``price`` null, the
    snapshot's market) and one row per level; a ``BUY``/``SELL`` delta one row.
    ``ord`` orders states: sequence, then level position within a snapshot.
    Rows with an invalid market or asset ID yield nothing.

    The payload is parsed once in a projection and filtered only through the
    generated rows, so the JSON text is read one time per event.
    """
    rows = raw.select("sequence", "data")
    if as_of is not None:
        rows = rows.where(F.col("sequence") <= F.lit(as_of).cast("decimal(20,0)"))
    p = rows.select("sequence", F.from_json("data", PAYLOAD).alias("e"))
    out = p.select("sequence", F.col("e.asset_id").alias("asset_id"), F.inline(_states()))
    order = F.col("sequence").cast("decimal(38,0)") * F.lit(1 << 24).cast("decimal(38,0)") + (F.col("pos") + 1)
    return out.select("asset_id", "side", "price", "size", "market", "sequence", order.alias("ord"))


def book_state(raw: DataFrame, as_of=None) -> DataFrame:
    """Per asset with a snapshot at or before the cut: its anchor market and
    every live level.

    One aggregate per ``(asset, side, price)`` keeps the latest state and its
    sequence (partial on the map side; identical retried rows cannot change a
    latest-by-sequence result, so no de-duplication pass is needed).  The
    anchor marker of an asset aggregates to its last snapshot.  A level is live
    when its latest state is at or after the anchor (the anchor snapshot
    replaced everything before it) and its size is above zero.  The window
    per asset runs over aggregated levels, bounded by the distinct prices of
    one asset, never over its events.

    Returns ``asset_id, market, anchor, side, price, size`` with one row per
    live level, plus one row with null ``side`` per asset (its anchor).
    """
    st = level_states(raw, as_of)
    agg = st.groupBy("asset_id", "side", "price").agg(
        F.max_by(F.struct("size", "market", "sequence"), "ord").alias("s")
    )
    per_asset = Window.partitionBy("asset_id")
    is_marker = F.col("side").isNull()
    anchor = F.max(F.when(is_marker, F.col("s.sequence"))).over(per_asset)
    market = F.max(F.when(is_marker, F.col("s.market"))).over(per_asset)
    withanchor = agg.select(
        "asset_id",
        "side",
        "price",
        F.col("s.size").alias("size"),
        F.col("s.sequence").alias("last_seq"),
        anchor.alias("anchor"),
        market.alias("market"),
    )
    live = F.col("anchor").isNotNull() & (
        is_marker | ((F.col("last_seq") >= F.col("anchor")) & (F.col("size") > 0))
    )
    return withanchor.where(live).drop("last_seq")


def rebuild_books(raw: DataFrame, as_of=None) -> DataFrame:
    """Every asset's depth at ``as_of`` (a sequence; default the end of the log)."""
    st = book_state(raw, as_of)
    return st.where(F.col("side").isNotNull()).select("market", "asset_id", "side", "price", "size")


def top_of_book(raw: DataFrame, as_of=None) -> DataFrame:
    """Best bid and ask with sizes per asset that has a snapshot; spread = ask - bid.

    The aggregate per asset reads the output of the per-asset window, which is
    already partitioned by asset, so it adds no shuffle.
    """
    st = book_state(raw, as_of)
    best = st.groupBy("asset_id").agg(
        F.max("market").alias("market"),
        F.max(F.when(F.col("side") == "BUY", F.struct("price", "size"))).alias("bid"),
        F.min(F.when(F.col("side") == "SELL", F.struct("price", "size"))).alias("ask"),
    )
    return best.select(
        "asset_id",
        "market",
        F.col("bid.price").alias("best_bid"),
        F.col("bid.size").alias("bid_size"),
        F.col("ask.price").alias("best_ask"),
        F.col("ask.size").alias("ask_size"),
        (F.col("ask.price") - F.col("bid.price")).cast(PRICE).alias("spread"),
    )


def _segments(raw: DataFrame) -> DataFrame:
    """Every snapshot and delta ``e`` that follows a snapshot of its asset, with its segment.

    ``segment`` is the asset's latest snapshot at or before the event and
    ``seg_end`` its next one after it. Prices and sizes stay text until the
    events are staged, because dealing them into ranges reads them twice.
    """
    p = dedup_retries(raw).select("sequence", F.from_json("data", PAYLOAD).alias("e"))
    t = F.col("e.event_type")
    used = valid_market("e.market") & valid_asset("e.asset_id") & ((t == "book") | ((t == "price_change") & F.col("e.side").isin("BUY", "SELL")))
    event = F.struct(*[f"e.{c}" for c in ("event_type", "market", "asset_id", "side", "price", "size", "bids", "asks")])
    events = p.select("sequence", F.explode(F.when(used, F.array(event))).alias("e")).withColumn("asset_id", F.col("e.asset_id"))
    snapshot = F.when(t == "book", F.col("sequence"))
    found = carry_values(events, ["asset_id"], "sequence", [(snapshot, "segment", "last"), (snapshot, "seg_end", "next")])
    return found.where("segment is not null")


def replay_levels(raw: DataFrame) -> DataFrame:
    """Every level state with its segment and ``[from_sequence, to_sequence)``.

    A segment starts at each snapshot of an asset and ends at its next one.
    Snapshot levels and applied deltas are states of ``(asset, segment, side,
    price)``; each holds until the next state of that level in the segment or
    the segment's end (null when open).  Only sizes above zero are returned.
    """
    return _held_levels(_segments(raw))


def _held_levels(segments: DataFrame) -> DataFrame:
    """The level states of :func:`replay_levels`.

    The window holds the changes of one price between two snapshots, so a busy
    asset is spread over many tasks. A price repeated within a snapshot keeps
    its last position: the earlier ones end where they start.
    """
    states = segments.select("asset_id", "segment", "seg_end", F.col("sequence").alias("from_sequence"), F.inline(_states())).where("side is not null")
    level = Window.partitionBy("asset_id", "segment", "side", "price").orderBy("from_sequence", "pos")
    states = states.withColumn("next_change", F.lead("from_sequence").over(level))
    return states.where((F.col("size") > 0) & ~F.col("next_change").eqNullSafe(F.col("from_sequence"))).select(
        "asset_id",
        "segment",
        "side",
        "price",
        "size",
        "from_sequence",
        F.coalesce("next_change", "seg_end").alias("to_sequence"),
    )


def books_at(raw: DataFrame, cuts: list) -> DataFrame:
    """Every asset's book at each of the given sequences, in one pass over the log.

    Each level state holds over a range of sequences, so the cuts inside that range
    are found by a binary search and nothing is joined or replayed per cut.
    ``cuts`` is ascending. Returns ``cut``, ``market``, ``asset_id``, ``segment``
    (the last snapshot), and ``bids`` and ``asks`` with the best price first. An
    asset with a snapshot but no depth keeps its row.
    """
    points = F.lit([str(c) for c in cuts]).cast("array<decimal(20,0)>")
    steps = F.lit([1 << k for k in reversed(range(len(cuts).bit_length()))])

    def before(c: str) -> Column:
        """The number of cuts below a sequence; all of them for null."""
        found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(points, at + step) < F.col(c), at + step).otherwise(at))
        return F.when(F.col(c).isNull(), F.lit(len(cuts))).otherwise(found)

    def at_cuts(rows: DataFrame, start: str, end: str) -> DataFrame:
        # A state between two cuts has an empty slice and so no row.
        held = rows.withColumns({"_low": before(start), "_high": before(end)})
        return held.withColumn("cut", F.explode(F.slice(points, F.col("_low") + 1, F.col("_high") - F.col("_low")))).drop("_low", "_high")

    segments = _segments(raw)
    assets = at_cuts(segments.where("e.event_type = 'book'").select(F.lower("e.market").alias("market"), "asset_id", "segment", "seg_end"), "segment", "seg_end").drop("seg_end")
    level = F.struct("price", "size")
    sides = at_cuts(_held_levels(segments), "from_sequence", "to_sequence").groupBy("cut", "asset_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "BUY", level)), asc=False).alias("bids"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "SELL", level))).alias("asks"))
    none = F.array().cast("array<struct<price:decimal(9,4),size:decimal(18,6)>>")
    return assets.join(sides, ["cut", "asset_id"], "left").select(
        "cut", "market", "asset_id", "segment", F.coalesce("bids", none).alias("bids"), F.coalesce("asks", none).alias("asks"))


def best_prices(raw: DataFrame, moments: DataFrame) -> DataFrame:
    """Best bid and ask of an asset's book at each of its ``moments`` (``asset_id``, ``sequence``).

    Level states and moments are dealt into ranges of ``(asset, order)``. A range
    that goes on with an asset starts from the latest state of each of its levels in
    earlier ranges, so no asset's history has to sit in one task. Within a range
    the prices of each side are kept in a heap, which finds the next best price when
    the best is deleted. Both prices are null while an asset has no snapshot.
    """
    states = level_states(raw).select(
        "asset_id", "ord", "side", (F.col("price") * 10000).cast("long").alias("price"), (F.col("size") > 0).alias("held"), F.lit(None).cast("decimal(20,0)").alias("sequence"))
    order = F.col("sequence").cast("decimal(38,0)") * F.lit(1 << 24).cast("decimal(38,0)")
    asked = moments.select("asset_id", order.alias("ord"), "sequence")
    staged = in_ranges(states.unionByName(asked, allowMissingColumns=True), ["asset_id", "ord"])

    spans = staged.groupBy("asset_id").agg(F.min("_b").alias("_from"), F.max("_b").alias("_to")).where("_from < _to")
    latest = staged.where("sequence is null").join(F.broadcast(spans), "asset_id").groupBy("asset_id", "_to", "_b", "side", "price").agg(
        F.max("ord").alias("ord"), F.max_by("held", "ord").alias("held"))
    later = F.lead("_b").over(Window.partitionBy("asset_id", "side", "price").orderBy("_b"))
    latest = latest.withColumn("_until", F.coalesce(later, F.col("_to"))).where("_b < _until")
    carried = latest.withColumn("_b", F.explode(F.sequence(F.col("_b") + 1, F.col("_until")))).drop("_to", "_until")

    def sweep(batches):
        key, books = None, None
        for batch in batches:
            found = []
            for asset, part, side, price, held, sequence in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (asset, part) != key:
                    key, books = (asset, part), None
                if sequence is not None:
                    best = []
                    for name, sign in (("BUY", -1), ("SELL", 1)):
                        heap, live = books[name] if books else ([], set())
                        while heap and sign * heap[0] not in live:
                            heapq.heappop(heap)
                        best.append(sign * heap[0] if heap else None)
                    found.append((sequence, *best))
                elif side is None:  # a snapshot replaces the book
                    books = {"BUY": ([], set()), "SELL": ([], set())}
                elif books:
                    heap, live = books[side]
                    if not held:
                        live.discard(price)
                    elif price not in live:
                        live.add(price)
                        heapq.heappush(heap, -price if side == "BUY" else price)
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.decimal128(20, 0)), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], names=["sequence", "bid", "ask"])

    dealt = staged.unionByName(carried, allowMissingColumns=True).repartition("asset_id", "_b").sortWithinPartitions("asset_id", "_b", "ord")
    swept = dealt.select("asset_id", "_b", "side", "price", "held", "sequence").mapInArrow(sweep, "sequence decimal(20,0), bid long, ask long")
    price = [(F.col(c).cast("decimal(19,0)") / 10000).cast(PRICE).alias(f"best_{c}") for c in ("bid", "ask")]
    return swept.select("sequence", *price)


def trade_execution_costs(raw: DataFrame) -> DataFrame:
    """Every trade with the best prices of its asset's book at that moment and what the taker paid beyond the middle.

    ``cost`` is null without a middle and for sides other than ``BUY`` and ``SELL``.
    """
    e = parse_events(dedup_retries(raw)).where((F.col("e.event_type") == "last_trade_price") & valid_market("e.market") & valid_asset("e.asset_id"))
    trades = e.select(
        "sequence", "timestamp_received", F.lower("e.market").alias("market"), F.col("e.asset_id").alias("asset_id"),
        F.coalesce("e.side", F.lit("")).alias("side"), _price(F.col("e.price")).alias("price"), _size(F.col("e.size")).alias("size"))
    mid = ((F.col("best_bid") + F.col("best_ask")) / 2).cast("decimal(10,5)")
    cost = F.when(F.col("side") == "BUY", F.col("price") - F.col("mid")).when(F.col("side") == "SELL", F.col("mid") - F.col("price"))
    priced = trades.join(best_prices(raw, trades), "sequence").withColumn("mid", mid)
    return priced.select(*trades.columns, "best_bid", "best_ask", "mid", cost.cast("decimal(11,5)").alias("cost"))


def check_books_against_quotes(raw: DataFrame) -> DataFrame:
    """Per receive hour and asset, how many best prices of the feed's quotes differ from the rebuilt book.

    A quote is compared with the book at its own sequence. Null prices and quotes
    before the asset's first snapshot aren't compared; a price that meets an empty
    side is off.
    """
    quotes = typed_rows(parse_events(dedup_retries(raw)), "best_bid_ask").where("id_problem is null").select(
        "sequence", hour_start("timestamp_received").alias("hour_start"), F.col("asset_text").alias("asset_id"),
        F.col("best_bid").alias("bid"), F.col("best_ask").alias("ask"))
    snapshots, _ = book_inputs(raw)
    started = snapshots.groupBy("asset_id").agg(F.min("sequence").alias("started"))
    held = quotes.join(best_prices(raw, quotes), "sequence").join(started, "asset_id", "left")
    known = F.coalesce(F.col("started") < F.col("sequence"), F.lit(False))

    def counts(quoted: str, book: str, name: str):
        compared = known & F.col(quoted).isNotNull()
        return F.count_if(compared).alias(f"{name}_checked"), F.count_if(compared & ~F.col(quoted).eqNullSafe(F.col(book))).alias(f"{name}_off")

    return held.groupBy("hour_start", "asset_id").agg(F.count("*").alias("quotes"), *counts("bid", "best_bid", "bids"), *counts("ask", "best_ask", "asks"))


def slippage(held: DataFrame, size=1000) -> DataFrame:
    """What an order of ``size`` shares would cost in each book, walking from its best level.

    ``held`` has one book a row: ``hour_start``, ``asset_id``, ``bids`` and ``asks``.
    ``BUY`` takes the asks, ``SELL`` the bids. A side with too little depth fills in
    part; an empty one fills nothing and has no prices.
    """
    if size <= 0:
        raise ValueError("size must be above 0")
    key = ["hour_start", "asset_id", "side"]
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(levels).alias("levels")) for side, levels in (("BUY", "asks"), ("SELL", "bids"))])
    levels = held.select("hour_start", "asset_id", F.inline(sides)).withColumn("level", F.explode_outer("levels")).select(*key, F.col("level.price").alias("price"), F.col("level.size").alias("size"))
    # Nearest first: asks rise and bids fall.
    near = F.when(F.col("side") == "BUY", F.col("price")).otherwise(-F.col("price"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy(*key).orderBy(near).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.lit(size).cast("decimal(18,6)")
    taken = levels.withColumn("taken", F.least(F.col("size"), wanted - before).cast("decimal(18,6)"))
    used = F.col("price").isNotNull() & (F.col("taken") > 0)  # an empty side has one row without a level
    price, shares = F.when(used, F.col("price")), F.when(used, F.col("taken"))
    out = taken.groupBy(*key).agg(
        F.coalesce(F.sum(shares), F.lit(0)).cast("decimal(18,6)").alias("filled"),
        F.coalesce(F.sum(price * shares), F.lit(0)).cast("decimal(38,10)").alias("notional"),
        F.min(price).alias("low"), F.max(price).alias("high"))
    buys = F.col("side") == "BUY"
    return out.select(
        *key, "filled", "notional",
        F.when(F.col("filled") > 0, F.col("notional").cast("double") / F.col("filled").cast("double")).alias("avg_price"),
        F.when(buys, F.col("low")).otherwise(F.col("high")).alias("best_price"),
        F.when(buys, F.col("high")).otherwise(F.col("low")).alias("worst_price"))
