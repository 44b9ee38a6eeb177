import json

from tickvault.operators import feed

FRAMES = "arrival long, conn_id int, timestamp_received long, text string"
CONTROLS = "arrival long, conn_id int, timestamp_received long, kind string, market string, asset_id string, listener boolean"
M = "0x" + "b" * 64


def msg(kind, **kw):
    return {"event_type": kind, "market": M, "timestamp": "1", **kw}


def tick(asset):
    return msg("tick_size_change", asset_id=asset, old_tick_size="0.01", new_tick_size="0.001")


def events(spark, frames):
    df = spark.createDataFrame(frames, FRAMES)
    return feed.normalize_events(feed.parse_frames(feed.read_frames(df)))


def test_array_frame_keeps_good_messages_only(spark):
    text = json.dumps([tick("5"), msg("mystery", asset_id="5"), tick("5"), msg("book", asset_id="5", bids=[], asks=[{"price": 1, "size": "1"}])])
    rows = [(1, 0, 10, "  " + text + "\n"), (2, 0, 11, "PONG"), (3, 0, 12, " \t"), (4, 0, 13, '{"event_type":')]
    got = events(spark, rows).select("arrival", "message_pos", "event_type").collect()
    assert sorted((r.arrival, r.message_pos) for r in got) == [(1, 0), (1, 2)]


def test_price_change_fans_out_and_keeps_text(spark):
    pc = msg("price_change", price_changes=[
        {"asset_id": "5", "price": "0.40", "size": "10", "side": "BUY"},
        {"asset_id": "6", "price": "0.50", "size": "0", "side": "SELL", "best_bid": "0.1"},
    ])
    bad = msg("price_change", price_changes=[{"asset_id": "5", "price": "", "size": "1", "side": "BUY"}])
    got = events(spark, [(1, 0, 10, json.dumps(pc)), (2, 0, 11, json.dumps(bad))]).collect()
    assert [(r.child_pos, r.asset_id, r.price) for r in sorted(got, key=lambda r: r.child_pos)] == [(0, "5", "0.40"), (1, "6", "0.50")]


def test_subscription_and_gate(spark):
    book_empty = msg("book", asset_id="5", bids=[], asks=[])
    delta = msg("price_change", price_changes=[{"asset_id": "5", "price": "0.4", "size": "1", "side": "BUY"}])
    frames = [
        (10, 0, 10, json.dumps(delta)),
        (20, 0, 20, json.dumps(book_empty)),
        (30, 0, 30, json.dumps(delta)),
        (50, 0, 50, json.dumps(delta)),
        (60, 0, 60, json.dumps(tick("5"))),
        (70, 0, 70, json.dumps(tick("9"))),
    ]
    controls = [
        (1, 0, 1, "connect", None, None, True),
        (2, 0, 2, "subscribe", M, "5", None),
        (3, 0, 3, "subscribe", M, "5", None),
        (40, 0, 40, "disconnect", None, None, None),
        (41, 0, 41, "connect", None, None, True),
    ]
    ctl = spark.createDataFrame(controls, CONTROLS)
    ev = events(spark, frames)
    subscribed = feed.filter_subscribed(ev, ctl)
    assert sorted(r.arrival for r in subscribed.collect()) == [10, 20, 30, 50, 60]
    kept = feed.gate_deltas(subscribed, ctl)
    assert sorted(r.arrival for r in kept.collect()) == [20, 30, 60]


def test_sequences_are_dense_in_arrival_order(spark):
    frames = [(5, 0, 5, json.dumps([tick("1"), msg("mystery"), tick("1")])), (2, 0, 2, json.dumps(tick("1")))]
    ev = events(spark, frames)
    got = feed.assign_sequence(ev, generation=7).select("arrival", "message_pos", "sequence").collect()
    base = 7 * 2**48
    assert sorted((r.arrival, r.message_pos, int(r.sequence)) for r in got) == [(2, 0, base), (5, 0, base + 1), (5, 2, base + 2)]
    raw = feed.to_raw_log(feed.assign_sequence(ev, generation=7)).collect()
    assert all(json.loads(r.data)["new_tick_size"] == "0.001" for r in raw)


def test_lifecycle_events_need_entitled_sockets(spark):
    listing = msg("new_market", id="1", assets_ids=["5", "6"], outcomes=["Yes", "No"])
    resolved = msg("market_resolved", id="1", assets_ids=["5", "6"])
    frames = [(10, 0, 10, json.dumps(listing)), (11, 1, 11, json.dumps(listing)),
              (12, 1, 12, json.dumps(resolved)), (13, 0, 13, json.dumps(resolved))]
    controls = [(1, 0, 1, "connect", None, None, True), (2, 1, 2, "connect", None, None, False),
                (3, 0, 3, "subscribe", M, "5", None)]
    kept = feed.filter_authoritative_lifecycle(events(spark, frames), spark.createDataFrame(controls, CONTROLS))
    assert sorted((r.arrival, r.event_type) for r in kept.collect()) == [(10, "new_market"), (13, "market_resolved")]


def test_undeclared_fields_may_hold_anything(spark):
    # Made-up messages with fields that no event type declares.
    odd = {"price": "0.4", "size": "1", "notes": [{"deep": {"er": [[1], {"x": None}]}}]}
    good = [
        msg("book", asset_id="5", bids=[odd, {"price": "0.3", "size": "2"}], asks=[], extra={"bids": [1, [2]]}),
        msg("price_change", price_changes=[{"asset_id": "5", "side": "BUY", **odd}], price={"not": "read"}),
        msg("new_market", id="1", assets_ids=["5"], event={"id": 7}),
    ]
    got = events(spark, [(1, 0, 10, json.dumps(good))]).collect()
    assert sorted((r.message_pos, r.event_type) for r in got) == [(0, "book"), (1, "price_change"), (2, "new_market")]
    assert [(x.price, x.size) for r in got for x in r.bids or []] == [("0.4", "1"), ("0.3", "2")]


def test_wrong_elements_reject_their_message(spark):
    # Made-up messages, each with one element of the wrong type.
    entry = {"asset_id": "5", "price": "0.4", "size": "1", "side": "BUY"}
    bad = [
        msg("price_change", price_changes=[None]),
        msg("price_change", price_changes=[entry, {**entry, "price": 0.4}]),
        msg("price_change", price_changes=[{**entry, "best_bid": ""}]),
        msg("book", asset_id="5", bids=[{"price": "0.4"}], asks=[]),
        msg("book", asset_id="5", bids=None, asks=[]),
        msg("new_market", id="1", assets_ids=[5, 6]),
        msg("new_market", id="1", assets_ids=None),
        msg("market_resolved", id="1", assets_ids=["5", None]),
        msg("best_bid_ask", asset_id="5", spread=0.1),
        tick("5") | {"timestamp": 1},
        "text", 5, None, [tick("5")],
    ]
    fine = [msg("best_bid_ask", asset_id="5", spread=None), msg("price_change", price_changes=[{**entry, "best_bid": None}])]
    got = events(spark, [(1, 0, 10, json.dumps(bad + fine))]).collect()
    assert sorted(r.message_pos for r in got) == [len(bad), len(bad) + 1]


def test_listing_passes_only_events_of_its_market(spark):
    other, listing = tick("9") | {"market": "other"}, msg("new_market", id="1", assets_ids=["5", "6"])
    frames = [(1, 0, 1, json.dumps([other, tick("5"), other, listing, tick("6")])), (2, 0, 2, json.dumps([other, listing]))]
    got = feed.assign_sequence(events(spark, frames), generation=0).orderBy("sequence").collect()
    assert [(r.arrival, r.message_pos) for r in got] == [(1, 0), (1, 3), (1, 1), (1, 2), (1, 4), (2, 0), (2, 1)]
