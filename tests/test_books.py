import json
import re
from decimal import Decimal, ROUND_DOWN

import duckdb
import pytest

from tickvault.operators import books
from tickvault.operators.ordered import carry_value
from tickvault.plans import rawlog

MARKET = re.compile(r"^0[xX][0-9a-fA-F]{64}$")
ASSET = re.compile(r"^(0|[1-9][0-9]{0,77})$")
RAW = "timestamp_received long, sequence decimal(20,0), data string"


def dec(text, places):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal(0)
    v = Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_DOWN)
    limit = Decimal(10) ** (9 - 4 if places == 4 else 18 - 6)
    return v if abs(v) < limit else Decimal(0)


def replay(rows, cut=None):
    """Sequential order-book replay of (sequence, payload) rows, one per sequence."""
    book = {}
    for seq, data in sorted(rows):
        if cut is not None and seq > cut:
            break
        e = json.loads(data)
        if e.get("event_type") not in ("book", "price_change"):
            continue
        if not MARKET.match(e.get("market") or "") or not ASSET.match(e.get("asset_id") or ""):
            continue
        if int(e["asset_id"]) >= 2**256:
            continue
        a = e["asset_id"]
        if e["event_type"] == "book":
            levels = {}
            for side, key in (("BUY", "bids"), ("SELL", "asks")):
                for p, s in e.get(key) or []:
                    levels[(side, dec(p, 4))] = dec(s, 6)
            book[a] = levels
        elif a in book and e.get("side") in ("BUY", "SELL"):
            book[a][(e["side"], dec(e.get("price"), 4))] = dec(e.get("size"), 6)
    return {(a, s, p): v for a, lv in book.items() for (s, p), v in lv.items() if v > 0}


def raw_rows(folder):
    return duckdb.sql(f"SELECT DISTINCT ON (sequence) sequence, data FROM '{folder}/raw_log.parquet'").fetchall()


def test_rebuild_books_matches_sequential_replay(spark, sf001):
    raw = spark.read.schema(RAW).parquet(f"{sf001}/raw_log.parquet")
    got = {(r.asset_id, r.side, r.price): r.size for r in books.rebuild_books(raw).collect()}
    assert got == replay([(int(s), d) for s, d in raw_rows(sf001)])


def test_replay_levels_slices_equal_rebuild(spark, sf001):
    raw = spark.read.schema(RAW).parquet(f"{sf001}/raw_log.parquet")
    states = books.replay_levels(raw).collect()
    rows = [(int(s), d) for s, d in raw_rows(sf001)]
    seqs = sorted(s for s, _ in rows)
    for cut in [seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[-1]]:
        live = {
            (r.asset_id, r.side, r.price): r.size
            for r in states
            if r.from_sequence <= cut and (r.to_sequence is None or cut < r.to_sequence)
        }
        assert live == replay(rows, cut)


def payload(seq, kind, asset, **kw):
    e = {"event_type": kind, "market": "0x" + "a" * 64, "timestamp": "1", "asset_id": asset, **kw}
    return (seq, Decimal(seq), json.dumps(e))


def test_empty_snapshot_clears_and_deleted_level_returns(spark):
    rows = [
        payload(1, "price_change", "7", price="0.5", size="3", side="BUY"),
        payload(2, "book", "7", bids=[["0.40", "1"], ["0.40", "2"]], asks=[["0.60", "5"]]),
        payload(3, "price_change", "7", price="0.60", size="0", side="SELL"),
        payload(4, "price_change", "7", price="0.60", size="4", side="SELL"),
        payload(5, "price_change", "7", price="0.30", size="1", side="buy"),
        payload(6, "book", "8", bids=[["0.1", "1"]], asks=[]),
        payload(7, "book", "8", bids=[], asks=[]),
        payload(8, "price_change", "8", price="0.2", size="1", side="BUY"),
    ]
    df = spark.createDataFrame(rows, RAW)
    got = sorted((r.asset_id, r.side, str(r.price), str(r.size)) for r in books.rebuild_books(df).collect())
    assert got == [("7", "BUY", "0.4000", "2.000000"), ("7", "SELL", "0.6000", "4.000000"), ("8", "BUY", "0.2000", "1.000000")]
    top = {r.asset_id: r for r in books.top_of_book(df).collect()}
    assert str(top["7"].spread) == "0.2000"
    at3 = sorted((r.asset_id, r.side) for r in books.rebuild_books(df, as_of=3).collect())
    assert at3 == [("7", "BUY")]


@pytest.fixture
def many_ranges(spark):
    """Small tables are dealt over several ranges too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def trades_by_hand(rows):
    """Best prices at every trade, from one sequential replay."""
    book, out = {}, {}
    for seq, data in sorted(rows):
        e = json.loads(data)
        asset = e.get("asset_id") or ""
        if not MARKET.match(e.get("market") or "") or not ASSET.match(asset) or int(asset) >= 2**256:
            continue
        if e["event_type"] == "book":
            book[asset] = {(side, dec(p, 4)): dec(s, 6) for side, key in (("BUY", "bids"), ("SELL", "asks")) for p, s in e.get(key) or []}
        elif e["event_type"] == "price_change" and asset in book and e.get("side") in ("BUY", "SELL"):
            book[asset][e["side"], dec(e.get("price"), 4)] = dec(e.get("size"), 6)
        elif e["event_type"] == "last_trade_price":
            live = [key for key, size in book.get(asset, {}).items() if size > 0]
            out[seq] = max((p for s, p in live if s == "BUY"), default=None), min((p for s, p in live if s == "SELL"), default=None)
    return out


def test_trade_costs_match_sequential_replay(spark, sf01, many_ranges):
    raw = spark.read.schema(RAW).parquet(f"{sf01}/raw_log.parquet")
    got = books.trade_execution_costs(raw).collect()
    assert {int(r.sequence): (r.best_bid, r.best_ask) for r in got} == trades_by_hand([(int(s), d) for s, d in raw_rows(sf01)])
    for r in got:
        if r.best_bid is None or r.best_ask is None:
            assert r.mid is None and r.cost is None
        elif r.side in ("BUY", "SELL"):
            assert r.mid == (r.best_bid + r.best_ask) / 2 and r.cost == (r.price - r.mid) * (1 if r.side == "BUY" else -1)


def test_books_at_hour_starts_equal_rebuilt_books(spark, sf001, many_ranges):
    found = rawlog.snapshot_levels_at_hour_start(spark, sf001).collect()
    rows = [(int(s), d) for s, d in raw_rows(sf001)]
    cuts = sorted({r.first_sequence for r in found})
    assert len(cuts) > 20
    for cut in [cuts[0], cuts[len(cuts) // 2], cuts[-1]]:
        here = [r for r in found if r.first_sequence == cut]
        levels = {(r.asset_id, side, x.price): x.size for r in here for side, side_levels in (("BUY", r.bids), ("SELL", r.asks)) for x in side_levels}
        assert levels == replay(rows, int(cut))
        assert all([x.price for x in r.bids] == sorted((x.price for x in r.bids), reverse=True) for r in here)


def test_books_at_keeps_assets_without_depth(spark):
    rows = [payload(2, "book", "7", bids=[["0.4", "1"]], asks=[]), payload(4, "book", "7", bids=[], asks=[]), payload(6, "price_change", "7", price="0.6", size="3", side="SELL")]
    got = books.books_at(spark.createDataFrame(rows, RAW), [1, 2, 3, 4, 5, 9]).collect()
    assert sorted((r.cut, r.segment, len(r.bids), len(r.asks)) for r in got) == [(2, 2, 1, 0), (3, 2, 1, 0), (4, 4, 0, 0), (5, 4, 0, 0), (9, 4, 0, 1)]


def test_looking_ahead_reads_a_busy_key_once(spark, many_ranges, capsys):
    rows = spark.range(1000).selectExpr("0 as key", "id", "if(id % 7 = 0, id, null) as mark")
    found = carry_value(rows, ["key"], "id", rows.mark, "next", direction="next")
    assert {r.id: r.next for r in found.collect()} == {i: (i // 7 + 1) * 7 if i < 994 else None for i in range(1000)}
    found.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_repeated_price_in_a_snapshot_holds_its_last_size(spark):
    rows = [payload(2, "book", "7", bids=[["0.4", "1"], ["0.4", "2"], ["0.3", "5"], ["0.3", "0"]], asks=[["0.4", "6"]]), payload(3, "price_change", "7", price="0.4", size="0", side="BUY")]
    rows += [rows[0], payload(5, "book", "7", bids=[], asks=[])]
    got = books.replay_levels(spark.createDataFrame(rows, RAW)).collect()
    assert sorted((r.side, r.size, r.from_sequence, r.to_sequence) for r in got) == [("BUY", 2, 2, 3), ("SELL", 6, 2, 5)]


def test_slippage_walks_levels_from_the_best(spark):
    # Made-up books: one deep on both sides, one with a thin bid and no asks.
    level = "array<struct<price:decimal(9,4),size:decimal(18,6)>>"
    d = Decimal
    rows = [(1, "5", [(d("0.3"), d(10)), (d("0.4"), d(5))], [(d("0.6"), d(4)), (d("0.5"), d(3))]), (1, "6", [(d("0.2"), d(1))], [])]
    held = spark.createDataFrame(rows, f"hour_start int, asset_id string, bids {level}, asks {level}")
    got = {(r.asset_id, r.side): r[3:] for r in books.slippage(held, 6).collect()}
    assert got[("5", "BUY")] == (d(6), d("3.3"), pytest.approx(0.55), d("0.5"), d("0.6"))
    assert got[("5", "SELL")] == (d(6), d("2.3"), pytest.approx(2.3 / 6), d("0.4"), d("0.3"))
    assert got[("6", "SELL")] == (d(1), d("0.2"), pytest.approx(0.2), d("0.2"), d("0.2"))
    assert got[("6", "BUY")] == (0, 0, None, None, None)


def test_quotes_are_compared_with_the_book_at_their_sequence(spark):
    quote = {"best_bid": "0.40", "best_ask": "0.6"}
    rows = [
        payload(1, "best_bid_ask", "5", **quote),
        payload(2, "book", "5", bids=[["0.4", "1"]], asks=[]),
        payload(3, "best_bid_ask", "5", **quote),
        payload(4, "price_change", "5", side="SELL", price="0.6", size="2"),
        payload(5, "best_bid_ask", "5", **quote),
        payload(6, "price_change", "5", side="BUY", price="0.4", size="0"),
        payload(7, "best_bid_ask", "5", best_bid="0.4"),
    ]
    (r,) = books.check_books_against_quotes(spark.createDataFrame(rows, RAW)).collect()
    assert r[1:] == ("5", 4, 3, 1, 2, 1)
