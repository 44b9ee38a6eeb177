from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import duck_rows, same_rows
from tickvault.operators import rawlog
from tickvault.plans import rawlog as jobs
from tickvault.sql import ORACLES

JOBS = {
    "dedup_retries": jobs.dedup_retries,
    "raw_hour_inventory": jobs.raw_hour_inventory,
    "closed_hours": jobs.closed_hours,
    "generation_floor": jobs.generation_floor,
    "scan_raw_hour": jobs.scan_raw_hour,
    "hourly_activity": jobs.hourly_activity,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_match_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).collect()
    want = duck_rows(sf001, ORACLES[name])
    assert same_rows(got, want)


RAW = "timestamp_received long, sequence decimal(20,0), data string"


def raw(spark, rows):
    return spark.createDataFrame([(t, Decimal(s), d) for t, s, d in rows], RAW)


def test_retries_collapse_but_equal_payloads_survive(spark):
    trade = '{"event_type":"last_trade_price","market":"0x00"}'
    df = raw(spark, [(1, 5, trade), (1, 5, trade), (2, 6, trade)])
    assert rawlog.dedup_retries(df).count() == 2


def test_scan_raw_hour_bounds_and_type(spark):
    h = 1772409600000000000
    rows = [(h - 1, 1, '{"event_type":"book"}'), (h, 2, '{"event_type":"book"}'),
            (h + 3_599_999_999_999, 3, '{"event_type":"Book"}'), (h + 3_600_000_000_000, 4, '{"event_type":"book"}')]
    df = raw(spark, rows)
    assert sorted(r.sequence for r in rawlog.scan_raw_hour(df, "2026-03-02T00:00:00Z").collect()) == [2, 3]
    assert [r.sequence for r in rawlog.scan_raw_hour(df, "2026-03-02T00:00:00Z", "book").collect()] == [2]
    with pytest.raises(ValueError):
        rawlog.scan_raw_hour(df, "2026-03-02T00:30:00Z")


def test_generation_floor_orders_generations(spark):
    rows = [(9, 7 * 2**48 + 5, "{}"), (1, 8 * 2**48, "{}")]
    out = rawlog.generation_floor(raw(spark, rows)).first()
    assert (out.observed, out.base, out.next_generation) == (8, 8, 9)
    empty = rawlog.generation_floor(raw(spark, []), floor=3).first()
    assert (empty.observed, empty.base, empty.next_generation) == (0, 3, 4)


def test_closed_hours(spark):
    h = 1772409600000000000
    df = raw(spark, [(h + 10 * 3_600_000_000_000 + 5, 1, "{}")])
    now = "2026-03-02T14:10:00Z"
    got = rawlog.closed_hours(df, now).first().latest_closed
    assert got.isoformat() == "2026-03-02T09:00:00"
    assert rawlog.closed_hours(raw(spark, []), now).first().latest_closed is None


def test_validate_raw_log_entries(spark):
    # Broker entries made up for the test, including malformed ones.
    ok_data = b'  {"event_type":"mystery","x":1}\n'
    cases = [
        ("ok", {"timestamp_received": b"1772409600000000001", "sequence": b"18446744073709551615", "data": ok_data}, True),
        ("neg-time", {"timestamp_received": b"-1", "sequence": b"1", "data": b"{}"}, False),
        ("big-time", {"timestamp_received": b"9223372036854775808", "sequence": b"1", "data": b"{}"}, False),
        ("neg-seq", {"timestamp_received": b"1", "sequence": b"-2", "data": b"{}"}, False),
        ("big-seq", {"timestamp_received": b"1", "sequence": b"18446744073709551616", "data": b"{}"}, False),
        ("missing", {"timestamp_received": b"1", "sequence": b"1"}, False),
        ("extra", {"timestamp_received": b"1", "sequence": b"1", "data": b"{}", "x": b"1"}, False),
        ("array", {"timestamp_received": b"1", "sequence": b"1", "data": b"[{}]"}, False),
        ("truncated", {"timestamp_received": b"1", "sequence": b"1", "data": b'{"a":'}, False),
        ("trailing", {"timestamp_received": b"1", "sequence": b"1", "data": b'{"a":1} x'}, False),
        ("utf8", {"timestamp_received": b"1", "sequence": b"1", "data": b'{"a":"\xff"}'}, False),
    ]
    df = spark.createDataFrame([(i, f) for i, f, _ in cases], "entry_id string, fields map<string,binary>")
    got = {r.entry_id: (r.valid, r.data) for r in rawlog.validate_raw_log(df).collect()}
    for i, _, want in cases:
        assert got[i][0] is want, i
    assert got["ok"][1] == ok_data.decode()


def test_typed_projection_drops_hours_with_bad_ids(spark):
    good_m = "0x" + "1" * 64
    h = 1772409600000000000
    rows = [
        (h + 1, 1, f'{{"event_type":"tick_size_change","market":"{good_m}","asset_id":"5","timestamp":"7","old_tick_size":"0.01","new_tick_size":"x"}}'),
        (h + 2, 2, f'{{"event_type":"tick_size_change","market":"{good_m}","asset_id":"05","timestamp":"7","old_tick_size":"0.01","new_tick_size":"0.001"}}'),
        (h + 3_600_000_000_000, 3, f'{{"event_type":"tick_size_change","market":"{good_m}","asset_id":"0","timestamp":"bad","old_tick_size":"0.01","new_tick_size":"0.001"}}'),
    ]
    from tickvault.operators import typed

    out = typed.project(raw(spark, rows), "tick_size_change").collect()
    assert [int(r.sequence) for r in out] == [3]
    assert bytes(out[0].asset_id) == bytes(32)
    assert out[0].timestamp.year == 1970
    bad = typed.validate_identifiers(raw(spark, rows)).collect()
    assert [(int(r.sequence), r.field) for r in bad] == [(2, "asset_id")]
