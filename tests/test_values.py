import random

from pyspark.sql import functions as F

from tickvault.functions.values import (
    MAX_ASSET_ID,
    asset_from_bytes,
    asset_to_bytes,
    hour_start_ns,
    parse_decimal,
    source_time,
    valid_market,
)


def test_asset_ids_round_trip_exactly(spark):
    rng = random.Random(7)
    values = ["0", "1", "4294967295", "4294967296", "1000000000", MAX_ASSET_ID]
    values += [str(rng.getrandbits(rng.choice([8, 33, 64, 128, 255, 256]))) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    rows = df.select("a", asset_to_bytes("a").alias("b")).select("a", "b", asset_from_bytes("b").alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == int(r.a).to_bytes(32, "big")
        assert r.back == r.a


def test_invalid_asset_ids_are_rejected(spark):
    bad = [str(2**256), "01", "", "-1", "1.0", " 1", "12a"]
    df = spark.createDataFrame([(v,) for v in bad], "a string")
    assert all(r.b is None for r in df.select(asset_to_bytes("a").alias("b")).collect())


def test_market_forms(spark):
    good = "0x" + "ab" * 32
    rows = [(good,), ("0X" + "AB" * 32,), (good[:-1],), ("0x" + "g" * 64,), (None,)]
    got = [r.ok for r in spark.createDataFrame(rows, "m string").select(valid_market("m").alias("ok")).collect()]
    assert got == [True, True, False, False, False]


def test_decimals_truncate_and_reject(spark):
    cases = {"0.40": "0.4000", "1.23456": "1.2345", "-0.5": "-0.5000", "99999.99999": "99999.9999",
             "": None, "abc": None, "1e-2": None, "100000": None, "1.": None, ".5": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (None if r.d is None else str(r.d)) for r in df.select("s", parse_decimal("s", 9, 4).alias("d")).collect()}
    assert got == cases


def test_hour_boundaries_are_exact(spark):
    h = 1772409600000000000
    df = spark.createDataFrame([(h - 1,), (h,), (h + 3_599_999_999_999,)], "ns long")
    got = [r.h for r in df.select(hour_start_ns("ns").alias("h")).collect()]
    assert got == [h - 3_600_000_000_000, h, h]


def test_bad_source_time_is_the_epoch(spark):
    df = spark.createDataFrame([("1772409600123",), ("abc",), ("",)], "t string")
    got = [r.ms for r in df.select(F.unix_millis(source_time("t")).alias("ms")).collect()]
    assert got == [1772409600123, 0, 0]
