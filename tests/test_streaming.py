import shutil
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickvault.plans import feed as feed_jobs
from tickvault.plans import rawlog as rawlog_jobs
from tickvault.plans import streams
from tickvault.streaming import jobs


def test_stream_gate_equals_batch_gate(spark, sf001):
    batch = {tuple(r) for r in feed_jobs.gate_deltas(spark, sf001).collect()}
    stream = {tuple(r) for r in streams.stream_gate_deltas(spark, sf001).select(
        "arrival", "message_pos", "child_pos", "conn_id", "event_type", "asset_id").collect()}
    assert batch == stream and batch


def test_stream_dedup_equals_batch_dedup(spark, sf001):
    batch = sorted(tuple(r) for r in rawlog_jobs.dedup_retries(spark, sf001).collect())
    stream = sorted(tuple(r) for r in streams.stream_dedup_retries(spark, sf001, delay_hours=1000).collect())
    assert batch == stream


def test_stream_raw_log_keeps_valid_entries_once(spark, sf001):
    out = streams.stream_raw_log(spark, sf001).collect()
    checked = rawlog_jobs.validate_raw_log(spark, sf001).collect()
    valid_ids = {r.entry_id for r in checked if r.valid}
    assert len(out) <= len(valid_ids) and out
    assert len({r.sequence for r in out}) == len(out)


def test_stream_dedup_keeps_late_rows_and_goes_on_after_a_stop(spark, tmp_path):
    hour = 3_600_000_000_000
    source, out, ckpt = (str(tmp_path / x) for x in ("source", "out", "ckpt"))
    schema = "timestamp_received long, sequence decimal(20,0), data string"

    def run(*rows):  # each call adds a file and runs the stream from its checkpoint
        spark.createDataFrame([(h * hour, Decimal(s), "{}") for h, s in rows], schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        jobs.stream_dedup_retries(stream, out, ckpt).trigger(availableNow=True).start().awaitTermination()
        return sorted(int(r.sequence) for r in spark.read.parquet(out).collect())

    assert run((1, 1), (9, 2), (9, 2)) == [1, 2]
    assert run((2, 3), (9, 2)) == [1, 2, 3]  # 3 is seven hours late, 2 a retry across batches
    assert run((9, 4), (9, 2)) == [1, 2, 3, 4]


def in_parts(spark, rows, folder, name, cuts, order="arrival"):
    """A table's rows as files that a stream can be given one after another."""
    bounds = [None, *cuts, None]
    paths = []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        part = rows
        part = part if low is None else part.where(F.col(order) >= low)
        part = part if high is None else part.where(F.col(order) < high)
        made = str(folder / f"made-{name}-{i}")
        part.coalesce(1).write.parquet(made)
        paths.append(next(p for p in Path(made).iterdir() if p.name.endswith(".parquet")))
    return paths


def give(folder, part, name):
    """Let the next run of a stream find one more file of a table."""
    target = folder / f"day-{time.time_ns()}"
    target.mkdir(parents=True)
    shutil.copy(part, target / f"{name}.parquet")


def test_gate_goes_on_after_a_stop(spark, sf001, tmp_path):
    frames, controls = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("frames", "controls"))
    cuts = frames.approxQuantile("arrival", [0.3, 0.6], 0)
    parts = zip(in_parts(spark, frames, tmp_path, "frames", cuts), in_parts(spark, controls, tmp_path, "controls", cuts), strict=True)
    source, work = tmp_path / "in", str(tmp_path / "work")
    for frame_file, control_file in parts:
        give(source, frame_file, "frames")
        give(source, control_file, "controls")
        out = streams.stream_gate_deltas(spark, f"{source}/*", work=work)
    names = ["arrival", "message_pos", "child_pos", "conn_id", "event_type", "asset_id"]
    assert sorted(map(tuple, out.select(names).collect())) == sorted(map(tuple, feed_jobs.gate_deltas(spark, sf001).select(names).collect()))


def test_a_disconnect_reaches_assets_subscribed_in_earlier_batches(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / x) for x in ("source", "out", "ckpt"))
    schema = "conn_id int, asset_id string, arrival long, message_pos int, child_pos int, kind string"

    def run(*rows):
        table = [(1, asset, arrival, 0, 0, kind) for arrival, kind, asset in rows]
        spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        events = stream.withColumn("event_type", F.col("kind"))
        jobs.run_to_parquet(jobs.gate_stream(events, stream), out, ckpt, spark)
        return sorted(r.arrival for r in spark.read.parquet(out).collect())

    assert run((1, "price_change", "x")) == []
    assert run((2, "subscribe", "x"), (3, "book", "x"), (4, "price_change", "x")) == [3, 4]
    assert run((5, "disconnect", None), (6, "price_change", "x"), (7, "last_trade_price", "x")) == [3, 4, 7]
    assert run((8, "book", "x"), (9, "price_change", "x"), (1, "price_change", "x")) == [3, 4, 7, 8, 9]


def observed(spark, folder, rows):
    table = [(i, 0, source, kind, market, assets, ["Yes", "No"]) for i, source, kind, market, assets in rows]
    schema = "arrival long, position int, source string, kind string, market string, assets_ids array<string>, outcomes array<string>"
    spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(f"{folder}/source")
    stream = spark.readStream.schema(schema).parquet(f"{folder}/source")
    jobs.stream_admit_lifecycle(stream, f"{folder}/out", f"{folder}/ckpt").trigger(availableNow=True).start().awaitTermination()


def test_markets_that_share_an_asset_fail_across_batches(spark, tmp_path):
    observed(spark, tmp_path, [(1, "feed", "new_market", "m1", ["1", "2"]), (2, "bootstrap", "new_market", "m2", ["3", "4"])])
    observed(spark, tmp_path, [(3, "feed", "market_resolved", "m1", []), (4, "feed", "new_market", "m3", ["2", "5"])])
    with pytest.raises(Exception, match="asset 4 is owned by two active markets"):
        observed(spark, tmp_path, [(5, "feed", "new_market", "m4", ["4", "6"])])


def test_quiet_hours_are_published_after_minute_five(spark, tmp_path):
    hour, minute = 3_600_000_000_000, 60_000_000_000
    data = '{"event_type":"unknown"}'
    folder, work = tmp_path / "tables", str(tmp_path / "work")
    rows = spark.createDataFrame([(10 * hour + 1, Decimal(1), data), (11 * hour + 1, Decimal(2), data)], "timestamp_received long, sequence decimal(20,0), data string")
    give(folder, in_parts(spark, rows, tmp_path, "raw_log", [])[0], "raw_log")

    def hours(now):
        return streams.stream_export(spark, f"{folder}/*", clock=lambda: now, work=work).count()

    assert hours(11 * hour + 4 * minute) == 0
    assert hours(11 * hour + 6 * minute) == 1  # no new input since the last run
    assert hours(12 * hour + 4 * minute) == 1


def test_raw_log_goes_on_after_a_stop(spark, sf001, tmp_path):
    entries = spark.read.parquet(f"{sf001}/stream_entries.parquet").withColumn("n", F.crc32("entry_id") % 3)
    source, work = tmp_path / "in", str(tmp_path / "work")
    for part in in_parts(spark, entries, tmp_path, "stream_entries", [1, 2], "n"):
        give(source, part, "stream_entries")
        out = streams.stream_raw_log(spark, f"{source}/*", work=work)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, streams.stream_raw_log(spark, sf001).collect()))
