import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tickvault.operators import archive as ops
from tickvault.operators import rawlog, typed
from tickvault.plans import archive as jobs
from tickvault.sources import archive as layout
from tickvault.sources.tables import load


def test_backfill_round_trip_rerun_and_tamper(spark, sf001):
    root = tempfile.mkdtemp(prefix="archive-")
    raw = load(spark, sf001, "raw_log")
    now = jobs._end_now(raw)
    first = jobs.run_backfill(spark, raw, root, now)
    assert first, "some hours are exported"
    # A rerun with the same clock publishes nothing new.
    assert jobs.run_backfill(spark, raw, root, now) == []
    v = ops.validate_manifests(spark, root).collect()
    assert v and all(r.valid for r in v)
    for r in first:
        folder = os.path.join(root, layout.hour_folder(r["hour_ns"]))
        assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == sorted([f"{t}.parquet" for t in jobs.typed.EVENT_TYPES] + ["manifest.json"])
    # Archived rows equal the typed raw log of the exported hours.
    exported = [r["hour_ns"] for r in first]
    for t in ("price_change", "new_market"):
        got = jobs.read_archive_table(spark, root, t).select("sequence")
        want = jobs.typed.parse_events(jobs.rawlog.dedup_retries(raw)).where(
            F.col("hour_ns").isin(exported) & (F.col("e.event_type") == t)
        ).select("sequence")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Files as written: order inside a file follows the archive keys.
    h = first[0]["hour_ns"]
    pc = spark.read.parquet(os.path.join(root, layout.file_name(h, "price_change"))).collect()
    keys = [(bytes(r.market), bytes(r.asset_id), r.sequence) for r in pc]
    assert keys == sorted(keys)
    # Tampering is detected: a changed file and a broken manifest.
    victim = os.path.join(root, layout.file_name(h, "book"))
    with open(victim, "ab") as f:
        f.write(b"x")
    # Changed outside Hadoop: its local checksum file no longer applies.
    crc = os.path.join(os.path.dirname(victim), ".book.parquet.crc")
    if os.path.exists(crc):
        os.remove(crc)
    bad = [r for r in ops.verify_archive(spark, root).collect() if not r.ok]
    assert [(r.event_type, r.exists, r.size_ok) for r in bad] == [("book", True, False)]
    mpath = os.path.join(root, layout.manifest_name(h))
    doc = json.load(open(mpath))
    doc["row_count"] += 1
    with open(mpath, "w") as f:
        json.dump(doc, f)
    mcrc = os.path.join(os.path.dirname(mpath), ".manifest.json.crc")
    if os.path.exists(mcrc):
        os.remove(mcrc)
    assert [r.reason for r in ops.validate_manifests(spark, root).collect() if not r.valid] == ["row_count is not the sum of files"]
    os.remove(victim)
    assert any(not r.exists for r in ops.verify_archive(spark, root).collect())
    shutil.rmtree(root)


def test_empty_hour_gets_seven_files_and_null_bounds(spark, sf001):
    root = tempfile.mkdtemp(prefix="archive-")
    raw = load(spark, sf001, "raw_log")
    lo = jobs._first_hour(raw)
    empty_hour = lo - 24 * 3_600_000_000_000
    res = jobs.export_hours(spark, raw.limit(0), root, [empty_hour])
    assert res[0]["row_count"] == 0 and res[0]["min_sequence"] is None
    assert len([e for e in res[0]["entries"] if e["row_count"] == 0 and e["byte_size"] > 0]) == 7
    shutil.rmtree(root)


def test_pending_hours_include_empty_hours(spark):
    rows = [(1772409600000000000 + 5, 1, "{}"), (1772409600000000000 + 3 * 3_600_000_000_000, 2, "{}")]
    from decimal import Decimal

    raw = spark.createDataFrame([(t, Decimal(s), d) for t, s, d in rows], "timestamp_received long, sequence decimal(20,0), data string")
    root = tempfile.mkdtemp(prefix="archive-")
    now = 1772409600000000000 + 10 * 3_600_000_000_000
    got = jobs.pending_hour_list(spark, raw, root, now).collect()
    assert len(got) == 3
    shutil.rmtree(root)


def test_verify_archive_without_any_hour_has_no_rows(spark, tmp_path):
    assert ops.verify_archive(spark, str(tmp_path)).count() == 0


def test_retention_drops_only_expired_hours_and_sets_unknown_types_aside(spark, sf001, tmp_path):
    work = str(tmp_path / "work")
    decided = jobs.apply_retention(spark, sf001, dry_run=False, work=work).collect()
    expired = {r.hour_start for r in decided if r.expire}
    left = {r.h for r in rawlog.raw_hour_inventory(spark.read.parquet(f"{work}/raw")).select(F.col("hour_start").alias("h")).collect()}
    assert expired and left == {r.hour_start for r in decided} - expired


@pytest.mark.parametrize("at_once", [1, 8])
def test_backfill_keeps_earlier_hours_when_a_later_one_fails(spark, tmp_path, monkeypatch, at_once):
    hour = 3_600_000_000_000
    trade = {"event_type": "tick_size_change", "market": "0x" + "a" * 64, "asset_id": "1", "timestamp": "0", "old_tick_size": "0.1", "new_tick_size": "0.01"}
    raw = spark.createDataFrame([(h * hour, h, json.dumps(trade)) for h in range(1, 5)], "timestamp_received long, sequence long, data string")
    raw = raw.withColumn("sequence", F.col("sequence").cast("decimal(20,0)"))
    root, write = str(tmp_path / "archive"), layout.write_typed_hours

    def fail_at_three(session, tables, hours, path):  # made up: storage that fails once
        if 3 * hour in hours:
            raise OSError("no space")
        return write(session, tables, hours, path)

    monkeypatch.setattr(jobs, "HOURS_AT_ONCE", at_once)
    monkeypatch.setattr(layout, "write_typed_hours", fail_at_three)
    with pytest.raises(OSError):
        jobs.run_backfill(spark, raw, root, 6 * hour)
    monkeypatch.setattr(layout, "write_typed_hours", write)
    assert [r["hour_ns"] // hour for r in jobs.run_backfill(spark, raw, root, 6 * hour)] == [3]


def test_generation_is_recovered_from_manifests_or_not_at_all(spark, sf001):
    hour, first = 3_600_000_000_000, load(spark, sf001, "raw_log").agg(F.min("timestamp_received")).first()[0]
    raw, root = load(spark, sf001, "raw_log").where(F.col("timestamp_received") < first + 2 * hour), tempfile.mkdtemp(prefix="archive-")
    jobs.run_backfill(spark, raw, root, first + 3 * hour)
    found = jobs.recover_generation(spark, sf001, root).first()
    archived = jobs.read_archive_table(spark, root, "price_change").agg(F.max("sequence")).first()[0]
    assert found.next_generation == found.base + 1 > int(archived) >> 48 and found.archived_hours > 0
    assert jobs.recover_generation(spark, sf001, root, floor=500).first().next_generation == 501
    assert jobs.recover_generation(spark, sf001, tempfile.mkdtemp(prefix="archive-")).first().max_sequence is None
    folder = layout.manifest_hours_ns(spark, root).first().folder
    with open(os.path.join(root, folder, "manifest.json"), "w") as f:
        f.write('{"hour_utc": "20')  # damaged on purpose
    os.remove(os.path.join(root, folder, ".manifest.json.crc")) if os.path.exists(os.path.join(root, folder, ".manifest.json.crc")) else None
    with pytest.raises(ValueError, match="manifest of"):
        jobs.recover_generation(spark, sf001, root)


def test_export_sets_leftovers_aside_and_listing_stops_where_a_file_is_gone(spark, tmp_path):
    hour, root = 3_600_000_000_000, str(tmp_path / "archive")
    raw = spark.createDataFrame([(h * hour, "{}") for h in range(1, 5)], "timestamp_received long, data string").selectExpr(
        "timestamp_received", "cast(timestamp_received as decimal(20,0)) sequence", "data")
    left = tmp_path / "archive" / layout.file_name(hour, "book")
    left.parent.mkdir(parents=True)
    left.write_bytes(b"unfinished")  # made up: what a stopped run left
    assert [r["hour_ns"] // hour for r in jobs.run_backfill(spark, raw, root, 4 * hour)] == [1, 2, 3]
    assert [p.read_bytes() for p in (tmp_path / "archive" / "_replaced").rglob("book.parquet")] == [b"unfinished"]
    assert all(r.ok for r in ops.verify_archive(spark, root).collect())
    os.remove(tmp_path / "archive" / layout.file_name(2 * hour, "book"))
    assert jobs.first_invalid_manifest_ns(spark, root) == 2 * hour
    assert jobs.pending_hour_list(spark, raw, root, 9 * hour).count() == 0


def test_rows_that_break_the_contract_are_not_written(spark):
    row = "bigint(1) timestamp_received, cast({} as decimal(20,0)) sequence, timestamp_seconds(0) timestamp, x'aa' market, x'01' asset_id, 0.1 old_tick_size, {} new_tick_size"
    assert typed.contract_rows(spark.range(1).selectExpr(*row.format(7, 0.01).split(", ")), "tick_size_change").first().sequence == 7
    with pytest.raises(Exception, match="tick_size_change: null new_tick_size"):
        typed.contract_rows(spark.range(1).selectExpr(*row.format(7, "null").split(", ")), "tick_size_change").collect()


def test_round_trip_counts_lost_and_added_rows_by_sequence_alone(spark, monkeypatch, capsys):
    def log(*rows):
        data = '{"event_type":"price_change","market":"0x' + "a" * 64 + '","asset_id":"7","price":"0.5","size":"1","side":"BUY"}'
        return spark.createDataFrame([(hour * jobs.NS_PER_HOUR, sequence, data) for hour, sequence in rows], "timestamp_received long, sequence long, data string").withColumn(
            "sequence", F.col("sequence").cast("decimal(20,0)"))

    raw, root = log((0, 1), (0, 2), (0, 2), (1, 3)), tempfile.mkdtemp(prefix="archive-")
    jobs.run_backfill(spark, raw, root, jobs._end_now(raw))
    monkeypatch.setattr(jobs, "backfilled_root", lambda *_: (log((0, 1), (0, 4), (0, 4), (1, 3)), root))
    found = jobs.archive_round_trip(spark, "")
    assert {r.event_type: r[1:] for r in found.collect()} == {t: (2, 2, 1, 1) if t == "price_change" else (0, 0, 0, 0) for t in jobs.typed.EVENT_TYPES}
    found.explain()
    assert "hashpartitioning(event_type" in capsys.readouterr().out
