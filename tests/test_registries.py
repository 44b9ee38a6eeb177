"""Catalog nulls, manifests with missing fields and registries with repeats, on rows made up for the tests."""

import json
import time

from pyspark.sql import functions as F
from tickvault.plans import markets


def test_bootstrap_has_one_row_per_market(spark, sf01):
    rows = markets.bootstrap_registry(spark, sf01)
    assert rows.count() == rows.select("market").distinct().count()


def test_saved_time_does_not_depend_on_the_machines_zone(spark, sf001, monkeypatch):
    want = markets.coverage_watermark(spark, sf001).select(F.date_format("safe_fetched_at", "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        saved = markets.write_registry_snapshot(spark, sf001).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert saved.fetched_at.startswith(want) and saved.fetched_at.endswith("+00:00")
