"""Market events that the log lost and the catalog still shows."""

import json

from pyspark.sql import functions as F
from tickvault.plans import markets
from tickvault.sources.tables import load


def market(n, closed=False, **more):
    """A made-up catalog entry."""
    return {"id": str(n), "conditionId": "0x" + f"{n:064X}", "question": "q", "slug": "s", "active": True, "closed": closed,
            "umaResolutionStatus": "resolved" if closed else "", "clobTokenIds": ["1", "2"], "outcomes": ["Yes", "No"],
            "outcomePrices": ["1", "0"] if closed else ["0.5", "0.5"], "createdAt": "2026-03-02T00:00:00Z", "closedTime": "2026-03-03T00:00:00Z", **more}


def test_a_second_run_adds_nothing(spark, sf001, tmp_path):
    additions, folder = str(tmp_path / "additions"), str(tmp_path)
    # The log without its market events, as if they had been lost.
    kept = load(spark, sf001, "raw_log").where("not data like '%new_market%' and not data like '%market_resolved%'")
    kept.write.parquet(f"{folder}/raw_log.parquet")
    load(spark, sf001, "catalog_pages").write.parquet(f"{folder}/catalog_pages.parquet")
    first = markets.recover_lifecycle_events(spark, folder, additions).collect()
    assert first and spark.read.parquet(additions).count() == len(first) == len({r.sequence for r in first})
    assert min(r.sequence for r in first) > kept.agg(F.max("sequence")).first()[0]
    assert markets.recover_lifecycle_events(spark, folder, additions).count() == 0
    assert spark.read.parquet(additions).count() == len(first)
