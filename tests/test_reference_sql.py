"""Jobs whose result SQL states exactly, compared with DuckDB over the same tables."""

import pytest

from oracle import duck_rows, same_rows
from tickvault.plans import feed, health, markets, rawlog
from tickvault.sql import ORACLES

JOBS = {
    "lost_sequences": rawlog.lost_sequences,
    "feed_delay": rawlog.feed_delay,
    "trade_summary": rawlog.trade_summary,
    "backlog_pressure": health.backlog_pressure,
    "catalog_scan_health": health.catalog_scan_health,
    "merge_observations": markets.merge_observations,
    "read_frames": feed.read_frames,
    "rebuild_books": rawlog.rebuild_books,
    "top_of_book": rawlog.top_of_book,
    "market_lifecycle_history": rawlog.market_lifecycle_history,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).collect()
    assert same_rows(got, duck_rows(sf001, ORACLES[name]))
