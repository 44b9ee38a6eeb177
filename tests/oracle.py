"""Run reference SQL in DuckDB over the same Parquet tables and compare rows."""

import os
from decimal import Decimal

import duckdb

TABLES = ["raw_log", "stream_entries", "frames", "controls", "catalog_pages", "observations",
          "registry_snapshots", "scan_runs", "queue_samples"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_rows, duck) -> bool:
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck), key=repr)
    return a == b
