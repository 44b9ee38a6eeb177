"""tickvault: Spark jobs for a prediction-market order-book feed.

The package turns captured feed frames into a validated, sequenced event log,
tracks markets from listing to resolution, publishes hourly typed Parquet
archives with manifests, rebuilds order books from the log and reports on feed
health.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own operators; the ``plans`` package wires them into whole jobs over a
folder of input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
