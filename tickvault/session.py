"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All hour boundaries and folder names are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune(spark: SparkSession) -> None:
    """Runtime settings every job relies on: adaptive execution and skew splits."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or cut lineage put them here.  When the
    setting is absent on a local master (tests, a laptop) a fresh local folder
    is taken and recorded; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        path = tempfile.mkdtemp(prefix="tickvault-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
