"""Session helpers: a configured SparkSession and the shared work folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def event_session(master: str | None = None, app_name: str = "eventlens", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the operators assume.

    Times are handled as epoch milliseconds and UTC instants, so the session time zone is pinned to UTC;
    adaptive execution re-plans joins and coalesces small shuffles at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job; never reused, never cleared."""
    return f"{shared_dir(spark)}/eventlens-{name}-{uuid.uuid4().hex[:12]}"


def default_buckets(spark: SparkSession) -> int:
    """How many ordered buckets a scan splits its rows into: one per shuffle partition by default."""
    value = spark.conf.get("spark.eventlens.scanBuckets", None)
    if value:
        return max(1, int(value))
    parts = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(parts))
    except ValueError:
        return 200
