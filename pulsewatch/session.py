"""Spark session settings the library is tuned for.

On a cluster, pass the cluster's master and let its defaults (executor sizes, the shared
``spark.checkpoint.dir``) apply; the settings below are the ones the queries rely on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Event times carry no zone; keep every date and hour computation in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones, and turn
    # joins into broadcasts only when the runtime size of a side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pulsewatch", shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
