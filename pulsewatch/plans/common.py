"""Shared loading for the runnable queries."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.operators.activity import activity_union
from pulsewatch.sources.logs import read_feed_actions, read_message_actions


def load_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs read with their declared schemas and stacked with a ``service`` tag."""
    return activity_union(read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps of one job at the same time and return their results in order.

    Spark accepts jobs from several driver threads; small independent jobs (a three-day
    aggregate next to a history scan, two writes to different tables) then share the
    executors instead of waiting for each other's scheduling gaps. An error in any step is
    raised here.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
