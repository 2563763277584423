"""Shared fixtures: one local Spark session and the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from pulsewatch.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulsewatch-tests-")
    session = build_session("local[4]", app_name="pulsewatch-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="pulsewatch-run-")


def normalise(value):
    """Comparable form of a result cell (floats to 9 significant decimals)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (date, datetime, str)):
        return value
    return value


def as_multiset(rows) -> list:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


FEED_DEFAULTS = {
    "user_id": 1, "post_id": 1, "action": "view", "time": None, "source": "ads", "os": "iOS",
    "country": "XX", "city": "Town", "age": 30, "exp_group": 1, "ingested_at": None,
}
MSG_DEFAULTS = {
    "user_id": 1, "receiver_id": 2, "time": None, "source": "ads", "os": "iOS",
    "country": "XX", "city": "Town", "age": 30, "exp_group": 1, "ingested_at": None,
}
RULES = [
    ("feed_users", 2.0, 7, True, "alerts", "feed users"),
    ("views", 2.0, 7, True, "alerts", "views"),
    ("likes", 2.0, 7, True, "alerts", "likes"),
    ("ctr", 2.0, 7, True, "alerts", "ctr"),
    ("messages_users", 2.0, 7, True, "alerts", "senders"),
    ("messages_sent", 2.0, 7, True, "alerts", "messages"),
]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_logs(spark, folder: str, feed: list[dict], msg: list[dict], rules=None) -> str:
    """Write small logs with the declared schemas as a folder of tables; returns the folder.

    Rows are dicts over the defaults above; ``ingested_at`` defaults to the event time.
    """
    from pulsewatch.sources.logs import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, METRIC_RULES_SCHEMA

    def rows(items, defaults, schema):
        out = []
        for item in items:
            row = {**defaults, **item}
            for key in ("time", "ingested_at"):
                if isinstance(row[key], str):
                    row[key] = ts(row[key])
            if row["ingested_at"] is None:
                row["ingested_at"] = row["time"]
            out.append(tuple(row[f.name] for f in schema.fields))
        return spark.createDataFrame(out, schema)

    rows(feed, FEED_DEFAULTS, FEED_ACTIONS_SCHEMA).coalesce(1).write.parquet(f"{folder}/feed_actions.parquet")
    rows(msg, MSG_DEFAULTS, MESSAGE_ACTIONS_SCHEMA).coalesce(1).write.parquet(f"{folder}/message_actions.parquet")
    spark.createDataFrame(rules or RULES, METRIC_RULES_SCHEMA).coalesce(1).write.parquet(f"{folder}/metric_rules.parquet")
    return folder
