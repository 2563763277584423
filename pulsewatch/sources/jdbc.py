"""Reading the event logs from an external analytical database over JDBC.

Every operator takes DataFrames, so the logs can come from files or straight from the
database that collects them. The reader splits the scan into time ranges that the
executors read in parallel, keeps only the declared columns, and casts them to the declared
types (databases report timestamps with or without zones depending on the driver). A
missing column fails the run.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.operators.activity import activity_union
from pulsewatch.sources.logs import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, SchemaMismatch


def time_predicates(column: str, start: datetime, end: datetime, parts: int) -> list[str]:
    """``parts`` half-open ranges covering ``[start, end)``, plus one for rows outside it.

    Rows with clocks outside the range (or NULL) are still read, by the last predicate, so
    splitting never drops data.
    """
    step = (end - start) / parts
    bounds = [start + step * i for i in range(parts)] + [end]
    fmt = "%Y-%m-%d %H:%M:%S"
    ranges = [
        f"{column} >= '{lo.strftime(fmt)}' AND {column} < '{hi.strftime(fmt)}'"
        for lo, hi in zip(bounds[:-1], bounds[1:])
    ]
    ranges.append(f"{column} < '{start.strftime(fmt)}' OR {column} >= '{end.strftime(fmt)}' OR {column} IS NULL")
    return ranges


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    declared: T.StructType,
    properties: dict[str, str],
    start: datetime,
    end: datetime,
    parts: int = 64,
) -> DataFrame:
    """One table read in ``parts`` parallel time ranges, with the declared columns and types."""
    df = spark.read.jdbc(url, table, predicates=time_predicates("time", start, end, parts), properties=properties)
    found = {f.name for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_activity_jdbc(
    spark: SparkSession,
    url: str,
    database: str,
    properties: dict[str, str],
    start: datetime,
    end: datetime | None = None,
    parts: int = 64,
) -> DataFrame:
    """Both logs from ``database`` stacked as the activity frame every query starts from."""
    end = end or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0) + timedelta(days=1)
    feed = read_jdbc_table(spark, url, f"{database}.feed_actions", FEED_ACTIONS_SCHEMA, properties, start, end, parts)
    msg = read_jdbc_table(spark, url, f"{database}.message_actions", MESSAGE_ACTIONS_SCHEMA, properties, start, end, parts)
    return activity_union(feed, msg)
