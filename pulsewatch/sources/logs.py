"""Declared schemas and readers for the raw event logs and the alert rules.

Readers check the stored schema against the declared one before any work starts: a missing
column or a column of another type fails the run instead of silently producing NULLs. Only
the declared columns are selected, so Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsewatch.sources.storage import is_file

FEED_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

MESSAGE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

METRIC_RULES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("channel", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SCHEMAS = {
    "feed_actions": FEED_ACTIONS_SCHEMA,
    "message_actions": MESSAGE_ACTIONS_SCHEMA,
    "metric_rules": METRIC_RULES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table, check it against ``declared`` and keep the declared columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "feed_actions"), FEED_ACTIONS_SCHEMA, "feed_actions")


def read_message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(tables_dir, "message_actions"), MESSAGE_ACTIONS_SCHEMA, "message_actions"
    )


def read_metric_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "metric_rules"), METRIC_RULES_SCHEMA, "metric_rules")


def stream_table(spark: SparkSession, path: str, declared: T.StructType, name: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream with the declared schema, after checking the stored one.

    ``max_files`` or ``max_bytes`` bounds what one micro-batch takes; a file is never cut.

    ``path`` may be a folder, whose new files at any depth later micro-batches pick up, or a single file.
    """
    check_schema(spark.read.parquet(path).schema, declared, name)
    reader = spark.readStream.schema(declared).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_file(spark, path):
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).load(parent)
    return reader.option("recursiveFileLookup", "true").load(path)
