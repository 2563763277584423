"""Keyed append-only tables: the notification outbox and stored chart series.

Rows are stored by the month of their period. A merge lists and reads only the months that it
writes to, and adds only rows whose key is not stored yet, as one new committed batch a month.
Stored rows are never rewritten, a rerun with the same input adds nothing, and a write that failed
part way leaves no committed batch, so its retry starts clean. The anti-join against stored keys
is an ordinary shuffle join (AQE broadcasts the smaller side when its runtime size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.sources.storage import append_batch, committed_batches, list_children

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

REPORTS_CHANNEL = "reports"


def message_id(kind, period, metric):
    """Deterministic id of a message: the same (kind, period, metric) always gets the same id."""
    return F.sha2(F.concat_ws("|", kind, period, F.coalesce(metric, F.lit(""))), 256)


def read_keyed(spark: SparkSession, root: str, schema: T.StructType, months: Sequence[str] | None = None) -> DataFrame:
    """The stored rows of some months (``yyyy-MM``), or of all."""
    folders = [f"month={m}" for m in months] if months is not None else list_children(spark, root)
    paths = [path for folder in folders for path in committed_batches(spark, f"{root}/{folder}")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_keyed(spark: SparkSession, rows: DataFrame, root: str, keys: Sequence[str], schema: T.StructType, period: str = "period") -> None:
    """Append the rows of ``rows`` whose ``keys`` are not stored under ``root``.

    The text or time in ``period``, one of the keys or fixed by them, begins with the month.
    """
    month = F.substring(F.col(period).cast("string"), 1, 7)
    # One computation serves the list of months, the comparison and the writes.
    rows = rows.select(*schema.fieldNames()).dropDuplicates(list(keys)).checkpoint()
    for row in rows.select(month.alias("month")).distinct().collect():
        stored = read_keyed(spark, root, schema, [row["month"]])
        # Null-safe key match: a NULL key part (such as a report's metric) matches itself.
        fresh = rows.where(month == row["month"]).alias("r").join(
            stored.select(*keys).alias("s"),
            [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys],
            "left_anti",
        )
        if not fresh.isEmpty():
            append_batch(fresh, f"{root}/month={row['month']}")


def outbox_messages(kind, channel, period, metric, texts: DataFrame) -> DataFrame:
    """Outbox rows for ``texts`` (which carries a ``text`` column); ``kind``/``channel`` may be text or columns."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    channel_col = F.lit(channel) if isinstance(channel, str) else channel
    return texts.select(
        message_id(kind_col, period, metric).alias("message_id"),
        channel_col.alias("channel"),
        kind_col.alias("kind"),
        period.alias("period"),
        metric.cast("string").alias("metric"),
        F.col("text"),
    )


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """All messages in the outbox under ``root``."""
    return read_keyed(spark, root, OUTBOX_SCHEMA)


def merge_outbox(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Add new messages to the outbox under ``root``."""
    merge_keyed(spark, messages, root, ["message_id"], OUTBOX_SCHEMA)
