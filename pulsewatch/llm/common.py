"""Helpers that the corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.sources.storage import NoWorkFolder

#: Rows that may be sent to every executor: about 20 MB of keys.
BROADCAST_ROWS = 500_000

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``. If that is unset, a local session gets a
    temporary folder; on a cluster, whose executors couldn't share one, it is an error.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not spark.sparkContext.master.startswith("local"):
            raise NoWorkFolder("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def join_small(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join that spares ``left`` its shuffle when ``right`` is counted and found small.

    ``right`` is broadcast up to ``BROADCAST_ROWS`` rows; a larger one is joined by an
    ordinary shuffle. It is counted first, so it should be cheap to read again.
    """
    if right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    return left.join(right, on, how)


def join_large(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join of two tables that both grow with the corpus.

    Spark may take either for small and broadcast it, which builds all of it in the driver's
    memory. A sort-merge join leaves the rows with the executors.
    """
    return left.join(right.hint("merge"), on, how)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked node reaches: ``node``, ``component_id``.

    ``links`` has two long columns, one row per link in either direction; nulls and links of
    a node to itself are ignored. Each pass connects every node to the smallest neighbour it
    knows of, first towards larger and then towards smaller ids, until every component is a
    star around its smallest id. The number of passes grows with the logarithm of the size of
    a component, and no pass gathers the links of one node in one place.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = checkpointed(edges)
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        # Larger neighbours move to the smallest one.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Then all smaller neighbours of a node, and the node, hang on the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component_id", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
