"""Stored outputs: the shared work folder and append-only batch folders.

Jobs never delete or rewrite what an earlier run stored. A job writes each run's output to a
new batch folder under its table root; Spark's commit protocol writes ``_SUCCESS`` when the
batch is complete, and readers only read committed batches. A failed write therefore leaves
nothing visible, and a retry simply writes another batch. File-system calls go through the
Hadoop FileSystem API, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


class NoWorkFolder(RuntimeError):
    """The session names no shared folder for job outputs."""


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    If only the running session was given a folder, Spark keeps its checkpoints in a sub-folder
    with a new name each time; the outputs go beside it, where later sessions find them.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = (spark.sparkContext.getCheckpointDir() or "").rstrip("/").rpartition("/")[0]
    if not path:
        raise NoWorkFolder(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return path.rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Default output root of ``job`` over the tables in ``tables_dir``."""
    return f"{work_dir(spark)}/pulsewatch/{dataset_key(tables_dir)}/{job}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_batch_id() -> str:
    """Sortable unique batch name: UTC time then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def committed_batches(spark: SparkSession, root: str, prefix: str = "batch=") -> list[str]:
    """Full paths of the committed batch folders under ``root``, oldest first."""
    return [
        f"{root}/{name}"
        for name in list_children(spark, root)
        if name.startswith(prefix) and is_committed(spark, f"{root}/{name}")
    ]


def read_batches(spark: SparkSession, root: str, schema: T.StructType, prefix: str = "batch=") -> DataFrame:
    """Union of all committed batches under ``root`` (an empty frame when there are none)."""
    paths = committed_batches(spark, root, prefix)
    if not paths:
        return spark.createDataFrame([], schema)
    # Batch folders may hold partition sub-folders; the table root is the base of both.
    return spark.read.option("basePath", root).schema(schema).parquet(*paths).select(*schema.fieldNames())


def append_batch(df: DataFrame, root: str, partition_by: list[str] | None = None, batch_id: str | None = None) -> str:
    """Write ``df`` as a new committed batch folder under ``root``; returns its path."""
    path = f"{root}/batch={batch_id or new_batch_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
