"""Stable shards: jump consistent hashing of keys, with gapless places in each shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the rows of one shard are split to number them.
PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key (Lamping and Veach, 2014).

    A key jumps forward through the shards at random; its shard is the last landing place
    before the end. With one more shard a key stays or moves into the new one.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    ahead = np.zeros(len(state), dtype=np.int64)
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((shard[moving] + 1) * (2147483648.0 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(dtype=np.int64).view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``slot``: gapless places from 0 within each value of the non-null column ``group``.

    Each group is split into ``PARTS`` parts by the hash of ``key``. The parts' sizes, a small
    table, give each part its first place, so no task numbers a whole group. Rows that share a
    key follow each other in an order of their remaining columns.
    """
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    before = Window.partitionBy(group).orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy(group, part.alias("slot_part")).count()
        .select(group, "slot_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_first"))
    )
    within = Window.partitionBy(group, "slot_part").orderBy(key, *[c for c in rows.columns if c not in (group, key)])
    return (
        rows.withColumn("slot_part", part)
        .withColumn("slot", F.row_number().over(within) - 1)
        .join(first, [group, "slot_part"])
        .withColumn("slot", (F.col("slot") + F.col("slot_first")).cast("long"))
        .drop("slot_part", "slot_first")
    )


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Shard of every document by its id alone, and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0) and ``grown_shard`` (the shard once there is one more;
    either the same or the new one). A null text counts as empty. Documents that share an id
    share a shard; null ids count as one id. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sized.withColumns({"shard": shard_of(F.col("doc_id"), shards), "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
    return with_slots(placed, "shard", "doc_id").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
