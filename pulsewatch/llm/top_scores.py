"""Exact search for the highest inner products, with block-at-a-time pruning.

The vectors lie in blocks of neighbouring ids. A block keeps the largest and smallest value of
each term; summed over the terms of a query they bound the score of every vector in it. A query
takes the blocks in the order of their bounds and scores them through their forward index, until
no remaining bound reaches its k-th best score. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import checkpointed

#: Vectors in a block, and in a part: the blocks that one search step holds in memory.
BLOCK_ROWS = 64
PART_ROWS = 16_384

#: Queries that meet a part together.
CHUNK_QUERIES = 2_048

#: Doubles hold integers exactly up to here.
EXACT = float(1 << 53)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & fine


def _packed(rows: DataFrame, most: int, scale: float) -> DataFrame:
    """Up to ``most`` rows of ``vec_id`` and ``embedding`` in one: ``ids``, ``terms``, ``width``.

    Shorter vectors are filled up with zeros, which add nothing to a product.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                ids, terms = matrix(part.column(0), part.column(1))
                terms = np.floor(scale * terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()], pa.binary()), pa.array([terms.tobytes()], pa.binary()), pa.array([terms.shape[1]], pa.int32())],
                    ["ids", "terms", "width"],
                )

    return rows.mapInArrow(pack, "ids binary, terms binary, width int")


def matrix(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one batch as arrays, in double precision."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max()) if len(lengths) else 0
    terms = np.zeros((len(lengths), width))
    terms[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids.to_numpy(zero_copy_only=False).astype(np.int64), terms


def _widened(terms: np.ndarray, width: int) -> np.ndarray:
    return np.pad(terms, ((0, 0), (0, width - terms.shape[1])))


class BlockIndex:
    """Blocks of integer vectors with the extremes of their terms."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray):
        blocks = -(-len(ids) // BLOCK_ROWS)
        spare = blocks * BLOCK_ROWS - len(ids)
        # The last block repeats its last vector; the copies never count.
        self.ids = np.pad(ids, (0, spare), mode="edge").reshape(blocks, BLOCK_ROWS)
        self.real = (np.arange(blocks * BLOCK_ROWS) < len(ids)).reshape(blocks, BLOCK_ROWS)
        self.terms = np.pad(terms, ((0, spare), (0, 0)), mode="edge").reshape(blocks, BLOCK_ROWS, -1)
        self.most, self.least = self.terms.max(axis=1), self.terms.min(axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and block, a score that no vector of the block exceeds."""
        return np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T

    def top(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors besides the query, ties to the smaller id."""
        order = np.argsort(-bounds, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 1
        while done < len(order):
            if len(scores) == k and bounds[order[done]] < scores[-1]:
                break
            blocks = order[done : done + step]
            found = self.terms[blocks] @ query
            wanted = self.real[blocks] & (self.ids[blocks] != query_id)
            if len(scores) == k:
                wanted &= found >= scores[-1]
            ids = np.concatenate([ids, self.ids[blocks][wanted]])
            scores = np.concatenate([scores, found[wanted]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            done, step = done + step, 2 * step
        return ids, scores


def top_scores(vectors: DataFrame, is_query: Column, k: int, scale: float = 1024.0) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as floor(scale * x).
    Queries are the rows for which ``is_query`` holds; candidates are all rows but those with
    the query's own id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    to the smaller ``vec_id``; fewer rows if there are fewer candidates. Vectors that are null or
    hold null or non-finite components, and rows without an id, take no part. Repeated rows are
    candidates each. Scores must stay below 2^53, where doubles are exact; larger ones raise an
    error. An empty table gives no rows.
    """
    rows = checkpointed(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("asks")))
    parts = max(1, math.ceil(rows.count() / PART_ROWS))
    # Range partitions keep neighbouring ids together, whatever their number.
    blocks = _packed(rows.repartitionByRange(parts, "vec_id").sortWithinPartitions("vec_id").select("vec_id", "embedding"), PART_ROWS, scale)
    blocks = blocks.withColumn("part", F.pmod(F.crc32("ids"), F.lit(parts)))
    queries = rows.where("asks").select("vec_id", "embedding")
    chunks = _packed(queries.repartition(max(1, math.ceil(queries.count() / CHUNK_QUERIES)), "vec_id"), CHUNK_QUERIES, scale)
    # Every chunk of queries visits every part once.
    visits = chunks.select(
        F.col("ids").alias("query_ids"), F.col("terms").alias("queries"), F.col("width").alias("query_width"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                width = max(values["width"], values["query_width"])
                ids, query_ids = np.frombuffer(values["ids"], np.int64), np.frombuffer(values["query_ids"], np.int64)
                terms = _widened(np.frombuffer(values["terms"]).reshape(len(ids), -1), width)
                asked = _widened(np.frombuffer(values["queries"]).reshape(len(query_ids), -1), width)
                if width and np.abs(terms).max() * np.abs(asked).max() * width >= EXACT:
                    raise ValueError("components are too large for exact scores")
                index = BlockIndex(ids, terms)
                bounds = index.bounds(asked)
                found = [index.top(q, asked[n], bounds[n], k) for n, q in enumerate(query_ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    found = visits.join(blocks, "part").drop("part").mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
