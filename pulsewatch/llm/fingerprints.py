"""Near duplicates by SimHash: fingerprints, and links found around the anchors of a covering code.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes of the text's
word shingles, so texts that share most shingles differ in few bits. To find all pairs within
3 bits without comparing all pairs, the fingerprint is cut into two halves: a pair within 3
bits differs in at most one bit of one half. In each half the codewords of a perfect Hamming
code (with one free bit beside it) are the anchors: every half lies within one bit, the
covering radius, of its home anchor. A fingerprint is replicated to every anchor within the
radius plus one bit, at most 17 of them, and meets there every fingerprint at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import checkpointed, connected_components, join_large, join_small

HASH_SEED = 42

#: Bits of a half that the Hamming code covers: positions 1 to 31. Bit 31 of a half is free.
CODE_BITS = 31


def text_fingerprint(text: bytes | None, words_in_shingle: int) -> int:
    """SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words."""
    # bytes.lower() and bytes.split() know A-Z and ASCII white space only, as wanted.
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < words_in_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle)))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):  # bounds the unpacked bits of a long text
        votes += np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words_in_shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), words_in_shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def error_patterns() -> list[list[int]]:
    """By syndrome, the bit errors of weight 0 to 2 that lead from a half to its anchors.

    A half's syndrome is the exclusive or of the positions of its set bits. Clearing it takes
    no flip (syndrome 0), the flip of that position, or of two positions that add up to it; a
    flip of the free bit may come on top. The first pattern leads to the home anchor.
    """
    free = 1 << CODE_BITS
    table = [[0, free]]
    for syndrome in range(1, CODE_BITS + 1):
        home = 1 << (syndrome - 1)
        pairs = [(1 << (i - 1)) | (1 << ((i ^ syndrome) - 1)) for i in range(1, CODE_BITS + 1) if i < i ^ syndrome]
        table.append([home, home | free, *pairs])
    return table


def _syndrome(half: Column) -> Column:
    parities = []
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1)
        parities.append(F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), k))
    total = parities[0]
    for parity in parities[1:]:
        total = total + parity
    return total


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of rows of ``prints`` (``node``, ``fingerprint``) that differ in few bits.

    Fingerprints must be distinct, and ``max_bits`` at most 3: with more, a pair may differ in
    two bits of both halves, which these anchors do not cover. Returns ``a``, ``b``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select(
        "node", "fingerprint", F.posexplode(F.array(low, high)).alias("part", "half")
    ).withColumn("errors", F.element_at(F.lit(error_patterns()).cast("array<array<bigint>>"), _syndrome(F.col("half")) + 1))
    home = halves.select(
        F.col("node").alias("a"), F.col("fingerprint").alias("x"), "part",
        F.col("half").bitwiseXOR(F.col("errors")[0]).alias("anchor"),
    )
    near = halves.select(
        F.col("node").alias("b"), F.col("fingerprint").alias("y"), "part", "half", F.explode("errors").alias("error")
    ).select("b", "y", "part", F.col("half").bitwiseXOR(F.col("error")).alias("anchor"))
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    return join_large(home, near, ["part", "anchor"]).where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, words_in_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; the component is
    the smallest ``doc_id`` that links reach. Copies share a fingerprint and meet there first,
    so only distinct fingerprints are compared. Texts that are null or have no word have
    fingerprint 0 and link like any other. Documents that share an id are one document with
    several texts, joined under that id. Rows without an id take part in no link and come back
    with a null component. An empty table gives no rows.
    """
    found = checkpointed(fingerprints(documents, words_in_shingle))
    known = found.where("doc_id is not null")
    nodes = known.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = close_pairs(nodes, max_bits)
    repeated = known.groupBy("doc_id").agg(F.min("fingerprint").alias("p"), F.max("fingerprint").alias("q")).where("p <> q")
    if not repeated.isEmpty():
        # An id with several fingerprints links the documents that stand for each of them.
        several = join_large(join_large(known, repeated, "doc_id", "left_semi"), nodes, "fingerprint")
        links = links.unionByName(several.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    components = connected_components(links)
    grouped = join_large(nodes, components, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return join_large(found, grouped, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(documents: DataFrame, words_in_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id.

    All columns stay as they are. Rows that share an id stay or go together; rows without an
    id stay.
    """
    groups = checkpointed(near_duplicate_groups(documents, words_in_shingle, max_bits))
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return join_small(documents, dropped, "doc_id", "left_anti")
