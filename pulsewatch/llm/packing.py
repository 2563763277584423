"""Packing of tokenised documents into training sequences of a fixed length.

Documents become token ids; only longer ones are cut. The pieces go into sequences by
best-fit decreasing: longest first, each into the open sequence with the least room that
still takes it. A segment tree over the remaining rooms finds that sequence in logarithmic
time.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The id that ends every document.
END_ID = 0

#: The vocabulary's one special token. Its id follows those of the byte sequences.
SPECIAL = "<|endoftext|>"

#: Sequences that one task packs; it leaves at most a few of them partly filled. Many of their
#: pieces may be tiny, so these are bounded too.
SEQUENCES_PER_TASK = 30_000
PIECES_PER_TASK = 1_000_000

#: Documents whose ids a worker holds at a time.
ROWS_AT_ONCE = 500

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once in each worker process."""
    if vocabulary not in _ENCODINGS:
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODINGS[vocabulary] = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    return _ENCODINGS[vocabulary]


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary of 50,256 tokens in ``folder`` (default: ``TOKENIZER_DIR``).

    Every executor must hold the file under this path.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(documents: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """Token ids of every document and an end mark, in pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). Of a longer document the
    first piece takes the remainder and all others are full. A null or empty text is one end
    mark. A special token spelled out within a text is that token. Repeated rows count each.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in (whole.slice(k, ROWS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, ROWS_AT_ONCE)):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(whole) // 4
                count = -(-total // capacity)
                for k in range(count):
                    begin = max(0, total - (count - k) * capacity)
                    stop = total - (count - k - 1) * capacity
                    rows.append(row)
                    piece.append(k)
                    start.append(begin)
                    length.append(stop - begin)
                    ids.append(whole[4 * begin : 4 * stop])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def summarised(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids, for a layout without the tokens."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


class Rooms:
    """Open sequences by remaining room, in a segment tree that counts them.

    A node knows how many open sequences lie below it, so the smallest sufficient room is
    found by one walk up and one down.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest first into the tightest open sequence."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    rooms, sequences = Rooms(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for row, length in zip(order.tolist(), lengths[order].tolist()):
        found = rooms.take(length)
        if found:
            room, number = found
        else:
            room, number = capacity, sequences
            sequences += 1
        sequence[row], offset[row] = number, capacity - room
        if room > length:
            rooms.put(room - length, number)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, sequences_per_task: int = SEQUENCES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are dealt at random to as many tasks as the total length asks for, so a task's
    memory is bounded at any size of the input, and each packs its share. Sequences have no
    gaps: each piece starts where the one before it ends. ``pieces`` may have more columns, which
    travel along; if they are large, lower ``sequences_per_task``. ``pieces`` is computed twice, so
    store it first if it is small but costly.
    """
    total, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    tasks = max(1, math.ceil(total / capacity / sequences_per_task), math.ceil(count / PIECES_PER_TASK))

    def packed(share: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(share["length"].to_numpy(dtype=np.int64), capacity)
        return share.drop(columns="share").assign(sequence_id=sequence * tasks + share["share"].to_numpy(), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))
    return dealt.groupBy("share").applyInPandas(packed, f"{schema}, sequence_id long, offset long")
