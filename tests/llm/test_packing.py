"""Token pieces, and their places in sequences."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsewatch.llm.packing import best_fit, pack, summarised, token_pieces, vocabulary_path
from tests.llm.helpers import documents

TEXTS = [
    "One two three.", "", None, " ", "a  b\n\n c\t d ", "word " * 900, "é½ 日本語 😀 x", "<|endoftext|> it's<|endoftext|>", "a <|endoftext|>  <|endoftext |> b", "x" * 30_000, "One two three.",
]


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_join_to_the_tokens_of_each_document(spark):
    pieces = token_pieces(documents(spark, list(enumerate(TEXTS))), 64, vocabulary_path()).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert [p["piece"] for p in own] == list(range(len(own)))
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids_of(text)
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert all(p["length"] == 64 for p in own[1:]) and 1 <= own[0]["length"] <= 64


def test_sequences_have_no_gaps(spark):
    pieces = token_pieces(documents(spark, list(enumerate(TEXTS))), 64, vocabulary_path())
    placed = pack(summarised(pieces), 64).collect()
    sequences = {}
    for p in placed:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == -(-sum(p["length"] for p in placed) // 64)
    first = next(p for p in placed if p["doc_id"] == 0)
    assert first["ids_crc32"] == zlib.crc32(np.array(ids_of(TEXTS[0]), "<u4").tobytes())


def test_no_documents(spark):
    assert pack(summarised(token_pieces(documents(spark, []), 64, vocabulary_path())), 64).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    sequence, offset = best_fit(np.array(lengths, dtype=np.int64), 40)
    rooms = []
    for row in sorted(range(len(lengths)), key=lambda r: -lengths[r]):
        fitting = [room for room in rooms if room >= lengths[row]]
        room = min(fitting) if fitting else 40
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[row])
        assert offset[row] == 40 - room
    assert len(set(sequence.tolist())) == len(rooms)


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_path("/some/folder").startswith("/some/folder/")
    with pytest.raises(FileNotFoundError):
        open(vocabulary_path("/some/folder"))
