"""Fill-in-the-middle texts: a plain rewrite of the rules, and round trips."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.fill_in_middle import UnitIndex, WaveletMatrix, fill_in_middle, restored_text
from tests.llm.helpers import documents

UNIT = {"word": r"[A-Za-z]+|[^A-Za-z]", "character": r"."}


def by_hand(doc_id, text, unit, seed=1, plain=10, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[n : n + 8], 16) for n in (0, 8, 16, 24))
    ends = [0] + [m.end() for m in re.finditer(UNIT[unit], text, re.DOTALL)]
    first, second = (ends[k] for k in sorted((a % len(ends), b % len(ends))))
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or c % 100 >= 100 - plain:
        return n, "plain", None, None, text
    parts = {"P": text[:first], "M": text[first:second], "S": text[second:]}
    form = "spm" if d % 100 < suffix_first else "psm"
    return n, form, first, second - first, "".join(f"<{p}>{parts[p]}" for p in form.upper())


@pytest.mark.parametrize("unit", ["word", "character"])
def test_cuts_and_restored_texts(spark, unit):
    draw = random.Random(2)
    odd = [None, "", " ", "a", "<P>", "<", "one <M> two", "ab<P", "P>cd", "éé日本 x🙂y\r\n\n", "Word" * 60_000, "a b " * 40_000]
    texts = odd + ["".join(draw.choices("abZ @[`{0<>PSM\n é🙂", k=draw.randrange(60))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(3, "a"), (7, "other text of a repeated id")]
    table = documents(spark, rows).withColumn("fim0", F.lit(1)).repartition(3)
    found = fill_in_middle(table, unit)
    assert found.columns == [*table.columns, "fim"]
    back = restored_text(F.col("fim.output"), F.col("fim.form")).alias("back")
    found = found.select("doc_id", "text", "fim", back).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r["fim"]) == by_hand(r["doc_id"], r["text"], unit)
        assert r["back"] == (r["text"] or "")
    assert {r["fim"]["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_null_id(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
    assert fill_in_middle(documents(spark, [(None, "some text")]), plain=0).first()["fim"]["form"] != "plain"


def test_ranks_match_counting():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert (matrix.rank(symbol, places) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()
    assert UnitIndex(["ab", "", "cd e"], "word").sizes().tolist() == [1, 0, 3]
