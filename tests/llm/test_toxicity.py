"""Toxicity scores: the kernel against its definition, and accuracy on texts not learned from."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm import toxicity as tox
from pulsewatch.llm.common import read_table
from tests.conftest import data_dir
from tests.llm.helpers import by_id, documents

#: Made-up insults for the tests.
INSULTS = ["grobbler", "snivelkin", "plonkwit"]


def prose(draw, words):
    return " ".join("".join(draw.choice(["ta", "lo", "mi", "ren", "su", "kor"]) for _ in range(draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def learned():
    draw = random.Random(4)
    texts = [prose(draw, draw.randint(5, 80)) for _ in range(600)]
    toxic = np.arange(600) % 3 == 0
    texts = [t + " " + draw.choice(INSULTS) + draw.choice(["", "s", "ish"]) + " " + prose(draw, 5) if bad else t for t, bad in zip(texts, toxic)]
    return tox.train(texts, toxic, share=1 / 3)


def kernel_by_hand(a, b):
    def profile(text):
        symbols = tox.Strings([text]).symbols
        found = {}
        for start in range(len(symbols) - tox.SPAN + 1):
            for rest in itertools.combinations(range(1, tox.SPAN), tox.LETTERS - 1):
                key = tuple(int(symbols[start + k]) for k in (0, *rest))
                if 0 not in key:
                    found[key] = found.get(key, 0) + tox.DECAY ** (rest[-1] + 1 - tox.LETTERS)
        return found
    a, b = profile(a), profile(b)
    return sum(weight * b.get(key, 0) for key, weight in a.items())


def test_kernel_matches_its_definition():
    codes = np.arange(tox.SEQUENCES)
    codes = codes[tox._unbroken(codes, tox.LETTERS)]
    every = tox.Weights(codes, np.ones(len(codes)))
    strings, landmarks = ["grob-bler here", "nothing alike", "Gröbbler"], ["grobbler", "a snivelkin"]
    known, profiles = tox._profiles(landmarks, every)
    found = tox._kernel(strings, known, profiles)
    expected = [[kernel_by_hand(s, z) for z in landmarks] for s in strings]
    assert np.allclose(found, expected, rtol=1e-5)


def test_insults_are_found_in_any_disguise(spark, learned):
    draw = random.Random(9)
    harmless = [prose(draw, n) for n in (1, 30, 400, 20_000)]
    insults = ["grobbler", "GROBBLERS!", "grob-bler", "snivvelkin", "Plönkwit", harmless[2] + " plonkwitish " + harmless[1], harmless[3] + " grobbler"]
    odd = [None, "", "12 34", "日本語 текст", "퟿" * 50]
    rows = documents(spark, list(enumerate(harmless + odd + insults))).repartition(2)
    scores = by_id(rows.withColumn("score", tox.toxicity_of(F.col("text"), learned)))
    clean = len(harmless) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    assert {k for k, r in scores.items() if r["score"] >= 0.5} == set(range(clean, clean + len(insults)))
    assert scores[4]["score"] == scores[5]["score"]


def test_labels_of_one_class_or_none(spark):
    table = documents(spark, [(1, "some text"), (2, None), (3, "more text")])
    labels = "doc_id long, toxic int, text string"
    for marks, score in (([(1, 0, ""), (2, 1, "")], 0), ([(1, 1, "")], 1), ([(1, None, "")], 0), ([], 0)):
        model = tox.learned_toxicity(table, spark.createDataFrame(marks, labels))
        found = table.select(tox.toxicity_of(F.col("text"), model).alias("score")).collect()
        assert [round(r["score"]) for r in found] == [score] * 3
    assert table.where("false").select(tox.toxicity_of(F.col("text"), model)).collect() == []


def test_scores_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    table, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = tox.learned_toxicity(table, labels.where("doc_id % 5 > 0"))
    judged = table.join(labels.where("doc_id % 5 = 0 and toxic is not null"), "doc_id").select("toxic", tox.toxicity_of(F.col("text"), model).alias("score")).collect()
    bad, good = [r["score"] for r in judged if r["toxic"]], [r["score"] for r in judged if not r["toxic"]]
    assert np.mean(np.array(good) < 0.5) > 0.95
    assert np.mean(np.array(bad)[:, None] > np.array(good)) > 0.9
