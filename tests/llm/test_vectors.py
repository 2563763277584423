"""Embedding links and top scores against brute force."""

import numpy as np
import pytest

from pulsewatch.llm import near_vectors
from pulsewatch.llm.near_vectors import LowRecall, audited, close_balls, linked_vectors, pruned_neighbours
from pulsewatch.llm.top_scores import top_scores

VECTOR = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def clustered():
    """Scattered vectors, one large tight group, pairs, exact copies and a group at the limit."""
    rng = np.random.default_rng(1)
    scattered = rng.standard_normal((300, 16))
    tight = rng.standard_normal(16) + 0.05 * rng.standard_normal((120, 16))
    loose = rng.standard_normal(16) + 0.35 * rng.standard_normal((60, 16))
    pairs = scattered[:20] + 0.1 * rng.standard_normal((20, 16))
    rows = np.concatenate([scattered, tight, loose, pairs, scattered[20:30]]).astype(np.float32)
    return rows[rng.permutation(len(rows))] * rng.uniform(0.5, 3, (len(rows), 1)).astype(np.float32)


def brute_links(rows, least):
    units = rows.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    while True:
        lower = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
        if (lower == component).all():
            return linked.sum(axis=1), component
        component = lower


def test_links_match_brute_force(spark, clustered):
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(k, v.tolist(), None) for k, v in enumerate(clustered)] + [(1000 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, VECTOR).repartition(5)
    result = linked_vectors(table, 0.9)
    found = {r["vec_id"]: r for r in result.collect()}
    links, component = brute_links(clustered, 0.9)
    assert len(found) == len(rows)
    for k in range(len(clustered)):
        assert tuple(found[k])[1:] == (links[k], component[k], k == component[k])
    for k in range(len(odd)):
        assert tuple(found[1000 + k])[1:] == (0, 1000 + k, True)


def balls_of(spark, units):
    rows = [(k, u.tobytes(), k, u.tobytes(), 0.0, 1) for k, u in enumerate(units)]
    return spark.createDataFrame(rows, "vec_id long, unit binary, ball long, centre binary, radius double, members long").repartition(8).cache()


def test_links_near_the_limit_are_found_across_many_shards(spark):
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    table = balls_of(spark, np.concatenate([one, 0.905 * one + np.sqrt(1 - 0.905**2) * other]))
    found = close_balls(table, 0.9, shard_balls=60).groupBy("a").agg({"links": "sum"}).toDF("vec_id", "n_links").cache()
    assert found.agg({"n_links": "max"}).first()[0] == 1
    assert found.where("n_links = 1").count() > 0.97 * 3000
    (links, there), (shares, vectors) = audited(table, found, 0.9)
    assert there == vectors == 1000 and links == shares > 960
    (links, there), _ = audited(table, found.where("vec_id % 2 = 0"), 0.9)
    assert links == there < 600


def loose_group(rng, count, cosine, width=64):
    """Vectors that all have about this cosine with each other."""
    middle, away = rng.standard_normal(width), rng.standard_normal((count, width))
    middle /= np.linalg.norm(middle)
    away -= (away @ middle)[:, None] * middle
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return np.sqrt(cosine) * middle + np.sqrt(1 - cosine) * away


def test_large_loose_group_is_complete(spark):
    rng = np.random.default_rng(5)
    units = np.concatenate([loose_group(rng, 3000, 0.93), loose_group(rng, 1500, 0.9), rng.standard_normal((1500, 64))])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links, component = brute_links(units, 0.9)
    found = close_balls(balls_of(spark, units), 0.9, shard_balls=200, part_balls=700).cache()
    assert found.count() < 20 * len(units)  # no row per link
    counts = np.zeros(len(units))
    for r in found.groupBy("a").agg({"links": "sum"}).collect():
        counts[r[0]] = r[1]
    assert (counts <= links).all() and counts.sum() > 0.99 * links.sum()
    table = spark.createDataFrame([(k, u.tolist(), None) for k, u in enumerate(units)], "vec_id long, embedding array<double>, label string")
    rows = linked_vectors(table).collect()
    assert [r["component_id"] for r in sorted(rows)] == component.tolist()


def test_repeated_ids_give_one_row(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (1, None, "b"), (2, [1.0, 0.1], None), (3, [0.0, 1.0], None), (None, [1.0, 0.0], None), (None, None, None)]
    found = {r["vec_id"]: tuple(r)[1:] for r in linked_vectors(spark.createDataFrame(rows, VECTOR)).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), None: (0, None, None)}


def test_too_low_a_recall_is_an_error(spark, monkeypatch, clustered):
    monkeypatch.setattr(near_vectors, "audited", lambda *a: [(50.0, 100), (10.0, 10)])
    monkeypatch.setattr(near_vectors, "MOST_OVERLAP", near_vectors.OVERLAP)
    with pytest.raises(LowRecall):
        linked_vectors(spark.createDataFrame([(k, v.tolist(), None) for k, v in enumerate(clustered)], VECTOR))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTOR)
    assert linked_vectors(empty).count() == 0
    assert top_scores(empty, empty.vec_id % 2 == 0, 3).count() == 0


def test_pruning_keeps_the_nearest_neighbour(clustered):
    units = clustered.astype(float) / np.linalg.norm(clustered, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -2)
    first = pruned_neighbours(units)[:, 0]
    assert np.allclose(near[np.arange(len(units)), first], near.max(axis=1))


def test_top_scores_match_brute_force(spark, clustered):
    rows = [(k, v.tolist(), None) for k, v in enumerate(clustered)] + [(900, None, None), (910, [float("nan")] * 16, None), (920, [0.5, 0.5], None)]
    table = spark.createDataFrame(rows, VECTOR)
    found = {}
    for r in top_scores(table, table.vec_id % 10 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    terms = np.zeros((len(clustered) + 1, 16))
    terms[:-1] = np.floor(1024 * clustered.astype(float))
    terms[-1, :2] = 512
    ids = np.array([*range(len(clustered)), 920])
    assert set(found) == {i for i in ids if i % 10 == 0}
    for query, best in found.items():
        scores = terms @ terms[ids == query][0]
        others = np.flatnonzero(ids != query)
        order = others[np.lexsort((ids[others], -scores[others]))][:7]
        assert best == [(ids[k], int(scores[k])) for k in order]


def test_few_candidates_and_ties(spark):
    table = spark.createDataFrame([(0, [1.0], None), (3, [1.0], None), (2, [1.0], None)], VECTOR)
    rows = top_scores(table, table.vec_id == 0, 10).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2, 1024 * 1024), (0, 2, 3, 1024 * 1024)]
