"""Languages, shards, fingerprints and quotations."""

import random

import numpy as np
import pytest
import xxhash

from pulsewatch.llm import fingerprints as fp
from pulsewatch.llm.common import connected_components, read_table
from pulsewatch.llm.language import keep_identified, language_of, language_samples
from pulsewatch.llm.sharding import jump_hash, shard_documents
from tests.llm.helpers import by_id, documents


def test_language_of_texts_not_learned_from(spark, tables):
    table = read_table(spark, tables, "documents")
    samples = language_samples(table.where("doc_id % 2 = 0"))
    judged = table.where("doc_id % 2 = 1").withColumn("found", language_of(table["text"], samples)).collect()
    assert sum(r["found"]["lang"] == r["lang"] for r in judged) / len(judged) > 0.97
    odd = documents(spark, [(1, None), (2, ""), (3, "12 34 !?"), (4, "日本語"), (5, "é" * 100_000)])
    found = by_id(odd.withColumn("found", language_of(odd["text"], samples)))
    assert [found[k]["found"]["lang"] for k in (1, 2, 3)] == ["und"] * 3
    assert {found[k]["found"]["lang"] for k in (4, 5)} <= set(samples)
    assert {r["doc_id"] for r in keep_identified(odd, samples, 0.0).collect()} == {4, 5}
    assert keep_identified(odd, samples, 0.0).schema == odd.schema
    assert keep_identified(odd, {}, 0.0).count() == 0 and language_samples(odd) == {}


def scalar_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_jump_hash_is_even_and_stable():
    keys = np.random.default_rng(2).integers(0, 2**63, 4000).astype(np.uint64)
    for shards in (1, 2, 7, 24):
        now, grown = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert now.tolist() == [scalar_jump(int(k), shards) for k in keys]
        assert set(grown[grown != now].tolist()) <= {shards}
        assert np.bincount(now, minlength=shards).min() > 0.7 * len(keys) / shards


def test_shards_and_slots(spark):
    rows = [(k, "é" * (k % 9)) for k in range(500)] + [(7, "again"), (None, None), (None, "x")]
    found = shard_documents(documents(spark, rows).repartition(4), 5).collect()
    assert len(found) == len(rows)
    for shard in range(5):
        own = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in found)
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == len({r["shard"] for r in found if r["doc_id"] == 7}) == 1
    assert next(r for r in found if r["doc_id"] == 8)["size"] == 16 + 8
    assert shard_documents(documents(spark, []), 5).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_anchors_are_never_broadcast(spark):
    # Each fingerprint meets up to 34 anchors, far more than Spark's estimate of the join's sides tells.
    pairs = fp.close_pairs(spark.range(2).selectExpr("id as node", "id as fingerprint"), 3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_anchors_find_all_close_pairs(spark, max_bits):
    draw = random.Random(max_bits)
    centres = [draw.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(25)}
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(sorted(prints))]
    found = {tuple(r) for r in fp.close_pairs(spark.createDataFrame(rows, "node long, fingerprint long"), max_bits).collect()}
    wanted = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= max_bits}
    assert found == wanted and (wanted or not max_bits)


def test_near_duplicate_groups(spark):
    draw = random.Random(9)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=300)) for _ in range(8)]
    texts = base + [b.upper() for b in base[:4]] + [b.replace(" ", "\n", 3) + " z" for b in base] + [None, "", "  \n", "Only two", "only  two", "one"]
    rows = [(100 - k, t) for k, t in enumerate(texts)] + [(None, base[0])]
    table = documents(spark, rows)
    found = by_id(fp.near_duplicate_groups(table))
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= least < component[i]
            component[i] = min(least, component[i])
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items() if i is not None} == {
        i: (f"{p:016x}", component[i]) for i, p in prints.items()
    }
    assert found[None]["component_id"] is None
    kept = fp.keep_one_of_each_group(table)
    assert kept.schema == table.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i in prints if component[i] == i} | {None}
    assert fp.near_duplicate_groups(documents(spark, [])).count() == 0


def test_ids_with_several_texts_join_their_groups(spark):
    rows = [(5, "a b c d e f"), (5, "q r s t u v"), (3, "a b c d e f"), (4, "q r s t u v"), (9, "k l m n o p")]
    found = {(r["doc_id"], r["component_id"]) for r in fp.near_duplicate_groups(documents(spark, rows)).collect()}
    assert found == {(5, 3), (3, 3), (4, 3), (9, 9)}


def test_groups_are_joined_without_broadcasts(spark, monkeypatch):
    # Fingerprints and groups grow with the corpus, so none may be gathered in the driver.
    frames = []
    monkeypatch.setattr(fp, "connected_components", lambda links: frames.append(links) or connected_components(links))
    rows = [(5, "a b c d e f"), (5, "q r s t u v"), (3, "a b c d e f"), (4, "q r s t u v"), (9, "k l m n o p")]
    frames.append(fp.near_duplicate_groups(documents(spark, rows)))
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in frames]
    assert len(plans) == 2 and all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 300)] + [(8, 8), (None, 3), (300, 7)]
    found = {r["node"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 301)]}
