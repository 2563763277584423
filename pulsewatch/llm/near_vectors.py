"""Near duplicates among embeddings, found by range search in a robust-pruned graph.

1. Large tight groups of vectors become balls, each with a centre and a radius, so that they are
   a few nodes and not a quadratic number of pairs. Every other vector is a ball of its own.
2. Balls are dealt to overlapping shards around sampled centres that don't link with each other,
   so a loose group meets in one shard. Large shards are cut into parts of bounded size. Each part
   links its balls to their nearest neighbours and prunes links that a nearer one makes superfluous.
3. The adjacency lists are united, and the balls of each part search the graphs of all parts of
   their shard, widening the search as long as they find balls in range.
4. Radii decide most pairs of balls at once; for the others, vectors are compared in doubles.
   Links are counted where they are found; a task hands on one row per ball, not one per link.
5. A sample of vectors is compared with all others. If the search missed too many of its links,
   it is repeated with more shards for each ball, and fails if the most shards are too few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import checkpointed, connected_components
from pulsewatch.llm.top_scores import matrix, usable

#: Random hyperplanes whose signs bring near vectors next to each other.
SIGNS = 24

#: Vectors that share a ball at least.
LEAST_MEMBERS = 32

#: Balls in a shard (about) and in a part of it (at most, about), the most shards, and the shards
#: that each ball joins, at first and at most. Two near balls are compared if they share a shard.
SHARD_BALLS, PART_BALLS, MOST_SHARDS, OVERLAP, MOST_OVERLAP = 1_500, 2_000, 16_384, 8, 32

#: A ball skips shards whose centre is farther than its nearest one by this many times the range.
SHARD_MARGIN = 1.5

#: Part of the links that the search must find, and the vectors whose links are audited.
LEAST_RECALL, AUDITED = 0.95, 1_000

#: Neighbours that each ball keeps in a part, the pool they are pruned from, the factor by which a
#: neighbour must be nearer to another one to be pruned, the width of the search, and the balls
#: out of range that one step of it expands.
DEGREE, POOL, PRUNING, WIDTH, STEP = 16, 48, 1.2, 32, 8

#: Angles this close to a limit, in radians, are left to the exact comparison.
DOUBT = 1e-6


class LowRecall(RuntimeError):
    """The search missed too many links, even with the most shards for each vector."""


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def _unit_rows(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, rows = matrix(ids, vectors)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return ids, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_balls(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Each usable vector with its ball: ``vec_id``, ``unit``, ``ball``; and on one row per ball,
    the one with ``vec_id = ball``, also ``centre``, ``radius`` and ``members``.

    Vectors are sorted by the signs of random projections and cut into partitions of bounded
    size, so a large group of near copies is spread over several tasks. Neighbours in that order
    with equal signs share a ball if they are at least ``LEAST_MEMBERS`` and lie within half the
    range of their mean; then all its members link with each other.
    """
    width = vectors.select(F.max(F.size("embedding"))).first()[0] or 1
    planes = np.random.default_rng(7).standard_normal((width, SIGNS))
    most_radius = math.acos(least_cosine) / 2 - DOUBT

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = _unit_rows(batch.column(0), batch.column(1))
            signs = (rows @ planes[: rows.shape[1]] > 0) @ (1 << np.arange(SIGNS))
            rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(signs), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "signs", "unit"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            units = np.frombuffer(b"".join(batch.column(2).to_pylist())).reshape(len(ids), width)
            ball, centre, radius, members = ids.copy(), [r.tobytes() for r in units], np.zeros(len(ids)), np.ones(len(ids), np.int64)
            for run in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(signs)) + 1):
                for _ in range(2):  # once more without what lies too far from the first mean
                    if len(run) < LEAST_MEMBERS or not (mean := units[run].sum(axis=0)).any():
                        break
                    mean /= np.linalg.norm(mean)
                    away = _angle(units[run] @ mean)
                    if away.max() <= most_radius:
                        first = run[np.argmin(ids[run])]
                        ball[run], members[first], radius[first], centre[first] = ids[first], len(run), away.max(), mean.tobytes()
                        break
                    run = run[away <= most_radius]
            leads = ball == ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column(2), pa.array(ball), pa.array([c if own else None for c, own in zip(centre, leads)], pa.binary()), pa.array(radius), pa.array(members)],
                ["vec_id", "unit", "ball", "centre", "radius", "members"],
            )

    signed = vectors.select("vec_id", "embedding").mapInArrow(sign, "vec_id long, signs long, unit binary")
    return signed.repartitionByRange("signs", "vec_id").sortWithinPartitions("signs", "vec_id").mapInArrow(
        gather, "vec_id long, unit binary, ball long, centre binary, radius double, members long"
    )


def _matrix(cells: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(cells)).reshape(len(cells), -1)


def apart(centres: np.ndarray, least_cosine: float) -> np.ndarray:
    """The centres that link with none kept before them."""
    open_, kept = np.ones(len(centres), bool), []
    for place in range(len(centres)):
        if open_[place]:
            kept.append(place)
            open_ &= centres @ centres[place] < least_cosine
    return centres[kept]


def dealt_to_shards(balls: DataFrame, least_cosine: float, overlap: int, shard_balls: int = SHARD_BALLS) -> DataFrame:
    """The balls in each of their up to ``overlap`` nearest shards: ``shard``, and all of them in ``shards``.

    The shards' centres come from a random sample of at most ``MOST_SHARDS`` balls.
    """
    wanted = min(MOST_SHARDS, max(1, round(balls.count() * overlap / shard_balls)))
    sample = balls.orderBy(F.xxhash64("ball"), "ball").limit(wanted).select("centre").collect()
    centres = apart(np.array([np.frombuffer(r["centre"]) for r in sample]), least_cosine)
    if len(centres) <= overlap:  # each shard would hold nearly all balls
        centres = centres[:1]
    margin = SHARD_MARGIN * math.acos(least_cosine)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start : start + 512]
                cosine = _matrix(part["centre"]) @ centres.T
                nearest = np.argpartition(-cosine, min(overlap, len(centres)) - 1, axis=1)[:, :overlap]
                away = _angle(np.take_along_axis(cosine, nearest, 1))
                joined = away <= away.min(axis=1, keepdims=True) + margin
                yield part.assign(shards=[np.sort(n[j]) for n, j in zip(nearest, joined)])

    dealt = balls.mapInPandas(deal, "ball long, centre binary, radius double, members long, shards array<int>")
    return dealt.withColumn("shard", F.explode("shards"))


def pruned_neighbours(centres: np.ndarray) -> np.ndarray:
    """Rows of up to ``DEGREE`` neighbours of each point, filled up with -1.

    From the nearest on, a neighbour is kept unless a kept one is nearer to it, by the factor
    ``PRUNING``, than the point itself.
    """
    count = len(centres)
    pool = min(POOL, count - 1)
    kept = np.full((count, DEGREE), -1)
    if not pool:
        return kept
    for start in range(0, count, 512):
        rows = np.arange(start, min(count, start + 512))
        near = centres[rows] @ centres.T
        near[np.arange(len(rows)), rows] = -2.0
        nearest = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(near, nearest, 1), axis=1), 1)
        away = _angle(np.take_along_axis(near, nearest, 1))
        between = _angle(centres[nearest] @ centres[nearest].transpose(0, 2, 1))
        open_, filled = np.ones(nearest.shape, bool), np.zeros(len(rows), int)
        for place in range(pool):
            take = np.flatnonzero(open_[:, place] & (filled < DEGREE))
            kept[rows[take], filled[take]] = nearest[take, place]
            filled[take] += 1
            open_[take] &= PRUNING * between[take, place] > away[take]
    return kept


def _build(part: pd.DataFrame) -> pd.DataFrame:
    neighbours = pruned_neighbours(_matrix(part["centre"]))
    ids = part["ball"].to_numpy()
    rows, places = np.nonzero(neighbours >= 0)
    return pd.DataFrame({"ball": ids[rows], "neighbour": ids[neighbours[rows, places]]})


def range_search(asked: np.ndarray, least: np.ndarray, centres: np.ndarray, neighbours: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, point) with a cosine of at least ``least`` of the query, found greedily, and their cosines.

    Every query starts at the medoid, at the best of some points spread over the graph and, if the
    queries are the graph's own points (``within``), at itself. Each
    step expands all points in range that it has seen and not yet expanded, and the most similar
    others until ``WIDTH`` points are expanded.
    """
    count = len(centres)
    entries = np.append(np.arange(0, count, 32), np.argmax(centres @ centres.sum(axis=0)))
    found = []
    for start in range(0, len(asked), 256):
        batch, limit = asked[start : start + 256], least[start : start + 256, None]
        seen = np.full((len(batch), count), -2.0)  # cosines of the points seen
        seen[:, entries] = batch @ centres[entries].T
        waiting = np.full((len(batch), count), -2.0)  # of those not yet expanded
        first = entries[seen[:, entries].argmax(axis=1)]
        for entry in (first, np.full(len(batch), entries[-1])):
            waiting[np.arange(len(batch)), entry] = seen[np.arange(len(batch)), entry]
        if within:
            own = np.arange(len(batch))
            seen[own, start + own] = waiting[own, start + own] = 1.0
        waiting = np.where(seen >= limit, seen, waiting)
        lines, expanded = np.arange(len(batch)), np.zeros(len(batch), int)
        while len(lines):
            ahead = waiting[lines]
            chosen = ahead >= limit[lines]
            narrow = np.flatnonzero(expanded[lines] < WIDTH)
            best = np.argpartition(-ahead[narrow], min(STEP, count) - 1, axis=1)[:, :STEP]
            chosen[narrow[:, None], best] = True
            chosen &= ahead > -2.0
            line, point = np.nonzero(chosen)
            steps = np.bincount(line, minlength=len(lines))
            waiting[lines[line], point] = -2.0
            expanded[lines] += steps
            reached = np.zeros((len(lines), count + 1), bool)  # the last column takes the filling
            reached[line[:, None], neighbours[point]] = True
            line, point = np.nonzero(reached[:, :count] & (seen[lines] == -2.0))
            if len(line) * 8 > len(lines) * count:
                cosine = (batch[lines] @ centres.T)[line, point]
            else:
                cosine = np.einsum("ij,ij->i", batch[lines[line]], centres[point])
            seen[lines[line], point] = waiting[lines[line], point] = cosine
            lines = lines[steps > 0]
        rows, points = np.nonzero(seen >= limit)
        found.append((rows + start, points, seen[rows, points]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _graph(ids: np.ndarray, lists: pd.Series) -> np.ndarray:
    """Rows of the places of each ball's neighbours in ``ids`` (sorted), filled up with -1; others can't be followed."""
    lists = [np.asarray(n if n is not None else [], dtype=np.int64) for n in lists]
    rows, points = np.repeat(np.arange(len(ids)), [len(n) for n in lists]), np.concatenate(lists)
    places = np.minimum(np.searchsorted(ids, points), len(ids) - 1)
    rows, places = rows[ids[places] == points], places[ids[places] == points]
    degree = np.bincount(rows, minlength=len(ids))
    neighbours = np.full((len(ids), max(1, degree.max())), -1)
    neighbours[rows, np.arange(len(rows)) - np.repeat(np.cumsum(degree) - degree, degree)] = places
    return neighbours


def _lower_shards(side: pd.DataFrame, shard: int, filling: int) -> np.ndarray:
    """Rows of the shards below ``shard`` that each ball joins, filled up."""
    lists = [np.asarray(s)[np.asarray(s) < shard] for s in side["shards"]]
    lower = np.full((len(lists), max(map(len, lists))), filling)
    for row, some in zip(lower, lists):
        row[: len(some)] = some
    return lower


def _smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``count`` nodes reaches by the links between ``a`` and ``b``."""
    root = np.arange(count)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def close_balls(balls: DataFrame, least_cosine: float, overlap: int = OVERLAP, shard_balls: int = SHARD_BALLS, part_balls: int = PART_BALLS) -> DataFrame:
    """What the search finds for each ball: ``a``, ``b``, ``links``.

    Rows with ``links`` count vectors of other balls that surely link with all of ball ``a``; ``b``
    is a ball that these links reach. Rows without are pairs of balls, in both directions, whose
    vectors must be compared. Each pair of balls counts in one of the shards that both join.
    """
    reach = math.acos(least_cosine)
    dealt = checkpointed(dealt_to_shards(balls.select("ball", "centre", "radius", "members"), least_cosine, overlap, shard_balls))
    # One row per shard: at most MOST_SHARDS.
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / part_balls).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("ball"), "parts").cast("int"))
    edges = dealt.select("ball", "centre", "shard", "part").groupBy("shard", "part").applyInPandas(_build, "ball long, neighbour long")
    both = edges.unionByName(edges.select(F.col("neighbour").alias("ball"), F.col("ball").alias("neighbour")))
    united = both.groupBy("ball").agg(F.collect_set("neighbour").alias("neighbours"))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        shard, low, high = key
        group = group.sort_values("ball", ignore_index=True)
        asking, asked = (np.flatnonzero(group["part"] == part) for part in (low, high))
        ids, radius, members = (group[n].to_numpy() for n in ("ball", "radius", "members"))
        if not len(asking) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        least = np.cos(np.minimum(math.pi, reach + radius[asking] + radius[asked].max() + DOUBT))
        least[(radius[asking] == 0) & (radius[asked].max() == 0)] = least_cosine
        centres = _matrix(group["centre"])
        a, b, cosine = range_search(centres[asking], least, centres[asked], _graph(ids[asked], group["neighbours"].iloc[asked]), low == high)
        a, b = asking[a], asked[b]
        if low == high:  # a pair counts once, whichever side found it
            _, once = np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b), return_index=True)
            once = once[a[once] != b[once]]
            a, b, cosine = a[once], b[once], cosine[once]
        away, slack = _angle(cosine), radius[a] + radius[b]
        sure = np.where(slack == 0, cosine >= least_cosine, away + slack + DOUBT <= reach)
        doubtful = ~sure & (slack > 0) & (away - slack - DOUBT <= reach)

        root = _smallest_reached(len(ids), a[sure], b[sure])
        one, other = _lower_shards(group, shard, -1), _lower_shards(group, shard, -2)
        own = np.ones(len(a), bool)
        for start in range(0, len(a) if one.shape[1] else 0, 100_000):
            some = slice(start, start + 100_000)
            own[some] = ~(one[a[some], :, None] == other[b[some], None, :]).any(axis=(1, 2))
        counts = own & sure
        links = np.bincount(a[counts], members[b[counts]], len(ids)) + np.bincount(b[counts], members[a[counts]], len(ids))
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        a, b = ids[a[doubtful]], ids[b[doubtful]]
        return pd.DataFrame({
            "a": np.concatenate([ids[linked], a, b]), "b": np.concatenate([ids[root[linked]], b, a]),
            "links": pd.array([*links[linked].astype(np.int64), *[None] * (2 * len(a))], "Int64"),
        })

    # Every two parts of a shard meet in one task.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meeting = dealt.join(united, "ball", "left").withColumn("other", other)
    meeting = meeting.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other", "parts")
    return meeting.groupBy("shard", "low", "high").applyInPandas(search, "a long, b long, links long")


def compared(pairs: DataFrame, members: DataFrame, least_cosine: float) -> DataFrame:
    """Links of each vector of ball ``a`` with those of ``b``, by cosine: ``vec_id``, ``links``, ``a``, ``b``.

    The vectors of a ball travel in one row; a ball never has more than one sorted batch.
    """
    lists = members.groupBy("ball").agg(F.collect_list(F.struct("vec_id", "unit")).alias("m"))
    sides = pairs.join(lists.select(F.col("ball").alias("a"), F.col("m").alias("own")), "a").join(
        lists.select(F.col("ball").alias("b"), F.col("m").alias("others")), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others, a, b in zip(*(batch.column(n) for n in ("own", "others", "a", "b"))):
                own, others = own.values, others.values
                left = np.frombuffer(b"".join(own.field("unit").to_pylist())).reshape(len(own), -1)
                right = np.frombuffer(b"".join(others.field("unit").to_pylist())).reshape(len(others), -1)
                links = sum((left @ right[k : k + 1024].T >= least_cosine).sum(axis=1) for k in range(0, len(right), 1024))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [own.field("vec_id").take(pa.array(some)), pa.array(links[some].astype(np.int64)), pa.array([a.as_py()] * len(some), pa.int64()), pa.array([b.as_py()] * len(some), pa.int64())],
                    ["vec_id", "links", "a", "b"],
                )

    return sides.select("own", "others", "a", "b").mapInArrow(compare, "vec_id long, links long, a long, b long")


def counted_links(members: DataFrame, balls: DataFrame, least_cosine: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Links of every vector (``vec_id``, ``ball``, ``n_links``), and links between balls that connect all linked ones."""
    found = checkpointed(close_balls(balls, least_cosine, overlap))
    doubtful = checkpointed(compared(found.where("links is null").select("a", "b").distinct(), members, least_cosine))
    sure = found.where("links is not null")
    counts = sure.groupBy(F.col("a").alias("ball")).agg(F.sum("links").alias("sure"))
    checked = doubtful.groupBy("vec_id").agg(F.sum("links").alias("checked"))
    links = (
        members.select("vec_id", "ball").join(balls.select("ball", "members"), "ball").join(counts, "ball", "left").join(checked, "vec_id", "left")
        .select("vec_id", "ball", (F.col("members") - 1 + F.coalesce("sure", F.lit(0)) + F.coalesce("checked", F.lit(0))).alias("n_links"))
    )
    return checkpointed(links), sure.select("a", "b").unionByName(doubtful.select("a", "b"))


def audited(members: DataFrame, found: DataFrame, least_cosine: float, queries: int = AUDITED) -> list[tuple[float, int]]:
    """How many links of a sample of vectors were found, and how many there are; the same with equal weight for every vector.

    The sample is compared with all vectors. The second pair adds up each vector's part of links
    found, so that a large group can't hide the others.
    """
    sample = members.orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries).select("vec_id", "unit").collect()
    if not sample:
        return [(0.0, 0), (0.0, 0)]
    ids, asked = np.array([r["vec_id"] for r in sample]), np.array([np.frombuffer(r["unit"]) for r in sample])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = np.zeros(len(ids), np.int64)
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                links += ((_matrix(part["unit"]) @ asked.T >= least_cosine) & (part["vec_id"].to_numpy()[:, None] != ids)).sum(axis=0)
            yield pd.DataFrame({"vec_id": ids, "links": links})

    true = members.select("vec_id", "unit").mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    hit = F.least("links", "n_links")
    sums = found.select("vec_id", "n_links").join(F.broadcast(true.where("links > 0")), "vec_id").agg(F.sum(hit), F.sum("links"), F.sum(hit / F.col("links")), F.count("*")).first()
    return [(float(sums[0] or 0), sums[1] or 0), (float(sums[2] or 0), sums[3])]


def enough(found: float, links: int) -> bool:
    """Whether ``found`` of ``links`` audited ones agree with ``LEAST_RECALL``, but for the chance of a small sample."""
    return links - found <= (1 - LEAST_RECALL) * links + 2 * math.sqrt((1 - LEAST_RECALL) * links)


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Number of links and component of every vector of ``vec_id`` and ``embedding``.

    Two vectors link if their cosine, in doubles, is at least ``least_cosine``, whatever else
    the rows say. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is the vector's
    own). Vectors that are null, zero or hold null or non-finite components link with nothing.
    Missing components of shorter vectors count as zeros. Rows that repeat an id give one row, for
    the smallest of their usable vectors; rows without an id give one without links. An empty table
    gives no rows. Raises ``LowRecall`` if too many links of an audited sample were missed.
    """
    not_zero = F.exists("embedding", lambda x: x != 0)
    fit = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & not_zero)
    members = checkpointed(vector_balls(fit.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), least_cosine))
    balls = members.where("centre is not null").select("ball", "centre", "radius", "members")
    overlap = OVERLAP
    while True:
        links, connections = counted_links(members, balls, least_cosine, overlap)
        audit = audited(members, links, least_cosine)
        if all(enough(*part) for part in audit):
            break
        if overlap >= MOST_OVERLAP:
            raise LowRecall("; ".join(f"{found:.0f} of {there} found" for found, there in audit))
        overlap *= 2

    components = connected_components(connections).withColumnRenamed("node", "ball")
    counted = links.join(components, "ball", "left").select(F.col("vec_id").alias("of"), F.coalesce("component_id", "ball").alias("component_id"), "n_links")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").distinct().join(counted, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
