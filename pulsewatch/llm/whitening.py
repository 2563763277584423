"""Whitening of embeddings: uncorrelated coordinates of equal variance.

The covariance is summed over all vectors by Spark. Vectors count as fixed-point numbers, so all sums
are exact and do not depend on how the rows are dealt. Its eigenvectors are first found in single
precision and then corrected by matrix products in higher precision (Ogita and Aishima's
iteration). Where eigenvalues lie too close together for that, the few vectors of such a cluster
are told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.top_scores import usable

#: A component x counts as floor(SCALE * x) + OFFSET.
SCALE = 1024.0
OFFSET = 100_000

#: Doubles hold integers exactly up to here; sums of products are kept below it, and sums of
#: these below the range of 64-bit integers.
EXACT = float(1 << 53)
LONGEST = float(1 << 62)

#: Correction steps. Each doubles the correct digits, so few are needed; clusters take some more.
STEPS = 30


def _fixed_point(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of integers per vector; missing components at the end count as zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    terms = np.zeros((len(lengths), width))
    terms[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    terms = np.floor(SCALE * terms)
    if terms.size and np.abs(terms).max() >= LONGEST:
        raise ValueError("components are too large for fixed-point numbers")
    return terms.astype(np.int64) + OFFSET


def _cell_sums(vectors: DataFrame, width: int, products: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """Sums over all vectors of the integer arrays that ``products`` yields, cell by cell.

    Every task adds up its own rows first; the driver receives one number per cell.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bound = None, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            for part in products(_fixed_point(batch.column(0), width)):
                most = float(np.abs(part).max(initial=0))
                if total is not None and bound + most >= LONGEST:
                    yield cells(total)
                    total, bound = None, 0.0
                total, bound = part if total is None else total + part, bound + most
        if total is not None:
            yield cells(total)

    def cells(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("embedding").mapInArrow(add, "cell int, value long")
    rows = sums.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    return [int(r["value"]) for r in sorted(rows, key=lambda r: r["cell"])]


def _products(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact sums of the products of all pairs of columns."""
    largest = float(np.abs(rows).max(initial=1)) ** 2
    if largest >= EXACT:
        raise ValueError("components differ too much for exact products")
    step = max(1, int(EXACT / max(1.0, largest)) - 1)
    for begin in range(0, len(rows), step):
        some = rows[begin : begin + step].astype(np.float64)
        yield (some.T @ some).astype(np.int64)


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix.

    Single-precision vectors are corrected until they are right to double precision. The products
    are taken in extended precision where the machine has it.
    """
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    exact = matrix.astype(np.longdouble) / size
    _, vectors = np.linalg.eigh((matrix / size).astype(np.float32))
    vectors = vectors[:, ::-1].astype(np.longdouble)
    norm = float(np.linalg.norm(exact.astype(np.float64), 2))
    identity = np.eye(len(matrix), dtype=np.longdouble)
    values, last = np.zeros(len(matrix), np.longdouble), np.inf
    for _ in range(STEPS):
        apart = identity - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(apart))
        off = turned - np.diag(np.diag(turned))
        # Differences of eigenvalues below this can't be trusted yet.
        doubt = 2 * (np.linalg.norm(off.astype(np.float64)) + norm * np.linalg.norm(apart.astype(np.float64)))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= doubt
        change = np.where(close, apart / 2, (turned + values[None, :] * apart) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        moved = float(np.abs(change).max(initial=0))
        parted = [_part_cluster(exact, vectors, cluster) for cluster in _clusters(values, doubt)]
        # Between close eigenvalues rounding never quite dies down.
        if not any(parted) and (moved < np.finfo(np.float64).eps / 8 or last / 2 < moved < 1e-6):
            break
        last = moved
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order].astype(np.float64)
    return (values[order] * size).astype(np.float64), vectors / np.linalg.norm(vectors, axis=0)


def _clusters(values: np.ndarray, doubt: float) -> list[np.ndarray]:
    """Places of eigenvalues that lie within ``doubt`` of their neighbours."""
    order = np.argsort(-values, kind="stable")
    cuts = np.flatnonzero(-np.diff(values[order]) > doubt) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def _part_cluster(matrix: np.ndarray, vectors: np.ndarray, cluster: np.ndarray) -> bool:
    """Turn the vectors of a cluster (in place) so that the matrix no longer mixes them.

    Less the common eigenvalue, the matrix is small on the cluster, and its differences show.
    Returns whether the vectors still moved.
    """
    own = vectors[:, cluster]
    common = (own[:, 0] @ matrix @ own[:, 0]) / (own[:, 0] @ own[:, 0])
    small = own.T @ (matrix @ own - common * own)
    small = ((small + small.T) / 2).astype(np.float64)
    scale = np.abs(small).max()
    if scale < 1e-18:  # equal eigenvalues: any vectors of the cluster will do
        return False
    if np.abs(small - np.diag(np.diag(small))).max() < 1e-15 * scale:
        return False
    _, turn = np.linalg.eigh(small / scale)
    vectors[:, cluster] = own @ turn[:, ::-1].astype(np.longdouble)
    return True


@dataclass
class Whitening:
    """What whitening needs to know of all vectors.

    ``centre`` and ``rest`` hold the mean exactly: centre + rest / count. ``axes`` has one column
    per component, in falling order of ``variances``; ``total`` is the variance over all dimensions.
    """

    count: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates with variance 1; 0 along components without variance."""
        near = (rows - self.centre).astype(np.float64) - self.rest / self.count
        varied = self.variances > 0
        return near @ self.axes * np.where(varied, 1 / np.sqrt(np.where(varied, self.variances, 1)), 0)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Mean and main components of all ``embedding`` vectors, which must be usable; None without any."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None
    sums = _cell_sums(vectors, width, lambda rows: iter([np.append(rows.sum(axis=0), len(rows))]))
    count = sums.pop()
    centre = np.array([s // count for s in sums], np.int64)
    rest = np.array([s % count for s in sums], dtype=object)
    moments = np.array(_cell_sums(vectors, width, lambda rows: _products(rows - centre)), dtype=object).reshape(width, width)
    # Integers of any size, so nothing cancels out.
    covariance = ((count * moments - np.outer(rest, rest)) / count**2).astype(np.float64)
    variances, axes = symmetric_eigen(covariance)
    # What remains of a direction without variance is rounding.
    variances = np.where(variances > 1e-13 * max(variances[0], 0) * width, variances, 0.0)[:components]
    return Whitening(count, centre, rest.astype(np.float64), variances, axes[:, :components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its worst entry.

    Components without variance can't be whitened and are left out.
    """
    width, varied = len(model.centre), int((model.variances > 0).sum())
    if not varied:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((varied + 1, varied + 1))
        for batch in batches:
            rows = model.whitened(_fixed_point(batch.column(0), width))[:, :varied]
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.array([r["value"] for r in sorted(cells.collect(), key=lambda r: r["cell"])]).reshape(varied + 1, varied + 1)
    mean = sums[-1, :-1] / model.count
    return float(np.abs(sums[:-1, :-1] / model.count - np.outer(mean, mean) - np.eye(varied)).max())


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened coordinates of all vectors along their main components.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors in all), ``deviation``
    (squared distance from the mean times n squared, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (see there), the last for all rows alike.

    Vectors that are null or hold null or non-finite components are left out; shorter ones are
    filled up with zeros. Repeated rows count and return each, null ids too. Along a
    component without variance everything lies at 0. There are at most as many components as
    dimensions. An empty table gives no rows. The table is read several times, so store the
    result of a costly query first.
    """
    used = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    id_type = used.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(used, components)
    if model is None:
        return used.sparkSession.createDataFrame([], schema)
    error, width, kept = identity_error(used, model), len(model.centre), len(model.variances)
    explained = model.variances / model.total if model.total else np.zeros(kept)
    rest = [int(r) for r in model.rest]
    squared_rest = sum(r * r for r in rest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _fixed_point(batch.column(1), width)
            near = rows - model.centre
            # (n * near - rest) squared and summed, in integers of any size.
            squares = [int(s) for s in (near * near).sum(axis=1)]
            mixed = [int(s) for s in near @ np.array(rest, np.int64)]
            away = [model.count**2 * s - 2 * model.count * m + squared_rest for s, m in zip(squares, mixed)]
            repeated = np.repeat(np.arange(len(rows)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(repeated)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(repeated), model.count)),
                    pa.array(away, pa.decimal128(38, 0)).take(pa.array(repeated)),
                    pa.array(model.whitened(rows).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(repeated), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return used.mapInArrow(place, schema)
