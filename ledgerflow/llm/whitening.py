"""Embedding whitening by contour integration.

Spark sums up the vectors' covariance. Its eigenvectors are found one interval of eigenvalues at a time: a
quadrature of shifted solves along a circle around the interval projects random vectors onto the
wanted eigenspace (the FEAST method), and Rayleigh-Ritz extracts the components. The inertia of a
shifted matrix tells how many eigenvalues lie below the shift: it places the intervals and proves
that no component is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
PER_INTERVAL = 8  # eigenvalues that an interval holds at most, unless they are equal
POINTS = 8  # quadrature points on the upper half of each circle
BLOCK = 4096


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``: its inertia, by Sylvester's law.

    The signs of the pivots of the shifted matrix are counted while it is eliminated with symmetric
    pivoting; where no diagonal entry is large enough, a two-by-two block, which has one of each sign,
    is taken.
    """
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        top = int(diagonal.argmax())
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if not rest[i, j]:
            return below  # what is left is zero: eigenvalues at the shift itself
        taken = [top] if diagonal[top] >= 0.64 * abs(rest[i, j]) else [i, j]
        below += 1 if len(taken) == 2 else int(rest[top, top] < 0)
        left = np.setdiff1d(np.arange(len(rest)), taken)
        side = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
        rest = (rest + rest.T) / 2
    return below


def interval_pairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their unit vectors, by FEAST."""
    size = len(matrix)
    basis = np.random.default_rng(7).normal(size=(size, min(size, 2 * count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles, middle, radius = (nodes + 1) * np.pi / 2, (low + high) / 2, (high - low) / 2
    inverses = [np.linalg.inv((middle + radius * np.exp(1j * a)) * np.eye(size) - matrix) for a in angles]
    for _ in range(40):
        projected = sum(w / 2 * (radius * np.exp(1j * a) * (inverse @ basis)).real
                        for w, a, inverse in zip(weights, angles, inverses))
        left, strength, _ = np.linalg.svd(projected, full_matrices=False)
        left = left[:, strength > 1e-14 * strength[0]]
        small, turn = np.linalg.eigh(left.T @ matrix @ left)
        basis = left @ turn
        inside = (small > low) & (small <= high)
        values, vectors = small[inside], basis[:, inside]
        if len(values) == count and np.abs(matrix @ vectors - vectors * values).max() <= 1e-14 * size * np.abs(matrix).max():
            break
    else:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {len(values)} were found so far")
    return values, vectors


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero, falling, and their unit vectors as columns."""
    scale = np.trace(matrix)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix, size = matrix / scale, len(matrix)
    zero = 1e-13 * size  # below this an eigenvalue can't be told from rounding
    wanted = min(most, size - eigenvalues_below(matrix, zero))
    high, below_high, found = 1.0 + zero, size, []
    while size - below_high < wanted:
        # Close in on the largest eigenvalue left, then take few neighbours of like size with it.
        low = zero
        while high - low > 0.02 * high:
            middle = (low + high) / 2
            low, high = (low, middle) if eigenvalues_below(matrix, middle) == below_high else (middle, high)
        low, top = max(zero, high / 2), low
        below = eigenvalues_below(matrix, low)
        while below_high - below > PER_INTERVAL and top - low > 1e-12:
            middle = (low + top) / 2
            at = eigenvalues_below(matrix, middle)
            if at == below_high:
                top = middle
            else:
                low, below = middle, at
        found.append(interval_pairs(matrix, low, high, below_high - below))
        high, below_high = low, below
    values, vectors = (np.concatenate(x, axis=-1) for x in zip(*found))
    order = np.argsort(-values)[:wanted]
    # Rayleigh-Ritz over all of them removes what rounding left between the intervals.
    vectors = np.linalg.qr(vectors[:, order])[0]
    values, turn = np.linalg.eigh(vectors.T @ matrix @ vectors)
    return values[::-1] * scale, (vectors @ turn)[:, ::-1]


@dataclass
class Whitening:
    """Mean, components and what they explain, for vectors of one length."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _grid(vectors: DataFrame) -> DataFrame:
    """Usable vectors on an integer grid: 64 steps per unit, from 1,000,000.

    Values that the grid can't hold (beyond 3e16) are taken for infinite ones.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        "v IS NOT NULL AND NOT exists(v, c -> c IS NULL OR isnan(c) OR abs(c) > 3e16)")
    return usable.select("vec_id", F.size("v").alias("size"), F.expr(
        "transform(v, c -> try_add(floor(64 * c), 1000000))").alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of vectors of one length each, and their coordinates as a matrix."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            for start in range(0, len(rows), BLOCK):
                part = batch.take(pa.array(rows[start:start + BLOCK]))
                yield part, part.column("x").flatten().to_numpy().reshape(-1, size)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit the components on all usable vectors, for every vector length that occurs.

    What reaches the driver is one sum per coordinate and one per pair of coordinates, however many
    vectors there are.
    """
    grid = _grid(vectors)
    sums = grid.select("size", F.posexplode("x").alias("at", "x")).groupBy("size", "at").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).orderBy("size", "at").collect()
    rows, totals = {}, {}
    for r in sums:
        rows[r["size"]] = r["n"]
        totals.setdefault(r["size"], []).append(int(r["sum"]))
    middles = {size: np.array([(2 * s + rows[size]) // (2 * rows[size]) for s in total]) for size, total in totals.items()}
    sent = vectors.sparkSession.sparkContext.broadcast(middles)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of products after taking off the nearest whole number to the mean: exact for common sizes."""
        total = {}
        for _, x in _blocks(batches):
            size = x.shape[1]
            away = (x - sent.value[size]).astype(np.float64)
            total[size] = total.get(size, 0) + away.T @ away
        for size, products in total.items():
            i, j = np.triu_indices(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array(products[i, j])], names=["size", "i", "j", "product"])

    products = grid.mapInArrow(multiply, "size int, i int, j int, product double").groupBy("size", "i", "j").agg(
        F.sum("product").alias("product")).toArrow()
    found = {}
    for size, total in totals.items():
        mine = products.filter(pc.equal(products["size"], size))
        i, j, n = mine["i"].to_numpy(), mine["j"].to_numpy(), rows[size]
        covariance = np.zeros((size, size))
        covariance[i, j] = covariance[j, i] = mine["product"].to_numpy() / n
        off = np.array([(s - n * int(m)) / n for s, m in zip(total, middles[size])])
        covariance -= np.outer(off, off)
        values, basis = leading_pairs(covariance, components)
        scaled = basis / np.sqrt(values)
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
        found[size] = Whitening(n, total, values, basis, float(np.trace(covariance)), float(error))
    return found


def whiten(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate there.

    Reads ``vec_id`` and ``embedding`` and ignores other columns; repeated rows are kept. Vectors that are null
    or hold null or non-finite values are left out. Vectors of different lengths are whitened apart, each
    among those of its own length. Directions in which the vectors don't vary have no component, so
    equal or single vectors give no rows. ``deviation`` (the exact squared distance from the mean, times the
    squared number of vectors) is null where it exceeds a long.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            model = sent.value[x.shape[1]]
            k, n = len(model.values), model.rows
            middle = np.array([s // n for s in model.sums])
            away = x - middle
            rest = np.array([s - n * int(m) for s, m in zip(model.sums, middle)])
            white = (away - rest / n) @ (model.vectors / np.sqrt(model.values))
            wide = (float(np.abs(away).max(initial=0)) + 1) * n
            if wide * wide * x.shape[1] < 2 ** 62:
                deviation = np.square(n * away - rest).sum(1).tolist()
            else:
                exact = np.square(n * away.astype(object) - rest.astype(object)).sum(1)
                deviation = [int(d) if d < 2 ** 63 else None for d in exact]
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), pa.array(deviation, pa.int64()).take(row), pa.array(white.ravel()),
                 pa.array(np.tile(model.values / model.trace if k else [], len(x)), pa.float64()),
                 pa.array(np.full(len(row), model.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return _grid(vectors).mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                              "explained double, identity_error double")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit on all usable vectors and whiten them (see :func:`whiten`)."""
    return whiten(vectors, fit_whitening(vectors, components))
