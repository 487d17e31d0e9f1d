"""Near-copies among embeddings, found with an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. Every vector lies in one cell and
looks for neighbours in the cells nearest to it, taken in the order of the summed distances of both
halves. How many cells that takes is measured: brute force finds the neighbours of some vectors,
and cells are visited until the target share of those neighbours is reached. Each of these vectors
counts the same and exact copies count once, so a large group of copies doesn't decide for the
others. Cosines are then computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import stored
from ledgerflow.llm.components import components

CODEBOOK_SAMPLE = 10_000
PROBE_SAMPLE = 2_000
LEAST_PROBES = 50  # with neighbours; fewer say too little
TARGET_RECALL = 0.999
CELL_ROWS = 32  # vectors per cell on average
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.square(half).sum(1)[:, None] - 2 * half @ book.T + np.square(book).sum(1)


def _codebook(half: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of one half of the sampled vectors."""
    rng = np.random.default_rng(7)
    book = half[rng.permutation(len(half))[:size]].copy()
    for _ in range(rounds):
        near = _distances(half, book).argmin(1)
        count = np.bincount(near, minlength=len(book))
        for d in range(half.shape[1]):
            total = np.bincount(near, half[:, d], len(book))
            book[:, d] = np.where(count > 0, total / np.maximum(count, 1), book[:, d])
    return book


class MultiIndex:
    """The two codebooks, and the order in which a vector visits their cells."""

    def __init__(self, sample: np.ndarray, rows: int):
        size = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, min(256, len(sample))))
        self.cut = sample.shape[1] // 2
        self.books = [_codebook(sample[:, :self.cut], size), _codebook(sample[:, self.cut:], size)]
        self.visits = 1

    def cells(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first."""
        near = [_distances(half, book) for half, book in zip((x[:, :self.cut], x[:, self.cut:]), self.books)]
        order = [d.argsort(1, kind="stable") for d in near]
        sums = [np.take_along_axis(d, o, 1) for d, o in zip(near, order)]
        # The multi-sequence order needs the pair (i, j) only if (i + 1) * (j + 1) <= count: all pairs
        # with smaller ranks in both halves come first.
        size = sums[0].shape[1]
        i, j = np.nonzero(np.outer(np.arange(1, size + 1), np.arange(1, sums[1].shape[1] + 1)) <= count)
        both = sums[0][:, i] + sums[1][:, j]
        best = both.argsort(1, kind="stable")[:, :count]
        return np.take_along_axis(order[0], i[best], 1) * 4096 + np.take_along_axis(order[1], j[best], 1)


def _units(vectors: DataFrame) -> DataFrame:
    """Usable vectors, finite and not zero, at length one, with ``n``: how many values they have."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        "NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) AND exists(v, x -> x <> 0)")
    # A single value gets a zero beside it, which changes no cosine, so that there are two halves.
    usable = usable.select("vec_id", F.when(F.size("v") == 1, F.array_append("v", F.lit(0.0))).otherwise(F.col("v")).alias("v"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for n in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == n)))
                x = part.column("v").flatten().to_numpy().reshape(-1, n)
                x = x / np.abs(x).max(1, keepdims=True)  # keeps very large and small values in range
                x /= np.sqrt(np.square(x).sum(1, keepdims=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array([row.tobytes() for row in x], pa.binary()),
                     pa.array(np.full(len(x), n, np.int32))], names=["vec_id", "unit", "n"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return stored(usable.mapInArrow(scale, f"vec_id {kind}, unit binary, n int"), "units")


def _drawn(key: str, rows: int, most: int) -> Column:
    """Condition that draws about ``most`` of ``rows`` values of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(most)), F.lit(1 << 40)) < int(min(1, most / rows) * (1 << 40))


def _sample(units: DataFrame, drawn: DataFrame) -> np.ndarray:
    found = drawn.select("unit").toArrow()["unit"].combine_chunks()
    return _matrix(found) if len(found) else _matrix(units.limit(1).select("unit").toArrow()["unit"].combine_chunks())


def _ranks(order: np.ndarray, probe: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """At which visit each probe reaches the cell; the last one if it never does."""
    visited = order[probe] == cell[:, None]
    return np.where(visited.any(1), visited.argmax(1) + 1, order.shape[1])


def _visits(probe: np.ndarray, rank: np.ndarray, n: np.ndarray) -> int:
    """Visits that reach the target share of neighbours, on average over the probes that have any."""
    share = np.cumsum(np.bincount(rank, n / np.bincount(probe, n)[probe]))
    return int(np.searchsorted(share, TARGET_RECALL * share[-1]))


def _build(units: DataFrame, rows: int, least: float) -> MultiIndex:
    """Fit the codebooks on a sample and measure how many cells must be visited."""
    index = MultiIndex(_sample(units, units.where(_drawn("vec_id", rows, CODEBOOK_SAMPLE))), rows)
    kinds = units.agg(F.approx_count_distinct("unit")).first()[0]
    probes = _sample(units, units.where(_drawn("unit", kinds, PROBE_SAMPLE)).select("unit").distinct())
    depth = min(len(index.books[0]) * len(index.books[1]), 1024)
    order = np.concatenate([index.cells(probes[i:i + 200], depth) for i in range(0, len(probes), 200)])
    sent = units.sparkSession.sparkContext.broadcast((index, probes, order.astype(np.int32)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, probes, order = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                x = _matrix(batch.column("unit").slice(start, BLOCK))
                probe, row = np.nonzero(probes @ x.T >= least)
                pairs, count = np.unique(probe << 32 | index.cells(x, 1)[row, 0], return_counts=True)
                probe = pairs >> 32
                yield pa.RecordBatch.from_arrays(
                    [pa.array(probe), pa.array(_ranks(order, probe, pairs & 0xFFFFFFFF)), pa.array(count)],
                    names=["probe", "rank", "n"])

    found = (units.select("unit").distinct().mapInArrow(meet, "probe long, rank long, n long")
             .groupBy("probe", "rank").agg(F.sum("n").alias("n")).toArrow())
    probe, rank, n = (found[c].to_numpy() for c in ("probe", "rank", "n"))
    n = n - (rank == 1)  # every probe meets itself in its own cell
    probe, rank, n = probe[n > 0], rank[n > 0], n[n > 0]
    if len(np.unique(probe)) < LEAST_PROBES:
        # Neighbours as far away as a link allows, in random directions, stand in for those missing.
        away = np.random.default_rng(7).normal(size=probes.shape)
        away -= (away * probes).sum(1, keepdims=True) * probes
        away /= np.sqrt(np.square(away).sum(1, keepdims=True))
        made = least * probes + np.sqrt(max(0, 1 - least * least)) * away
        extra = np.arange(len(probes))
        probe, rank, n = (np.concatenate(x) for x in (
            (probe, extra + len(probes)), (rank, _ranks(order, extra, index.cells(made, 1)[:, 0])),
            (n, np.ones(len(probes), np.int64))))
    index.visits = _visits(probe, rank, n)
    return index


def _linked(pairs: pa.Table, least: float) -> pa.Table:
    """Links of one block of vectors with the members of a part of one cell.

    Returns per vector its number of links, and a vector that it is connected with here.
    """
    asks = pairs["asks"].to_numpy()
    if asks.all() or not asks.any():
        return pa.table({"vec_id": pairs["vec_id"][:0], "links": pa.array([], pa.int64()),
                         "other": pairs["vec_id"][:0]})
    ids, own = pairs["vec_id"].to_numpy(), pairs["own"].to_numpy()
    units, visits = pairs["unit"].combine_chunks(), pairs["visits"].combine_chunks()
    ask, answer = np.flatnonzero(asks), np.flatnonzero(~asks)
    hit = _matrix(units.take(pa.array(ask))) @ _matrix(units.take(pa.array(answer))).T >= least
    hit &= ids[ask][:, None] != ids[answer]
    # A pair meets twice if each visits the other's cell; then each counts its own side only.
    cells, which = np.unique(own[ask], return_inverse=True)
    lists = visits.flatten().to_numpy().reshape(len(ids), -1)[answer]
    back = np.stack([(lists == cell).any(1) for cell in cells])[which]
    links = np.zeros(len(ids), np.int64)
    links[ask], links[answer] = hit.sum(1), (hit & ~back).sum(0)
    # Smallest id reachable within the block.
    a, b = ids[ask].copy(), ids[answer].copy()
    while True:
        most = np.iinfo(np.int64).max
        new_a = np.minimum(a, np.where(hit, b, most).min(1))
        new_b = np.minimum(b, np.where(hit, new_a[:, None], most).min(0))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    other = np.empty_like(ids)
    other[ask], other[answer] = a, b
    kept = np.flatnonzero((links > 0) | (other != ids))
    return pa.table({"vec_id": ids[kept], "links": links[kept], "other": other[kept]})


def _links(units: DataFrame, rows: int, least: float) -> DataFrame:
    """Links among vectors of one length, as :func:`_linked` returns them for each part of a cell."""
    sent = units.sparkSession.sparkContext.broadcast(_build(units, rows, least))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                cells = sent.value.cells(_matrix(part.column("unit")), sent.value.visits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cells[:, 0].astype(np.int64)),
                     pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64()))],
                    names=["vec_id", "unit", "own", "visits"])

    kind = units.schema["vec_id"].dataType.simpleString()
    placed = stored(units.mapInArrow(
        place, f"vec_id {kind}, unit binary, own long, visits array<long>"), "placed")
    asking = placed.select("*", F.explode("visits").alias("cell"), F.lit(True).alias("asks"))
    answering = placed.select("*", F.col("own").alias("cell"), F.lit(False).alias("asks"))
    # Cells with many vectors are cut into parts, and so are those that ask there; each part of one
    # side meets each part of the other.
    parts = lambda side, name: side.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = parts(answering, "n_answer").join(parts(asking, "n_ask"), "cell")
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    columns = ["cell", "ask", "answer", "asks", "vec_id", "unit", "own", "visits"]
    dealt = (asking.join(sizes, "cell").withColumn("ask", mine("n_ask"))
             .withColumn("answer", F.explode(F.expr("sequence(0, n_answer - 1)"))).select(columns)
             .unionByName(answering.join(sizes, "cell").withColumn("answer", mine("n_answer"))
                          .withColumn("ask", F.explode(F.expr("sequence(0, n_ask - 1)"))).select(columns)))
    return stored(dealt.groupBy("cell", "ask", "answer").applyInArrow(
        lambda group: _linked(group, least), f"vec_id {kind}, links long, other {kind}"), "found")


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``least``.

    Reads ``vec_id`` (an integer, not null) and ``embedding`` and ignores other columns. Returns per vector
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vector reachable over links,
    itself included) and ``kept`` (that is the vector itself). Vectors that are null, zero, or hold null or
    non-finite values link with nothing, and vectors of different lengths don't link; each length that
    occurs has an index of its own. No link below the cosine is ever reported; about one in a
    thousand above it may be missed.
    """
    units = _units(vectors)
    ids = vectors.select("vec_id")
    found = None
    for n, rows in sorted(map(tuple, units.groupBy("n").count().collect())):
        part = _links(units.where(F.col("n") == n).drop("n"), rows, least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                          F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    group = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))).withColumnRenamed(
        "node", "vec_id")
    return ids.join(links, "vec_id", "left").join(group, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
