"""Near-copies of documents: circulant MinHash signatures, banding and exact Jaccard checks.

A document's set holds its distinct word shingles. Two permutations give every coordinate of a
signature: the first places a shingle on a circle, the second, shifted by one place per
coordinate, ranks the places; a coordinate is the smallest rank. So a shingle's ranks are one slice of
one table. Documents that agree in a band of coordinates are candidates, and links are confirmed on
full sets.

Candidates don't need all pairs of a band's bucket: first each member is checked against one
document of the bucket, so a large group of copies costs one check per copy. Where that leaves a
bucket in several components, links between them are looked for by rare shingles: if two sets overlap
enough, they share one of the few rarest shingles of each. So texts that are made from one template
but differ too much are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, stored, texts_of, utf8_bytes
from ledgerflow.llm.components import components
from ledgerflow.llm.words import mix, shingle_hashes, word_hashes

SHINGLE = 5
BANDS, ROWS = 20, 4  # a pair with similarity 0.85 shares no band once in two million times
CELLS = 64  # a power of two
_CIRCLE = 1 << 20

_ranks: list[np.ndarray] = []  # the second permutation, cut into all its slices


def _slices() -> np.ndarray:
    """Row p has the ranks, one per coordinate, of a shingle placed at p."""
    if not _ranks:
        order = np.random.default_rng(20240301).permutation(_CIRCLE).astype(np.uint32)
        order = np.append(order, order[:BANDS * ROWS])
        _ranks.append(np.lib.stride_tricks.sliding_window_view(order, BANDS * ROWS))
    return _ranks[0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash of one set of 64-bit shingle hashes (not empty)."""
    places = np.unique((shingles * np.uint64(0xD1342543DE82EF95)) >> np.uint64(44))
    ranks, least = _slices(), None
    for i in range(0, len(places), 512):
        part = ranks[places[i:i + 512]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingles per text; with fewer words than a shingle, the whole sequence as one."""
    words, firsts = word_hashes(*utf8_bytes(texts))
    shingles = shingle_hashes(words, SHINGLE)
    for start, end in zip(firsts[:-1], firsts[1:]):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start:end - SHINGLE + 1])
        elif end > start:
            yield shingle_hashes(words[start:end], int(end - start)) ^ np.uint64(end - start)
        else:
            yield words[:0]


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and a key per band (null if empty)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
        for block in blocks_of(batches):
            sizes, digests, keys = [], [], []
            for found in text_sets(block.column("text")):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None)
                    keys.append(None)
                    continue
                digests.append(np.array([found.sum(), mix(found).sum()]).tobytes())
                bands = mix((signature(found).reshape(BANDS, ROWS) * weights).sum(axis=1)
                            + np.arange(BANDS, dtype=np.uint64))
                keys.append(bands.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([s.view(np.int64) for s in text_sets(block.column("text"))],
                                                  pa.list_(pa.int64()))], names=["doc_id", "shingles"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(collect, f"doc_id {kind}, shingles array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in ``ids`` (column ``member``).

    The ids are written first: Spark then knows their size, and shuffles the texts only where
    the ids are too many to broadcast.
    """
    ids = stored(ids.select(F.col("member").alias("doc_id")).distinct(), "wanted")
    wanted = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return stored(_full_sets(wanted).withColumnRenamed("doc_id", "member"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap enough."""
    shared = "size(array_intersect(shingles, shingles_b))"
    return pairs.join(sets.withColumnRenamed("member", "a"), "a").join(
        sets.select(F.col("member").alias("b"), F.col("shingles").alias("shingles_b")), "b"
    ).where(f"100L * {shared} >= {int(percent)}L * (size(shingles) + size(shingles_b) - {shared})").select("a", "b")


def _rarest(shared: DataFrame, percent: int) -> DataFrame:
    """Per member its first shingles in the common order, and how many of the shared ones fall in each cell.

    ``shared`` holds a list of ``n, shingle`` per member: its shingles that other components have too.
    The order puts a member's other shingles first; ``own`` counts them.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shared")
            ends = np.cumsum(lists.value_lengths().to_numpy())
            counts, shingles = (lists.flatten().field(name).to_numpy() for name in ("n", "shingle"))
            own, rare, cells = [], [], []
            for size, start, end in zip(batch.column("size").to_pylist(), [0, *ends[:-1]], ends):
                found = shingles[start:end]
                own.append(size - len(found))
                wanted = max(0, size * (100 - percent) // 100 + 1 - own[-1])
                rare.append(found[np.lexsort((found, counts[start:end]))[:wanted]])
                cells.append(np.bincount(found & (CELLS - 1), minlength=CELLS).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("member", "component", "size")), pa.array(own, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(cells, pa.list_(pa.int32()))],
                names=["member", "component", "size", "own", "rare", "cells"])
    kind = shared.schema["member"].dataType.simpleString()
    return shared.mapInArrow(
        pick, f"member {kind}, component {kind}, size long, own long, rare array<long>, cells array<int>")


def _pairs_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (``member, component, size``) of different components that may be similar enough.

    All shingles stand in one order: first those of a single component, then the others, rare ones
    first. Two sets that overlap by ``percent`` differ in few shingles, so the first one they share is
    among the first of both. What they share is also bounded by what each has left after it, and
    by the smaller count in every cell of hashes; pairs that these bounds rule out are never compared.
    """
    rows = members.join(sets, "member").select("member", "component", "size", F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low <> high").select("shingle", "n")
    shared = rows.join(common, "shingle").groupBy("member", "component", "size").agg(
        F.collect_list(F.struct("n", "shingle")).alias("shared"))
    first = stored(_rarest(shared, int(percent)), "rare").select(
        "member", "component", "size", "own", "cells", F.posexplode("rare").alias("place", "shingle")
    ).withColumn("rest", F.expr("size - own - place")).drop("own", "place")
    # Members of a shingle's largest component are not paired with each other.
    main = first.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")
    ).where("parts > 1").drop("parts")
    first = first.join(main, "shingle")
    others = first.where("component <> main").select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in ("member", "component", "size", "rest", "cells")])
    enough = f">= {int(percent)} * (size + size_a)"
    return others.join(first, "shingle").where(
        "component <> component_a AND (component = main OR member < member_a)"
        f" AND {100 + int(percent)} * least(rest, rest_a) {enough}"
        f" AND {100 + int(percent)} * aggregate(zip_with(cells, cells_a, (x, y) -> least(x, y)), 0L, (s, x) -> s + x) {enough}"
    ).select(F.col("member_a").alias("a"), F.col("member").alias("b")).distinct()


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Reads ``doc_id`` (not null) and ``text`` and ignores other columns. Returns per document
    ``n_shingles``, ``component_id`` (the smallest document it is linked with over any number of
    links, itself included) and ``kept`` (that is the document itself). Texts that are null or hold
    no word have an empty set and link with nothing; equal sets always link.
    """
    signed = stored(_signed(docs), "signed")
    # Documents with equal sets are one class from here on.
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("member"), F.first("n_shingles").alias("size"),
        F.min_by("bands", "doc_id").alias("bands")), "classes")
    members = classes.select("member", F.explode("bands").alias("key"))
    # Each bucket draws its own hub, so a group of copies is checked against several of them.
    hubs = members.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("member", "key"), "member")).alias("hub"), F.count("*").alias("n")
    ).where("n > 1").select("key", "hub.member").withColumnRenamed("member", "hub")
    members = stored(members.join(hubs, "key"), "buckets")
    pairs = stored(members.where("member <> hub").select(F.col("member").alias("a"), F.col("hub").alias("b")).distinct(),
                   "pairs")
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("member")))
    links = stored(_confirmed(pairs, sets, percent), "links")

    # Buckets that still hold several components; every member was in a pair with its hub.
    placed = members.join(components(links).withColumnRenamed("node", "member"), "member", "left").select(
        "key", "member", F.coalesce("component", "member").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = stored(placed.join(mixed.select("key"), "key").select("member", "component").distinct().join(
        classes.select("member", "size"), "member"), "apart")
    pairs = stored(_pairs_between(apart, sets, percent), "pairs")
    links = links.unionByName(_confirmed(pairs, sets, percent))

    group = components(links).withColumnRenamed("node", "member")
    named = classes.select("digest", "member").join(group, "member", "left").select(
        "digest", F.coalesce("component", "member").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("component_id") == F.col("doc_id"))
