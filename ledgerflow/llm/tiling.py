"""Benchmark decontamination by greedy string tiling.

Benchmark items and documents that share seeds (runs of five words) are paired; then the longest
common runs are marked, one after the other and never overlapping, down to runs of five words. The
share of an item's words that lie in marked runs is its coverage, which a passage reaches even when
its parts stand in another order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, texts_of, utf8_bytes
from ledgerflow.llm.words import NOT_ALPHANUMERIC, prefix_hash, range_hash, shingle_hashes, word_hashes

SEED = 5
PART_BYTES = 32_000_000  # benchmark text that is sent to the executors at a time


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (start in item, start in text, words) per tile.

    Running Karp-Rabin: for each length, from the longest that can still match, windows of
    unmarked words are compared by hash, and equal ones are marked. Ties go to the earlier start.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    hash_item, hash_text, found = prefix_hash(item), prefix_hash(text), []

    def windows(running: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        start = np.flatnonzero(taken[n:] == taken[:len(taken) - n])
        return start, range_hash(running, start, start + n)

    def common(n: int) -> tuple:
        a, b = windows(hash_item, free_item, n), windows(hash_text, free_text, n)
        return a, b, np.isin(b[1], a[1])

    low, n = least, min(len(item), len(text))
    while low <= n:
        # The longest common length, by bisection: a common run contains all shorter ones.
        shortest, longest = low - 1, n
        while shortest < longest:
            middle = (shortest + longest + 1) // 2
            if common(middle)[2].any():
                shortest = middle
            else:
                longest = middle - 1
        n = shortest
        if n < least:
            break
        (starts, hashes), (starts_text, hashes_text), hit = common(n)
        where = defaultdict(list)
        for start, code in zip(starts_text[hit].tolist(), hashes_text[hit].tolist()):
            where[code].append(start)
        for start, code in zip(starts.tolist(), hashes.tolist()):
            if not free_item[start:start + n].all():
                continue
            for other in where.get(code, ()):
                if free_text[other:other + n].all():
                    free_item[start:start + n] = free_text[other:other + n] = False
                    found.append((start, other, n))
                    break
        n -= 1 if not common(n)[2].any() else 0
    return found


class Seeds:
    """A part of the benchmark: item words, and where each seed stands."""

    def __init__(self, ids: list, texts: pa.Array):
        words, firsts = word_hashes(*utf8_bytes(texts), breaks=NOT_ALPHANUMERIC, split_unspaced=True)
        self.ids, self.items, code, item, at = ids, [], [], [], []
        self.short = defaultdict(list)  # items without a seed, by their whole sequence of words
        for i, (start, end) in enumerate(zip(firsts[:-1], firsts[1:])):
            self.items.append(words[start:end])
            if 0 < end - start < SEED:
                self.short[words[start:end].tobytes()].append(i)
            found = shingle_hashes(words[start:end], SEED)
            code.append(found)
            item.append(np.full(len(found), i))
            at.append(np.arange(len(found)))
        code, item, at = (np.concatenate([*x, np.zeros(0, d)]).astype(d) for x, d in (
            (code, np.uint64), (item, np.int64), (at, np.int64)))
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.at = code[order], item[order], at[order]
        self.marks = np.zeros(1 << 22, bool)  # a quick test that most words fail
        self.marks[self.code >> np.uint64(42)] = True

    def leaks(self, words: np.ndarray, seeds: np.ndarray, coverage: float) -> Iterator[tuple]:
        """(item, words, covered words, tiles) for the items that a document covers enough."""
        near = np.flatnonzero(self.marks[seeds >> np.uint64(42)])
        near = near[np.isin(seeds[near], self.code)]
        if not len(near):
            return
        codes = np.unique(seeds[near])
        first, last = np.searchsorted(self.code, codes), np.searchsorted(self.code, codes, side="right")
        rows = np.concatenate([np.arange(a, b) for a, b in zip(first, last)])
        for i in np.unique(self.item[rows]):
            words_of = self.items[i]
            # Tiles lie inside the words that shared seeds touch; too few of those can't be enough.
            touched, mine = np.zeros(len(words_of), bool), rows[self.item[rows] == i]
            touched[(self.at[mine][:, None] + np.arange(SEED)).ravel()] = True
            if touched.sum() < coverage * len(words_of):
                continue
            here = np.zeros(len(words), bool)
            spots = near[np.isin(seeds[near], self.code[mine])]
            here[(spots[:, None] + np.arange(SEED)).ravel()] = True
            kept = np.flatnonzero(here)
            # Only seeded stretches matter; a value of its own keeps each two of them apart.
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            text = np.insert(words[kept], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
            found = tiles(words_of, text)
            covered = sum(n for _, _, n in found)
            if covered >= coverage * len(words_of):
                yield self.ids[i], len(words_of), covered, len(found)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items whose words the document covers to ``coverage``.

    Reads ``doc_id`` and ``text``, ``item_id`` and ``text``; other columns are ignored. Words are
    runs of letters and digits, compared without case. Returns ``doc_id``, ``item_id``,
    ``item_words``, ``covered_words`` and ``n_tiles``. Null or empty texts cover nothing. Chinese and
    Japanese characters count as words. Any text may hold an item of fewer than five words by
    chance; such an item is reported where it is the whole text. A benchmark larger
    than 32 MB is searched in several passes, so what is sent to executors stays bounded.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", F.lower("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(size) // PART_BYTES
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, item_words int, covered_words int, n_tiles int"
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).distinct().toArrow()
        seeds = docs.sparkSession.sparkContext.broadcast(
            (rows["item_id"].to_pylist(), rows["text"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            known = Seeds(*seeds.value)
            for block in blocks_of(batches):
                words, firsts = word_hashes(*utf8_bytes(block.column("text")), breaks=NOT_ALPHANUMERIC, split_unspaced=True)
                codes, leaks = shingle_hashes(words, SEED), []
                # Documents without any seed are passed over at once.
                hits = np.flatnonzero(known.marks[codes >> np.uint64(42)])
                rows = np.unique(np.searchsorted(firsts, hits, side="right") - 1)
                for row in rows.tolist():
                    start, end = firsts[row], firsts[row + 1]
                    if end - start >= SEED:
                        leaks += [(row, *leak) for leak in known.leaks(
                            words[start:end], codes[start:end - SEED + 1], coverage)]
                if known.short:
                    size = np.diff(firsts)
                    for row in np.flatnonzero((size > 0) & (size < SEED)).tolist():
                        leaks += [(row, known.ids[i], size[row], size[row], 1)
                                  for i in known.short.get(words[firsts[row]:firsts[row + 1]].tobytes(), ())]
                row, item, *counts = zip(*leaks) if leaks else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pc.take(block.column("doc_id"), pa.array(row, pa.int64())),
                     pa.array(item, rows_type), *[pa.array(c, pa.int32()) for c in counts]],
                    names=["doc_id", "item_id", "item_words", "covered_words", "n_tiles"])

        rows_type = rows.schema.field("item_id").type
        leaks = texts_of(docs).withColumn("text", F.lower("text")).mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found
