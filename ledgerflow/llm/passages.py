"""Remove passages that occur before, in the same document or in an earlier one.

A byte goes if some 100-byte string that covers it also starts earlier. Comparing all suffixes of a
corpus at once isn't possible, so each 100-byte string is first filed under its anchor: the smallest
hash among the 32-byte strings inside it. Equal strings have equal anchors, and neighbours mostly
share one, so a text falls into a few spans, each filed once. Anchors that occur only once are dropped.
The spans of the others are compared by anchor: their 100-byte strings are sorted by content, in
document order where that is equal, so all but the first of equal strings are repeats. A short phrase
in very many texts gives its anchor more spans than a task can hold; their strings become rows, and
Spark finds the first of equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, stored, texts_of, utf8_bytes
from ledgerflow.llm.words import prefix_hash, range_hash

LENGTH = 100
GRAM = 32
BATCH_BYTES = 4_000_000
SPANS_KEPT = 1_000_000
PIECE = 1 << 21  # longer texts are read in overlapping pieces


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per span of one text: the anchor's hash, and its first and last 100-byte string."""
    found = []
    for begin in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        part = data[begin:begin + PIECE + LENGTH - 1]
        if len(part) < LENGTH:
            break
        at = np.arange(len(part) - GRAM + 1)
        codes = range_hash(prefix_hash(part), at, at + GRAM)
        # Smallest hash in every window, the first one where several are equal: windows of doubling
        # width, then two that overlap.
        span, width, best = LENGTH - GRAM + 1, 1, at
        low = codes
        while 2 * width <= span:
            later = low[width:] < low[:-width]
            low, best = np.where(later, low[width:], low[:-width]), np.where(later, best[width:], best[:-width])
            width *= 2
        rest = span - width
        if rest:
            later = low[rest:] < low[:-rest]
            low, best = np.where(later, low[rest:], low[:-rest]), np.where(later, best[rest:], best[:-rest])
        first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        last = np.append(first[1:], len(best)) - 1
        found.append((low[first], first + begin, last + begin))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = utf8_bytes(block.column("text"))
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        yield row, data[start:end]


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """Anchors of each document, each with how often it has them (2 for more)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            rows, codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, data in _texts(block):
                code, count = np.unique(_anchors(data)[0], return_counts=True)
                rows.append(np.full(len(code), row))
                codes.append(code)
                counts.append(np.minimum(count, 2))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(np.concatenate(rows))),
                 pa.array(np.concatenate(codes).view(np.int64)),
                 pa.array(np.concatenate(counts).astype(np.int8))], names=["doc_id", "anchor", "n"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, anchor long, n byte")


def _spans(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Spans whose anchor is shared.

    A span that a task has already seen at an earlier place is surely a repeat: it needs no text
    and is not filed under its anchor, so common passages don't gather in one task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}  # the first place of each span so far
        for block in blocks_of(batches):
            ids, lists = block.column("doc_id").to_pylist(), block.column("anchors")
            out = []
            if len(seen) > SPANS_KEPT:
                seen.clear()
            texts = dict(_texts(block))
            for row in sorted(texts, key=ids.__getitem__):
                data, wanted = texts[row], lists[row].values.to_numpy()
                codes, first, last = _anchors(data)
                for i in np.flatnonzero(np.isin(codes.view(np.int64), wanted)).tolist():
                    start, end = int(first[i]), int(last[i]) + LENGTH
                    text = data[start:end].tobytes()
                    place, code = (ids[row], start), hash(text)
                    sure = seen.setdefault(code, place) < place
                    if not sure:
                        seen[code] = place
                        out.append([int(codes[i].view(np.int64)), row, start, end, text])
                    elif out and out[-1][0] is None and out[-1][1] == row and start <= out[-1][3]:
                        out[-1][3] = end  # goes on where the last sure repeat ended
                    else:
                        out.append([None, row, start, end, None])
            anchor, row, start, end, text = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), block.column("doc_id").take(pa.array(row, pa.int64())),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(text, pa.binary())],
                names=["anchor", "doc_id", "start", "end", "span"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(shared, "doc_id").mapInArrow(
        cut, f"anchor long, doc_id {kind}, start long, end long, span binary")


def _strings(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes: starts in the texts laid end to end, text numbers and hashes."""
    flat = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    count = np.maximum(0, sizes - length + 1)
    starts = np.arange(count.sum()) + np.repeat(ends - sizes - np.cumsum(count) + count, count)
    return starts, np.repeat(np.arange(len(texts)), count), range_hash(prefix_hash(flat), starts, starts + length)


def repeats(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``length`` bytes in the texts, and whether each also starts earlier.

    The texts' order is the order of their places. The starts count the texts laid end to end.
    """
    starts, _, codes = _strings(texts, length)
    # Only strings that occur twice need an order.
    found = np.sort(codes)
    twice = np.unique(found[1:][found[1:] == found[:-1]])
    again = np.zeros(len(starts), bool)
    if len(twice):
        rows = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes)
        order = rows[np.argsort(codes[rows], kind="stable")]
        again[order[1:]] = codes[order[1:]] == codes[order[:-1]]
    return starts, again


def _repeated(spans: DataFrame) -> DataFrame:
    """Ranges (of bytes) that repeat an earlier string, from spans that stand by anchor and place."""
    def flush(rows: pa.Table) -> pa.RecordBatch:
        texts = rows["span"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        starts, again = repeats(texts)
        hit = starts[again]
        base = np.cumsum(sizes) - sizes
        row = np.searchsorted(base, hit, side="right") - 1
        place = hit - base[row] + rows["start"].to_numpy()[row]
        edge = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(row) != 0))) if len(hit) else hit
        last = np.append(edge[1:], len(hit)) - 1 if len(hit) else hit
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks().take(pa.array(row[edge])), pa.array(place[edge]),
             pa.array(place[last] + LENGTH)], names=["doc_id", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("span").nbytes
            if size > BATCH_BYTES:
                rows = pa.Table.from_batches(held)
                codes = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(codes, codes[-1]))  # the last anchor may go on
                if whole:
                    yield flush(rows.slice(0, whole))
                    rows = rows.slice(whole)
                held, size = rows.to_batches(), rows["span"].nbytes
        if held and sum(b.num_rows for b in held):
            yield flush(pa.Table.from_batches(held))

    kind = spans.schema["doc_id"].dataType.simpleString()
    return (spans.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .select("anchor", "doc_id", "start", "span")
            .mapInArrow(compare, f"doc_id {kind}, start long, end long"))


def _repeated_rows(spans: DataFrame) -> DataFrame:
    """The ranges of ``_repeated``, one per string, without holding an anchor's spans in one task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, "span", 1_000_000):
            texts = block.column("span").to_pylist()
            starts, row, codes = _strings(texts)
            sizes = np.array([len(t) for t in texts])
            place = starts - (np.cumsum(sizes) - sizes - block.column("start").to_numpy())[row]
            yield pa.RecordBatch.from_arrays(
                [block.column("anchor").take(pa.array(row)), pa.array(codes.view(np.int64)),
                 block.column("doc_id").take(pa.array(row)), pa.array(place)],
                names=["anchor", "code", "doc_id", "start"])

    kind = spans.schema["doc_id"].dataType.simpleString()
    strings = spans.select("anchor", "doc_id", "start", "span").mapInArrow(
        cut, f"anchor long, code long, doc_id {kind}, start long")
    place = F.struct("doc_id", "start")
    first = stored(strings.groupBy("anchor", "code").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first")
    return strings.join(first, ["anchor", "code"]).where(place > F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte ranges of each document that repeat an earlier string of 100 bytes or more.

    Returns ``doc_id`` and ``ranges`` (an array of ``start`` and ``end``, which may overlap) for the
    documents that have any.
    """
    texts = texts_of(docs).where(F.octet_length("text") >= LENGTH)
    anchors = _anchor_rows(texts)
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.select("doc_id", "anchor").join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"))
    spans = stored(_spans(texts, wanted), "spans")
    ranges = spans.where("span IS NULL").select("doc_id", "start", "end")
    filed = spans.where("span IS NOT NULL")
    large = stored(filed.groupBy("anchor").agg(F.sum(F.col("end") - F.col("start")).alias("size"))
                   .where(F.col("size") > BATCH_BYTES).select("anchor"), "large")
    if not large.isEmpty():  # few, as each has megabytes
        ranges = ranges.unionByName(_repeated_rows(filed.join(F.broadcast(large), "anchor", "left_semi")))
        filed = filed.join(F.broadcast(large), "anchor", "left_anti")
    ranges = ranges.unionByName(_repeated(filed))
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Every document without the bytes that repeat an earlier 100-byte string.

    Reads ``doc_id`` (not null, no value twice) and ``text`` and ignores other columns. Returns per
    document ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining bytes,
    which may not be valid UTF-8 where a run ends inside a character). Earlier means a smaller
    ``doc_id``, or an earlier start in the same document; strings are judged on the input. Null and
    short texts lose nothing. With ``whole_characters`` a character goes only if all its bytes do, so
    the rest is valid text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            rows = []
            for (row, data), ranges in zip(_texts(block), block.column("ranges")):
                change = np.zeros(len(data) + 1, np.int32)
                if ranges.is_valid:
                    found = ranges.values
                    np.add.at(change, found.field("start").to_numpy(), 1)
                    np.add.at(change, found.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters and len(data):
                    begins = np.append(True, data[1:] & 0xC0 != 0x80)
                    gone = np.logical_and.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *[pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).join(repeated_passages(docs), "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What was removed from each document, and the SHA-256 of the rest."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
