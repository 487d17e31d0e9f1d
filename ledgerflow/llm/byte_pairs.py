"""Byte-level BPE: encode whole texts to token ids and decode them again.

Spark deals out the documents; each task cuts a block of texts into pieces by the split pattern and
encodes the distinct pieces that it has not met yet, all at once in numpy: a matrix holds the pieces
that have equally many tokens, and every step merges the leftmost lowest-ranked pair of each row, so
that the matrix loses a column and takes in the pieces of the next length. Documents are then put
together from their encoded pieces, and decoded by taking each id's bytes from the vocabulary. Memory
is bounded by the block and the table of pieces, never by a partition.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, file_bytes, texts_of

# The published split pattern of the rank files: contractions, then letters, digits or other
# signs with one leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 1_000_000
PIECES_KEPT = 300_000
LONG_PIECE = 512  # bytes; the work on a row of the matrix grows with the square of its length
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes distinct pieces of text and remembers them while the table stays small."""

    def __init__(self, rank_file: bytes):
        self.ranks = ranks = {base64.b64decode(token): int(rank)
                              for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.split = regex.compile(SPLIT)
        vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            vocabulary[rank] = token
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        pairs = sorted((ranks[token[:i]] * len(vocabulary) + ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        pairs.append((np.iinfo(np.int64).max, NO_PAIR))
        self.pairs, self.made = np.array(pairs, np.int64).T.copy()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = self.merged(self.byte_ids[:, None], self.byte_ids)
        self.ids: dict[str, bytes] = {}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that neighbours merge to, which is also the rank of their pair, or NO_PAIR."""
        pair = left.astype(np.int64) * len(self.vocabulary) + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.made[place], NO_PAIR).astype(np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and keep their token ids (as int32 bytes)."""
        by_length = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.ids[piece] = np.array([self.ranks[raw]], "<i4").tobytes()
            elif len(raw) > LONG_PIECE:
                self.ids[piece] = self.encode_long(raw)
            else:
                by_length[len(raw)].append(piece)
        width = max(by_length, default=1)
        names = np.empty(0, object)
        tokens, ranks = np.empty((0, width), np.int32), np.empty((0, width - 1), np.int32)
        for width in range(width, 1, -1):  # a piece of one token was found among the tokens
            if width in by_length:
                raw = np.frombuffer("".join(by_length[width]).encode(), np.uint8).reshape(-1, width)
                names = np.concatenate([names, np.array(by_length[width], object)])
                tokens = np.concatenate([tokens, self.byte_ids[raw]])
                ranks = np.concatenate([ranks, self.byte_pairs[raw[:, :-1], raw[:, 1:]]])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            done, more = best == NO_PAIR, best != NO_PAIR
            self.ids.update(zip(names[done], tokens[done].astype("<i4").view(f"V{4 * width}").ravel().tolist()))
            names, tokens, ranks, at, best = names[more], tokens[more], ranks[more], at[more], best[more]
            row = np.arange(len(at))
            tokens[row, at] = best
            tokens = tokens[np.arange(width) != at[:, None] + 1].reshape(len(at), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(at), width - 2)
            for changed, first in ((at > 0, at - 1), (at < width - 2, at)):  # the pairs around the new token
                i, j = row[changed], first[changed]
                ranks[i, j] = self.merged(tokens[i, j], tokens[i, j + 1])

    def encode_long(self, raw: bytes) -> bytes:
        """The same for one long piece: its pairs wait in a heap, by rank and place."""
        size = len(raw)
        before, after = np.arange(-1, size).tolist(), np.arange(1, size + 2).tolist()

        def waiting(start: int) -> int | None:
            middle = after[start]
            rank = self.ranks.get(raw[start:after[middle]]) if middle < size else None
            return None if rank is None else (rank << 40) + start

        heap = [pair for pair in map(waiting, range(size)) if pair is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            start = pair & (1 << 40) - 1
            if after[start] and waiting(start) == pair:  # else one of its tokens has merged since
                middle = after[start]
                after[start], after[middle] = after[middle], 0
                before[after[start]] = start
                for changed in (before[start], start):
                    if changed >= 0 and (pair := waiting(changed)) is not None:
                        heappush(heap, pair)
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[raw[start:after[start]]])
            start = after[start]
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of every text."""
        cut = [self.split.findall(text) for text in texts]
        pieces = set().union(*cut)
        if len(self.ids) + len(pieces) > PIECES_KEPT:
            self.ids = {piece: self.ids[piece] for piece in pieces if piece in self.ids}
        self.learn(pieces.difference(self.ids))
        coded = [b"".join(map(self.ids.__getitem__, found)) for found in cut]
        ends = np.cumsum([0] + [len(ids) // 4 for ids in coded]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        tokens = self.vocabulary.take(ids.values)
        marks = np.frombuffer(tokens.buffers()[1], np.int64)[ids.offsets.to_numpy()]
        return pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(marks), tokens.buffers()[2]]).cast(pa.binary())


_encoders: dict[int, PieceEncoder] = {}  # one per Python worker, reused by its later tasks


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``,
    ``token_ids ARRAY<INT>`` and ``decoded BINARY``, one row per input row. A null or empty text
    has no tokens and decodes to no bytes. No special tokens are added or recognised.
    ``rank_file`` holds one base64 token and its rank per line; it defaults to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = file_bytes(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, limit=BLOCK_BYTES):
            key = hash(ranks.value)
            if key not in _encoders:
                _encoders.clear()
                _encoders[key] = PieceEncoder(ranks.value)
            ids = _encoders[key].encode(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids, _encoders[key].decode(ids)],
                                             names=["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: token count, and SHA-256 of the ids (decimal, comma-joined) and decoded bytes."""
    return encode_texts(docs, rank_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
