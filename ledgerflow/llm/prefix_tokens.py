"""Token counts of whole texts and of their prefixes, without encoding a prefix again.

For byte-pair merges with word ends, the last token of any prefix is the one token that ends there
and fits behind the last token of the prefix before it. So one left-to-right pass over a word stores
the token count at every prefix: the count where that last token begins, plus one. Words are
remembered per task, and a text's count at any word end is a running sum over its words, which also
answers where to cut a text for a token budget.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, file_bytes, texts_of

WORDS_KEPT = 600_000
PAIRS_KEPT = 1_000_000

# White space as Unicode defines it; str.split() also cuts at four control characters.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_CONTROLS = re.compile("[\x1c-\x1f]")


# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {b: chr(b) for b in _PLAIN} | {
    b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class PrefixCounter:
    """Counts the tokens of words and of every prefix of a word."""

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.normalize = tokenizer.normalizer.normalize_str
        settings = json.loads(tokenizer_json)
        self.pattern = regex.compile(
            settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        model = settings["model"]
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        # A token's birth is the rank of the merge that makes it; single characters exist at once.
        self.born = dict.fromkeys(vocab.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            made = vocab[left + right]
            self.merge[vocab[left], vocab[right]] = rank
            self.born[made], self.halves[made] = rank, (vocab[left], vocab[right])
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(end)}
        self.final = {t[:-len(end)]: i for t, i in vocab.items() if t.endswith(end)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, int] = {}
        # The piece at hand: per prefix, the last token and the token count (no word end yet).
        self.piece, self.last, self.inside = "", [-1], [0]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between the two tokens.

        Undoes their merges, latest first, and looks for a merge across the boundary that would
        have come before the merge which took one of the two neighbours away.
        """
        left_gone = right_gone = len(self.merge)
        while True:
            rank = self.merge.get((left, right))
            if rank is not None and rank < left_gone and rank <= right_gone:
                return False
            a, b = self.born[left], self.born[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                left_gone, left = a, self.halves[left][1]
            else:
                right_gone, right = b, self.halves[right][0]

    def _last(self, tokens: dict[str, int], piece: str, end: int) -> tuple[int, int]:
        """The last token of ``piece[:end]`` among ``tokens``, and where it begins."""
        last, fits = self.last, self.fits
        for start in range(max(0, end - self.longest), end):
            token = tokens.get(piece[start:end])
            if token is None:
                continue
            if not start:
                return token, 0
            pair = last[start], token
            fit = fits.get(pair)
            if fit is None:
                if len(fits) > PAIRS_KEPT:
                    fits.clear()
                fit = fits[pair] = self._fit(*pair)
            if fit:
                return token, start
        raise ValueError(f"no token ends at {end} in {piece!r}")

    def _take(self, piece: str) -> None:
        """Make ``piece`` the piece at hand; what it shares with the one before stays."""
        shared, most = 0, min(len(piece) - 1, len(self.last) - 1)
        while shared < most and piece[shared] == self.piece[shared]:
            shared += 1
        del self.last[shared + 1:], self.inside[shared + 1:]
        self.piece = piece
        for end in range(shared + 1, len(piece)):
            token, start = self._last(self.inner, piece, end)
            self.last.append(token)
            self.inside.append(self.inside[start] + 1)

    def prefix_counts(self, piece: str) -> list[int]:
        """Token counts of ``piece[:1]``, ``piece[:2]`` and so on, each taken as a whole word."""
        self._take(piece)
        return [self.inside[self._last(self.final, piece, end)[1]] + 1
                for end in range(1, len(piece) + 1)]

    def piece_count(self, piece: str) -> int:
        self._take(piece)
        return self.inside[self._last(self.final, piece, len(piece))[1]] + 1

    def pieces(self, word: str) -> list[str]:
        """The pieces of a normalized word, a character for each of their bytes."""
        return [piece if piece.isascii() and piece.isprintable() else "".join(map(_BYTE_SIGNS.__getitem__, piece.encode()))
                for piece in self.pattern.findall(word)]

    def learn(self, words: set[str]) -> None:
        """Remember the counts of words without white space; a special string is one token."""
        parts = {word: [word] for word in words}
        if self.special:
            for word in words:
                if "<" in word and self.special.search(word):
                    parts[word] = self.special.split(word)
        plain = {word: [piece for part in found[::2] for piece in self.pieces(self.normalize(part))]
                 for word, found in parts.items()}
        # In sorted order neighbours share most of their prefixes.
        counts = {piece: self.piece_count(piece)
                  for piece in sorted({piece for found in plain.values() for piece in found})}
        for word, found in plain.items():
            self.known[word] = len(parts[word]) // 2 + sum([counts[piece] for piece in found])

    def words(self, text: str) -> list[str]:
        return _SPACES.split(text) if _CONTROLS.search(text) else text.split()

    def running(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words of a text and the token count after each of them."""
        words, known = self.words(text), self.known
        self.learn(set(words).difference(known))
        counts = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        return words, np.cumsum(counts)

    def cut(self, text: str, words: list[str], running: np.ndarray, budget: int) -> int:
        """Characters in the longest prefix, up to a word's end or inside it, that fits the budget."""
        whole = int(np.searchsorted(running, budget, side="right"))
        if whole == len(words):
            return len(text)
        at = 0
        for word in words[:whole]:
            at = text.index(word, at) + len(word)
        word, used = words[whole], int(running[whole - 1]) if whole else 0
        if self.special and self.special.search(word) or len(self.normalize(word)) != len(word):
            return at
        at = text.index(word, at)
        for found in self.pattern.finditer(self.normalize(word)):
            piece, = self.pieces(found[0])
            counts = self.prefix_counts(piece)
            if used + counts[-1] > budget:
                if piece == found[0] and piece[0] != "'":  # one character per byte, not a contraction
                    at += max([i for i, n in enumerate(counts, 1) if used + n <= budget], default=0)
                return at
            used, at = used + counts[-1], at + len(found[0])
        return at


_counters: dict[int, PrefixCounter] = {}  # one per Python worker, reused by its later tasks


def count_tokens(docs: DataFrame, budget: int = 2048, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every whole text, and where to cut it to stay within ``budget`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens``, ``over_limit`` and ``budget_chars`` (characters of the longest prefix
    that fits the budget), one row per input row; a null text counts as empty. Special strings in
    a text are one token each, as the tokenizer reads them by default; none are added.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = file_bytes(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            key = hash(model.value)
            if key not in _counters:
                _counters.clear()
                _counters[key] = PrefixCounter(model.value)
            counter, totals, cuts = _counters[key], [], []
            texts = block.column("text").to_pylist()
            counter.learn({word for text in texts for word in counter.words(text)}
                          .difference(counter.known))
            for text in texts:
                words, running = counter.running(text)
                totals.append(int(running[-1]) if words else 0)
                cuts.append(len(text) if totals[-1] <= budget
                            else counter.cut(text, words, running, budget))
            if len(counter.known) > WORDS_KEPT:
                counter.known.clear()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("n_bytes"), pa.array(totals, pa.int64()),
                 pa.array(cuts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens", "budget_chars"])

    texts = texts_of(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, budget_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > budget).alias("over_limit"), "budget_chars")
