"""Language-model scores of whole texts: a log-bilinear neural model over an exact word count.

Every word belongs to a class: the most frequent words have one of their own, all others share one with
the words that end in the same two bytes. The neural part predicts the next class from the classes before
it; inside a shared class, words have their add-one share of the class's count. Together they give every
word a probability, unseen ones included, that sums to one.

Counting, training and scoring run over all documents. Tasks train on their own documents by
noise-contrastive estimation, and Spark averages their parameters between rounds. Counts of frequent
words are sent to the executors; those of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, stored, utf8_bytes
from ledgerflow.llm.words import LOWER, prefix_hash, range_hash, word_ranges

OWN_CLASS = 256  # words with a class of their own
ENDINGS = 256  # classes shared by all other words
KNOWN_WORDS = 200_000  # words at most whose counts are sent to executors
START, END = 0, 1  # classes: before a text (never predicted), after it

CONTEXT = 6  # classes that a prediction looks back on
SIZE = 32  # numbers per class
NOISE = 64  # noise classes per step of training
STREAMS, STEP = 64, 16  # a step takes STEP tokens in a row from each of STREAMS places
CHUNK = 2_000_000  # tokens that a task holds while training
RATE = 0.05
ROUNDS = (1, 7)  # eighths of the documents that each round of training reads


def _tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word of a block of texts, and each text's first word."""
    data, offsets = utf8_bytes(block.column("text"))
    data = LOWER[data]
    starts, ends, firsts = word_ranges(data, offsets)
    last = data[ends - 1].astype(np.int64)
    before = np.where(ends - starts > 1, data[ends - 2], 0)
    return range_hash(prefix_hash(data), starts, ends).view(np.int64), (before * 31 + last) % ENDINGS, firsts


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``word`` (a hash), ``ending`` (its shared class) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            words, endings, _ = _tokens(block)
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(endings[first]), pa.array(n.astype(np.int64))], names=["word", "ending", "n"])

    return docs.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words (by ascending hash), their classes, and totals of the shared classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    texts: int
    shared: np.ndarray  # per ending: occurrences and kinds of its words, and one for unseen words
    tokens: int
    kinds: int

    @property
    def frequency(self) -> np.ndarray:
        """How often each class occurs, one added."""
        own = np.ones(2 + OWN_CLASS)
        own[self.classes[self.classes < len(own)]] += self.counts[self.classes < len(own)]
        own[START], own[END] = 0, self.texts + 1
        return np.concatenate([own, self.shared])


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of a stored :func:`count_words` over ``texts`` documents.

    Only words at least as frequent as a limit come to the driver; the limit leaves at most KNOWN_WORDS.
    """
    level = F.floor(F.log2("n") * 4)
    sizes = counts.groupBy("ending", level.alias("level")).agg(
        F.count("*").alias("kinds"), F.sum("n").alias("n")).toArrow()
    ending, levels, kinds, n = (sizes[c].to_numpy() for c in ("ending", "level", "kinds", "n"))
    above = np.cumsum(np.bincount(levels, kinds)[::-1])[::-1] if len(levels) else np.zeros(0)
    known = counts.where(level >= int((above > KNOWN_WORDS).sum())).toArrow()
    word, its_ending, count = (known[c].to_numpy() for c in ("word", "ending", "n"))
    classes = 2 + OWN_CLASS + its_ending
    top = np.lexsort((word, -count))[:OWN_CLASS]
    shared = np.bincount(ending, n + kinds, ENDINGS) + 1 - np.bincount(its_ending[top], count[top] + 1, ENDINGS)
    classes[top] = 2 + np.arange(len(top))
    order = np.argsort(word)
    return Vocabulary(word[order], count[order], classes[order], texts, shared,
                      int(n.sum()) + texts, int(kinds.sum()) + (texts > 0))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[ends[1:]] - running[ends[:-1]]


def _as_classes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as classes (two bytes each), with sums over its known words and its other words."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = [f for f in docs.schema if f.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for block in blocks_of(batches):
            words, endings, firsts = _tokens(block)
            at = np.searchsorted(known.words, words).clip(max=max(0, len(known.words) - 1))
            hit = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
            classes, log = 2 + OWN_CLASS + endings, np.zeros(len(words))
            classes[hit], log[hit] = known.classes[at[hit]], np.log10(known.counts[at[hit]] + 1)
            shared = np.where(classes >= 2 + OWN_CLASS, log, 0)
            tokens = np.insert(classes, firsts[1:], END).astype("<u2")
            ends = (firsts + np.arange(len(firsts))) * 2
            rare = np.concatenate([[0], np.cumsum(~hit)])[firsts]
            yield pa.RecordBatch.from_arrays(
                [*[block.column(f.name) for f in others],
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.num_rows, [
                     None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(tokens)]).cast(pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[~hit])),
                 pa.array(_sums(hit.astype(np.int64), firsts)), pa.array(_sums(log, firsts)),
                 pa.array(_sums(shared, firsts))],
                names=[*[f.name for f in others], "classes", "rare", "n_known", "log_known", "log_shared"])

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in others)
    return docs.mapInArrow(encode, kinds + "classes binary, rare array<long>, n_known long, log_known double, "
                                           "log_shared double").withColumn("row", F.monotonically_increasing_id())


class LogBilinear:
    """Parameters: a context vector per class, a target vector and bias per class, a weight per place."""

    def __init__(self, frequency: np.ndarray):
        n, rng = len(frequency), np.random.default_rng(7)
        self.n, self.noise = n, frequency / frequency.sum()
        # Rows: context vectors, then target vectors with their bias, then weights; last comes the sum of
        # the squared steps that a row has made.
        self.values = np.zeros((2 * n + CONTEXT, SIZE + 2), np.float32)
        self.values[:2 * n, :SIZE] = rng.normal(0, 0.1, (2 * n, SIZE))
        self.values[n:2 * n, SIZE] = np.log(np.maximum(self.noise, 1e-12))
        self.values[2 * n:, 0] = 1 / CONTEXT
        self.values[:, SIZE + 1] = 1e-2

    def _move(self, first: int, rows: np.ndarray, steps: np.ndarray) -> None:
        """Add the steps of each row, scaled down by the steps that it has made already."""
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[order]
        cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        total, rows = np.add.reduceat(steps[order], cuts), rows[cuts] + first
        made = self.values[rows, SIZE + 1] + np.square(total).mean(1)
        self.values[rows, SIZE + 1] = made
        self.values[rows, :total.shape[1]] += (RATE / np.sqrt(made))[:, None] * total

    def _band(self, length: int) -> np.ndarray:
        """Matrix that turns CONTEXT + length context vectors into ``length`` weighted sums."""
        band, at = np.zeros((length, length + CONTEXT), np.float32), np.arange(length)
        for i, weight in enumerate(self.values[2 * self.n:, 0]):
            band[at, at + i] = weight
        return band

    def learn(self, tokens: np.ndarray, seed: int) -> None:
        """One pass over class ids by noise-contrastive estimation."""
        rng, n = np.random.default_rng(seed), self.n
        context, target = self.values[:n, :SIZE], self.values[n:2 * n, :SIZE + 1]
        length = -(-len(tokens) // (STREAMS * STEP)) * STEP
        padded = np.zeros(CONTEXT + length * STREAMS, np.int64)
        padded[CONTEXT:CONTEXT + len(tokens)] = tokens
        streams = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + length)[::length].T
        cumulated, expected = np.cumsum(self.noise), np.log(NOISE * np.maximum(self.noise, 1e-12)).astype(np.float32)
        guess = np.ones((STEP * STREAMS, SIZE + 1), np.float32)
        for t in range(0, length, STEP):
            ids = streams[t:t + STEP + CONTEXT]
            seen, wanted = context[ids].reshape(len(ids), -1), ids[CONTEXT:].ravel()
            band = self._band(STEP)
            guess[:, :SIZE] = (band @ seen).reshape(-1, SIZE)
            drawn = np.searchsorted(cumulated, rng.random(NOISE) * cumulated[-1])
            real, vectors, others = (wanted != START).astype(np.float32), target[wanted], target[drawn]
            with np.errstate(over="ignore"):  # an infinite odd is a chance of zero
                up = real / (1 + np.exp((guess * vectors).sum(1) - expected[wanted]))
                down = -real[:, None] / (1 + np.exp(expected[drawn] - guess @ others.T))
            back = (up[:, None] * vectors + down @ others)[:, :SIZE].reshape(STEP, -1)
            weights = back @ seen.T
            self._move(n, np.concatenate([wanted, drawn]), np.concatenate([up[:, None] * guess, down.T @ guess]))
            self._move(0, ids.ravel(), (band.T @ back).reshape(-1, SIZE))
            self._move(2 * n, np.arange(CONTEXT), np.array([[np.trace(weights, i)] for i in range(CONTEXT)]))

    def log_probabilities(self, tokens: np.ndarray, block: int = 512) -> np.ndarray:
        """log10 of each class's normalised probability after the classes before it (0 for START)."""
        context, target = self.values[:self.n, :SIZE], self.values[self.n + 1:2 * self.n, :SIZE + 1]
        longest, target = np.sqrt(np.square(target).sum(1).max()), np.ascontiguousarray(target.T)
        padded = np.concatenate([np.zeros(CONTEXT, np.int64), tokens])
        out, room = np.zeros(len(tokens)), np.empty((block, self.n - 1), np.float32)
        for t in range(0, len(tokens), block):
            wanted = tokens[t:t + block]
            guess = np.ones((len(wanted), SIZE + 1), np.float32)
            seen = context[padded[t:t + len(wanted) + CONTEXT]]
            guess[:, :SIZE] = sum(weight * seen[i:i + len(wanted)] for i, weight in enumerate(self.values[2 * self.n:, 0]))
            score = np.matmul(guess, target, out=room[:len(wanted)])
            most = np.sqrt(np.square(guess).sum(1).max()) * longest
            if most > 80:  # beyond the range of exp
                score -= score.max(1, keepdims=True)
            mine = score[np.arange(len(wanted)), np.maximum(wanted, 1) - 1].copy()
            np.exp(score, out=score)
            out[t:t + block] = np.where(wanted == START, 0, (mine - np.log(score.sum(1))) / np.log(10))
        return out


def _stream(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class ids of several texts in a row, with room before each so that contexts don't mix; their ends."""
    data, offsets = utf8_bytes(classes)
    ends = offsets // 2
    tokens = np.insert(data.view("<u2").astype(np.int64), np.repeat(ends[:-1], CONTEXT), START)
    return tokens, ends + CONTEXT * np.arange(len(ends))


def _train(coded: DataFrame, model: LogBilinear) -> LogBilinear:
    """Train on all rows: tasks start from the same parameters, which are then averaged by tokens."""
    sent = coded.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting, total = None, [], 0
        for block in blocks_of(batches, "classes", 2 * CHUNK):
            if own is None:
                own = LogBilinear.__new__(LogBilinear)
                own.__dict__.update(sent.value.__dict__, values=sent.value.values.copy())
            waiting.append(_stream(block.column("classes"))[0])
            total += len(waiting[-1])
            if sum(map(len, waiting)) >= CHUNK:
                own.learn(np.concatenate(waiting), total)
                waiting = []
        if waiting:
            own.learn(np.concatenate(waiting), total)
        if own is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(own.values))), pa.array(np.full(len(own.values), float(total))),
                 pa.FixedSizeListArray.from_arrays(pa.array(own.values.ravel()), SIZE + 2).cast(pa.list_(pa.float32()))],
                names=["row", "tokens", "v"])

    mean = [(F.sum(F.col("v")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"v{i}") for i in range(SIZE + 2)]
    found = (coded.select("classes").mapInArrow(learn, "row long, tokens double, v array<float>")
             .groupBy("row").agg(*mean).toArrow())
    if found.num_rows:
        model.values[found["row"].to_numpy()] = np.column_stack([found[f"v{i}"] for i in range(SIZE + 2)])
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 probability of every whole text under a model of the texts that aren't ``held_out``.

    Reads ``doc_id``, ``text`` and ``held_out`` (boolean; null counts as held out) and ignores other columns. Words
    are runs without ASCII white space, A-Z as a-z; a null or empty text has only the end token. Returns one
    row per input row, repeated ones included: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``base_score`` (by add-one word counts) and ``score``
    (by the model). Without training texts, all words are equally unknown.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(True)).alias("held_out"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stored(count_words(docs.where("NOT held_out")), "word_counts")
    vocabulary = learn_vocabulary(counts, docs.where("NOT held_out").count())
    coded = stored(_as_classes(docs, vocabulary), "classes")

    model, first = LogBilinear(vocabulary.frequency), 0
    for share in ROUNDS:
        part = F.pmod(F.xxhash64("row"), F.lit(8))
        model = _train(coded.where((part >= first) & (part < first + share) & ~F.col("held_out")), model)
        first += share
    sent = docs.sparkSession.sparkContext.broadcast((model, np.log10(vocabulary.shared)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shares = sent.value
        for block in blocks_of(batches, "classes"):
            tokens, ends = _stream(block.column("classes"))
            log = model.log_probabilities(tokens)
            rest = tokens >= 2 + OWN_CLASS
            log[rest] -= shares[tokens[rest] - 2 - OWN_CLASS]
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c) for c in kept], pa.array(np.diff(ends) - CONTEXT), pa.array(_sums(log, ends))],
                names=[*kept, "n_tokens", "log_model"])

    kept = ["row", "doc_id", "held_out", "n_known", "log_known", "log_shared"]
    kinds = ", ".join(f"{c} {coded.schema[c].dataType.simpleString()}" for c in kept)
    scored = coded.select(*kept, "classes").mapInArrow(score, kinds + ", n_tokens long, log_model double")
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("log")))
    n, log = F.coalesce("n", F.lit(0)), F.coalesce("log", F.lit(0.0))
    ends = F.lit(float(np.log10(vocabulary.texts + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + n + int(vocabulary.texts > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_known") + log + ends - F.col("n_tokens") * float(
            np.log10(vocabulary.tokens + vocabulary.kinds + 1))).alias("base_score"),
        (F.col("log_model") + F.col("log_shared") + log).alias("score"))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """:func:`score_texts` with a seventh of the documents, chosen by a checksum of their id, held out."""
    return score_texts(docs.withColumn("held_out", F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 7 = 2")))
