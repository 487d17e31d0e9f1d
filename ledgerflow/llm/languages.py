"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines over hashed letter trigrams: one per family against the others, and
one for every two languages of a family, whose votes decide. They are fitted on a bounded sample
of labelled texts and then score every whole text as the mean weight of its trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, texts_of, utf8_bytes
from ledgerflow.llm.words import LOWER, NOT_ALPHANUMERIC

# ISO 639-1 codes of close relatives; a language listed nowhere is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}
BUCKETS = 4096
SAMPLE = 4000
_SCALE = 50.0  # brings trigram frequencies to the size at which the unit margin is met early


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket per byte position; BUCKETS where no trigram of one text begins."""
    signs = LOWER[data].astype(np.uint32)
    signs[NOT_ALPHANUMERIC[data]] = 32
    signs[data < 65] = 32  # digits tell nothing
    out = np.full(len(data), BUCKETS, np.uint16)
    if len(data) > 2:
        code = signs[:-2] * np.uint32(65536) + signs[1:-1] * np.uint32(256) + signs[2:]
        out[:-2] = (code * np.uint32(2654435761)) >> np.uint32(20)
        out[:-2][code == 0x202020] = BUCKETS
    ends = offsets[1:]
    for back in (1, 2):
        last = ends - back
        out[last[last >= offsets[:-1]]] = BUCKETS
    return out


def _frequencies(docs: DataFrame) -> DataFrame:
    """Trigram frequencies of each text: (lang, vector of float16 as bytes)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            data, offsets = utf8_bytes(block.column("text"))
            grams, rows = _trigrams(data, offsets), []
            for start, end in zip(offsets[:-1], offsets[1:]):
                found = np.bincount(grams[start:end], minlength=BUCKETS + 1)[:BUCKETS]
                rows.append((found / max(1, found.sum()) * _SCALE).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(rows, pa.binary())],
                                             names=["lang", "vector"])
    return docs.select("lang", "text").mapInArrow(count, "lang string, vector binary")


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights (the bias last) of a linear SVM with squared hinge loss; y is 1 or -1.

    Both classes weigh the same in all, however many rows they have.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    rate = 1 / (2 * (np.square(x).sum(axis=1) + 1).max() + penalty)
    w = last = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):  # accelerated gradient descent
        at = w + (w - last) * (step / (step + 3))
        short = np.maximum(0, 1 - y * (x @ at[:-1] + at[-1])) * share * y
        slope = -2 * np.append(short @ x, short.sum()) + penalty * np.append(at[:-1], 0)
        last, w = w, (at - rate * slope).astype(np.float32)
    return w


class LanguageModel:
    """Fitted weights: a column per family, then a column per two languages of one family."""

    def __init__(self, langs: np.ndarray, x: np.ndarray, families: dict[str, list[str]]):
        self.langs = sorted(set(langs))
        member = {lang: name for name, found in families.items() for lang in found}
        of = [member.get(lang, lang) for lang in self.langs]
        self.families = sorted(set(of))
        self.family = np.array([self.families.index(name) for name in of], np.int64)
        self.pairs = [(a, b) for a, b in combinations(range(len(self.langs)), 2) if of[a] == of[b]]
        index = np.array([self.langs.index(lang) for lang in langs], np.int64)
        columns = []
        if len(self.families) > 1:
            columns += [_fit(x, np.where(self.family[index] == f, 1, -1).astype(np.float32))
                        for f in range(len(self.families))]
        elif self.families:
            columns.append(np.append(np.zeros(BUCKETS), 9).astype(np.float32))
        for a, b in self.pairs:
            rows = (index == a) | (index == b)
            columns.append(_fit(x[rows], np.where(index[rows] == a, 1, -1).astype(np.float32)))
        weights = np.array(columns, np.float32).reshape(-1, BUCKETS + 1)
        self.bias = weights[:, -1].astype(np.float64)
        self.weights = np.vstack([weights[:, :-1].T * _SCALE, np.zeros(len(weights), np.float32)])

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: index of the language, and the confidence from 0 to 1."""
        grams = _trigrams(data, offsets)
        n = len(offsets) - 1
        sums, count = np.zeros((n, self.weights.shape[1])), np.ones(n)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            found = np.bincount(grams[start:end], minlength=BUCKETS + 1)
            found[BUCKETS] = 0
            sums[i], count[i] = found @ self.weights, max(1, found.sum())
        sure = 1 / (1 + np.exp(-4 * np.clip(sums / count[:, None] + self.bias, -9, 9)))
        family = sure[:, :len(self.families)]
        best = family.argmax(axis=1)
        votes, trust = np.zeros((n, len(self.langs))), np.zeros((n, len(self.langs)))
        votes[self.family[None, :] != best[:, None]] = -1e9
        against = np.zeros(len(self.langs))
        for (a, b), p in zip(self.pairs, sure[:, len(self.families):].T):
            votes[:, a] += (p >= 0.5) + p / 1e3
            votes[:, b] += (p < 0.5) + (1 - p) / 1e3
            trust[:, a] += p
            trust[:, b] += 1 - p
            against[[a, b]] += 1
        lang = votes.argmax(axis=1)
        rows = np.arange(n)
        within = np.where(against[lang] > 0, trust[rows, lang] / np.maximum(1, against[lang]), 1)
        return lang, family[rows, best] * within


def learn_languages(labelled: DataFrame, families: dict[str, list[str]] = FAMILIES,
                    sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on about ``sample`` texts, as many per language (columns ``doc_id``, ``text``, ``lang``).

    Rows without a language or text are left out; None if nothing is left.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, sample / len(counts) / n))])
    # A hash of the id draws the sample, so a rerun draws the same texts.
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    found = _frequencies(rows.where(draw < share[F.col("lang")])).toArrow()
    if not found.num_rows:
        return None
    x = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float16).reshape(-1, BUCKETS)
    return LanguageModel(np.array(found["lang"].to_pylist()), x.astype(np.float32), families)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Only ``text`` is looked at. A text that is null or has no letter gets ``und`` and score 0, and
    so does every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            n = block.num_rows
            langs, scores = np.full(n, "und", object), np.zeros(n)
            known = block.column("lettered").to_numpy(zero_copy_only=False)
            if sent.value is not None and known.any():
                lang, score = sent.value.predict(*utf8_bytes(block.column("text")))
                langs[known] = np.array(sent.value.langs, object)[lang[known]]
                scores[known] = score[known]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts_of(docs).withColumn("lettered", F.col("text").rlike(r"\p{L}"))
            .mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from the labelled three quarters of them.

    ``held_out`` marks the fourth quarter (by a checksum of the id), from which nothing is learned.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = learn_languages(docs.where(~fold))
    return predict_languages(docs, model).select("doc_id", fold.alias("held_out"), "lang_pred", "score")
