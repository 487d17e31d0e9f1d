"""Quality grades of documents by ordinal cumulative-link regression on hashed text.

One weight per hashed feature is shared by all grades; ordered thresholds cut the weighted sum into
grades. That gives an expected grade and the probability of reaching each grade. The model is fitted
on a bounded sample of rated documents and then grades every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, texts_of, utf8_bytes
from ledgerflow.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, word_hashes

BUCKETS = 1 << 18
SAMPLE = 6000
_SIGNS = ~NOT_ALPHANUMERIC | WHITE_SPACE  # what ends a run of signs such as "###"


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed features per text: its distinct words and runs of signs, and how much it repeats itself."""
    data, offsets = utf8_bytes(texts)
    words, firsts = word_hashes(data, offsets, breaks=NOT_ALPHANUMERIC)
    signs, sign_firsts = word_hashes(data, offsets, breaks=_SIGNS)
    for i in range(len(offsets) - 1):
        own, marks = words[firsts[i]:firsts[i + 1]], signs[sign_firsts[i]:sign_firsts[i + 1]]
        distinct = np.unique(own)
        # Shares in steps of a tenth: distinct words, and signs per word.
        shares = [10 * len(distinct) // max(1, len(own)), 20 + min(20, 10 * len(marks) // max(1, len(own)))]
        found = np.concatenate([distinct, np.unique(marks ^ np.uint64(1))]) >> np.uint64(46)
        yield np.unique(np.append(found.astype(np.int32), np.int32(shares)))


class GradeModel:
    """Weights of the features, and thresholds between the grades 0, 1, 2 ..."""

    def __init__(self, rows: list[np.ndarray], grades: np.ndarray, penalty: float = 3e-3, steps: int = 400):
        index = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        seen = np.bincount(index, minlength=BUCKETS)
        often = np.flatnonzero(seen >= max(5, len(rows) // 500))  # rarer features can't be learned
        place = np.full(BUCKETS, -1)
        place[often] = np.arange(len(often))
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        row, column = row[place[index] >= 0], place[index][place[index] >= 0]
        levels = int(grades.max()) if len(grades) else 0
        above = (grades[:, None] > np.arange(levels)).astype(float)
        # Start from the shares of the grades; every threshold's two sides weigh the same.
        share = above.mean(axis=0).clip(1e-3, 1 - 1e-3) if len(grades) else np.zeros(0)
        balance = np.where(above > 0, 0.5 / share, 0.5 / (1 - share))
        state = np.concatenate([np.zeros(len(often)), np.linspace(-0.5, 0.5, levels)])
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, steps + 1):  # Adam over the whole sample
            score = np.bincount(row, state[column], len(rows))
            error = (1 / (1 + np.exp(state[len(often):] - score[:, None])) - above) * balance / max(1, len(rows))
            slope = np.concatenate([np.bincount(column, error.sum(axis=1)[row], len(often)), -error.sum(axis=0)])
            slope[:len(often)] += penalty * state[:len(often)]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            state -= 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
            state[len(often):] = np.maximum.accumulate(state[len(often):])
        self.weights = np.zeros(BUCKETS, np.float32)
        self.weights[often] = state[:len(often)]
        self.thresholds = state[len(often):]

    def reach(self, found: np.ndarray) -> np.ndarray:
        """Probabilities that a text with these features has grade 1 or more, 2 or more ..."""
        return 1 / (1 + np.exp(self.thresholds - self.weights[found].sum(dtype=np.float64)))


def learn_grades(rated: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on about ``sample`` rows of ``doc_id``, ``text`` and ``grade`` (0, 1, 2 ...; null: left out)."""
    rows = rated.where("grade IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "grade")
    share = min(1.0, sample / max(1, rows.count()))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("grade"), pa.array(list(features(block.column("text"))), pa.list_(pa.int32()))],
                names=["grade", "features"])

    found = rows.withColumn("grade", F.col("grade").cast("int")).where(draw < share).select(
        "text", "grade").mapInArrow(collect, "grade int, features array<int>").toArrow()
    lists = found["features"].combine_chunks()
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return GradeModel([values[a:b] for a, b in zip(ends[:-1], ends[1:])], found["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: GradeModel, reach: int = 1, least: float = 0.5) -> DataFrame:
    """Grade every whole text.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``,
    ``expected_grade``, ``reaches`` (the probability of grade 1 or more, 2 or more ...) and
    ``kept``: whether grade ``reach`` is reached with probability ``least``. Null and empty texts are
    graded by the thresholds alone. A model of one grade only keeps everything.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            found = [sent.value.reach(f) for f in features(block.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([float(p.sum()) for p in found]),
                 pa.array(found, pa.list_(pa.float64())),
                 pa.array([bool(len(p) < reach or p[reach - 1] >= least) for p in found])],
                names=["doc_id", "expected_grade", "reaches", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(
        grade, f"doc_id {kind}, expected_grade double, reaches array<double>, kept boolean")


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Graded texts from two yes-or-no labels: 0 toxic, 1 of low quality, 2 neither.

    Documents without labels, and labels that are null, are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1)
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")
