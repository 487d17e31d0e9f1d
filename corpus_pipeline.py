"""From raw documents to token ids: the corpus operators in their production order.

Each stage takes the documents that the one before it kept, and its decisions take effect: documents
are dropped, or lose the passages that repeat. The last stage returns token ids. Rows may share a
``doc_id``: those with equal texts are one document, and one of them is kept; others are judged apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import stored
from ledgerflow.llm.byte_pairs import encode_texts
from ledgerflow.llm.languages import learn_languages, predict_languages
from ledgerflow.llm.near_copies import near_copies
from ledgerflow.llm.passages import remove_repeats
from ledgerflow.llm.tiling import benchmark_leaks

LEAST_LANGUAGE_SCORE = 0.25


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, or a longer one if the documents have such a column."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


class _OwnIds:
    """Documents with an id for each text, in the order of the given ids.

    Where given ids repeat, a hash of the text is appended to them, and the given id waits in a column of
    its own until :meth:`back` restores it.
    """

    def __init__(self, docs: DataFrame):
        self.given = None
        if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
            self.given = _free_name("given_doc_id", docs)
            docs = docs.withColumn(self.given, F.col("doc_id")).withColumn("doc_id", F.expr(
                "CAST(CAST(doc_id AS DECIMAL(19, 0)) * 4611686018427387904BD + shiftrightunsigned(xxhash64(text), 2)"
                " AS DECIMAL(38, 0))"))
        self.docs = docs

    def one_row_each(self) -> DataFrame:
        """One row for each id; only rows that repeat are shuffled whole."""
        if self.given:
            docs = self.docs
            again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
            first = docs.join(again, "doc_id", "left_semi").select(docs.columns).groupBy("doc_id").agg(
                F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
            self.docs = docs.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(first)
        return self.docs

    def back(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("doc_id", F.col(self.given)).drop(self.given) if self.given else docs

    def without(self, rejected: DataFrame) -> DataFrame:
        """Documents without the rejected ones; those are written first, so that their size is known."""
        rejected = stored(rejected.select("doc_id").distinct(), "rejected")
        return self.back(self.docs.join(rejected, "doc_id", "left_anti").select(self.docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents are in.

    So null and empty texts go; very long texts are judged whole. Equal rows are judged alike, and
    all of them stay or go.
    """
    own = _OwnIds(docs)
    found = predict_languages(own.docs, learn_languages(docs))
    return own.without(found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies, and one of several equal rows.

    Null and empty texts are like no other text and stay.
    """
    own = _OwnIds(docs)
    return own.without(near_copies(own.one_row_each(), percent=80).where(~F.col("kept")))


def first_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document; documents left without text by that go.

    Null and empty texts have no passages and stay. ``n_chars``, where the documents have it, follows the text.
    """
    own = _OwnIds(docs)
    rest = _free_name("rest", docs)
    left = remove_repeats(own.one_row_each(), whole_characters=True).where("n_removed > 0").select(
        "doc_id", F.col("kept").cast("string").alias(rest))
    changed = own.docs.join(left, "doc_id", "left").where(F.col(rest).isNull() | (F.trim(rest) != ""))
    values = {"text": F.coalesce(rest, "text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(
            F.length(rest)).cast(docs.schema["n_chars"].dataType)
    return own.back(changed.withColumns(values).select(own.docs.columns))


def no_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    own = _OwnIds(docs)
    return own.without(benchmark_leaks(own.docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents, and the text that they decode to; a null or empty text has no ids."""
    return encode_texts(docs).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                                     F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("first_passages", first_passages),
    ("no_benchmarks", no_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
