"""One function per corpus report: ``(spark, source_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.byte_pairs import encoding_digests
from ledgerflow.llm.divergence import source_divergence
from ledgerflow.llm.grades import grade_texts, learn_grades, rate
from ledgerflow.llm.language_model import held_out_scores
from ledgerflow.llm.languages import held_out_languages
from ledgerflow.llm.near_copies import near_copies
from ledgerflow.llm.passages import repeat_digests
from ledgerflow.llm.prefix_tokens import count_tokens
from ledgerflow.llm.shards import sharding_plan
from ledgerflow.llm.tiling import benchmark_leaks
from ledgerflow.llm.vectors import near_vectors
from ledgerflow.llm.whitening import whitened_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document and where it passes a budget of 2,048 tokens."""
    return count_tokens(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    return held_out_languages(_table(spark, source_dir, "documents"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least 85 percent."""
    return near_copies(_table(spark, source_dir, "documents"), percent=85)


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(_table(spark, source_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item, in any order of its parts."""
    return benchmark_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vectors(_table(spark, source_dir, "embeddings"), least=0.95)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when repeated 100-byte strings are removed."""
    return repeat_digests(_table(spark, source_dir, "documents"))


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 of low quality, 2 good), and whether to keep it."""
    docs = _table(spark, source_dir, "documents")
    return grade_texts(docs, learn_grades(rate(docs, _table(spark, source_dir, "labels"))))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes for all documents."""
    return sharding_plan(_table(spark, source_dir, "documents"), shards=40)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model and under plain word counts."""
    return held_out_scores(_table(spark, source_dir, "documents"))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whitened_vectors(_table(spark, source_dir, "embeddings"))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that mark each source."""
    return source_divergence(_table(spark, source_dir, "documents"))
