"""How far the sources of each language differ in their words.

Identical texts of a language are read once, with the number of their copies in every source. From the
words' weighted counts every source, and every language as a whole, gets a smoothed share per word. All
arithmetic is exact, in integers.

Sources are compared sparsely: a word that a source lacks has the same share there as every other such
word. So only words that two sources have in common are joined; the rest of their difference follows
from how many words each of them has how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import blocks_of, stored, utf8_bytes
from ledgerflow.llm.words import LOWER, prefix_hash, range_hash, word_ranges

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# A term is a run of letters: A-Z, a-z and everything beyond ASCII.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

# The same result over a view ``documents``, for tests.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
kinds AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT s.lang, s.source, k.term, k.n AS lang_n, count(w.term) AS n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
    GROUP BY ALL),
shares AS (
    SELECT c.lang, c.source, c.term, c.n,
           1 + 1000000000::HUGEINT * (c.n + 5) // (sum(c.n) OVER (PARTITION BY c.lang, c.source) + 5 * v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (lang_n + 5) // (k.n + 5 * v)::HUGEINT AS q
    FROM counts c JOIN kinds k USING (lang)),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
  UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""


def _collapsed(docs: DataFrame) -> DataFrame:
    """One row per language and distinct text, with ``copies``: how many rows each source has of it.

    Only texts that occur more than once are shuffled, one row of them per task.
    """
    docs = docs.withColumn("key", F.unhex(F.md5("text")))
    per_source = docs.groupBy("lang", "key", "source").agg(F.count("*").alias("n"))
    repeated = stored(per_source.groupBy("lang", "key").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"), F.sum("n").alias("rows"))
        .where("rows > 1").drop("rows"), "repeated_texts")
    once = docs.join(repeated.select("lang", "key"), ["lang", "key"], "left_anti").select(
        "lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("copies"))
    texts = docs.join(repeated.select("lang", "key"), ["lang", "key"], "left_semi").groupBy("lang", "key").agg(
        F.first("text").alias("text"))
    return once.unionByName(texts.join(repeated, ["lang", "key"]).select("lang", "text", "copies"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of a block of texts, with their occurrences and documents per language and source."""
    for block in blocks_of(batches):
        data, offsets = utf8_bytes(block.column("text"))
        data = LOWER[data]
        starts, ends, firsts = word_ranges(data, offsets, NO_LETTER)
        if not len(starts):
            continue
        _, first, term = np.unique(range_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
        text = np.repeat(np.arange(block.num_rows), np.diff(firsts))
        pairs, n = np.unique(text * len(first) + term, return_counts=True)
        text, term = pairs // len(first), pairs % len(first)
        # Each text counts for every source that has copies of it.
        copies = block.column("copies")
        sources, weights = copies.flatten().field("source"), copies.flatten().field("n").to_numpy()
        lists = np.concatenate([[0], np.cumsum(copies.value_lengths().to_numpy())])
        groups = pa.StructArray.from_arrays(
            [block.column("lang").take(pa.array(np.repeat(np.arange(block.num_rows), np.diff(lists)))), sources],
            names=["lang", "source"])
        names = groups.to_pylist()
        known = {key: i for i, key in enumerate({(g["lang"], g["source"]) for g in names})}
        group = np.array([known[g["lang"], g["source"]] for g in names])
        times = np.diff(lists)[text]
        copy = np.repeat(lists[text] - np.cumsum(times) + times, times) + np.arange(times.sum())
        pairs, place = np.unique(group[copy] * len(first) + np.repeat(term, times), return_inverse=True)
        rows = np.zeros((2, len(pairs)), np.int64)
        np.add.at(rows[0], place, np.repeat(n, times) * weights[copy])
        np.add.at(rows[1], place, weights[copy])
        names, raw = list(known), data.tobytes()
        terms = pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())
        which = pa.array(pairs // len(first))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _ in names], pa.string()).take(which),
             pa.array([source for _, source in names], pa.string()).take(which),
             terms.take(pa.array(pairs % len(first))).cast(pa.string()), pa.array(rows[0]), pa.array(rows[1])],
            names=["lang", "source", "term", "n", "documents"])


def _share(n: str, total: str) -> F.Column:
    """1 + floor(10**9 * (n + 5) / total), in whole numbers of any size."""
    return F.expr(f"1 + (CAST({n} + 5 AS DECIMAL(20, 0)) * 1000000000BD) div CAST({total} AS DECIMAL(20, 0))")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the words that mark each source.

    Reads ``text``, ``lang`` and ``source`` (null reads as empty) and ignores other columns; repeated rows count
    each. A language keeps the terms that at least ``least_documents`` of its documents hold. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling value, then by item): in part ``pair`` the
    other sources of the language with the summed difference of all shares (0 if no term is kept); in
    part ``term`` the ``top`` terms whose share in the source exceeds that in the language most.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    counts = stored(_collapsed(docs).mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                    "term_counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= least_documents).drop("documents"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), (F.sum("lang_n") + 5 * F.count("*")).alias("lang_total"))
    present = counts.drop("documents").join(kept, ["lang", "term"])
    totals = groups.join(langs, "lang").join(
        present.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("own_kinds")), ["lang", "source"], "left")
    totals = stored(totals.select(
        "lang", "source", "kinds", "lang_total", F.coalesce("own_kinds", F.lit(0)).alias("own_kinds"),
        (F.coalesce("n", F.lit(0)) + 5 * F.col("kinds")).alias("total")).withColumn("none", _share("0", "total")), "totals")
    shares = stored(present.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")), "shares")

    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         (F.col("p") - F.col("q")).alias("value"))
    # Every pair starts as if no term were in common: each term of one source against the share
    # that absent terms have in the other, summed over the few different shares that a source has.
    other = totals.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"),
                          F.col("own_kinds").alias("other_kinds"))
    pairs = totals.join(other, "lang").where("source <> item")
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    one_side = levels.join(pairs.select("lang", "source", "item", "other_none"), ["lang", "source"]).groupBy(
        "lang", "source", "item").agg(F.sum(F.expr("times * abs(p - other_none)")).alias("value"))
    absent = pairs.select("lang", "source", "item", F.expr(
        "(kinds - own_kinds - other_kinds) * abs(none - other_none)").alias("value"))
    mine, theirs = (shares.select("lang", "term", F.col("source").alias(s), F.col("p").alias(f"p_{s}"), F.col("none").alias(f"none_{s}"))
                    for s in ("source", "item"))
    common = mine.join(theirs, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(F.expr(
        "abs(p_source - p_item) - abs(p_source - none_item) - abs(p_item - none_source) + abs(none_source - none_item)")).alias("value"))

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    all_pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn(
        "value", F.lit(0).cast("long"))
    differences = all_pairs
    for rows in (absent, one_side, turned(one_side), common, turned(common)):
        differences = differences.unionByName(rows)
    differences = differences.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return differences.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
