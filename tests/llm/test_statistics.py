"""Language-model scores, whitened vectors and source differences against plain computations."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from ledgerflow.llm.language_model import LogBilinear, score_texts
from ledgerflow.llm.whitening import eigenvalues_below, leading_pairs, whitened_vectors


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_base_scores_equal_plain_counts(docs, no_docs, texts):
    rows = docs.withColumn("held_out", F.col("doc_id") % 3 == 0).withColumn("row", F.lit(1))
    found = {r.doc_id: r for r in score_texts(rows.unionByName(rows.where("doc_id = 4"))).collect()}
    counts = Counter(w for i, t in [*texts.items(), (4, texts[4])] if i % 3 for w in _words(t))
    total, kinds = sum(counts.values()), len(counts)
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        words, row = _words(text), found[key]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (key % 3 == 0, len(words), total)
        assert row.n_known == sum(w in counts for w in words)
        expected = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert math.isfinite(row.score) and row.score < 0
    assert score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0
    untrained = score_texts(rows.withColumn("held_out", F.lit(True))).collect()
    assert len(untrained) == len(texts) and all(r.base_score == 0 and r.n_known == 0 for r in untrained)


def test_model_is_normalised_and_learns_what_follows():
    # Made-up classes: after 2 always comes 3, after 3 comes 4, after 4 comes 2.
    tokens = np.tile([2, 3, 4], 40_000)
    model = LogBilinear(np.array([0, 1, 10, 10, 10, 1, 1.0]))
    every = [10 ** model.log_probabilities(np.array([2, 3, 4, 2, 3, last]))[-1] for last in range(1, 7)]
    assert sum(every) == pytest.approx(1, abs=1e-5)
    model.learn(tokens, 1)
    assert 10 ** model.log_probabilities(tokens[:30])[10:].mean() > 0.8


def test_inertia_and_components_of_odd_spectra():
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0]
    for values in ([5.0] * 20 + [1.0] * 15 + [0.0] * 5, np.geomspace(1e6, 1e-3, 40), np.linspace(1, 1.001, 40), [3.0] + [0.0] * 39):
        values = np.sort(values)[::-1]
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert eigenvalues_below(matrix, 2.5) == (values < 2.5).sum()
        found, vectors = leading_pairs(matrix, 32)
        assert len(found) == min(32, (values > 0).sum())
        np.testing.assert_allclose(found, values[:len(found)], rtol=1e-6)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert len(leading_pairs(np.zeros((4, 4)), 32)[0]) == 0


def test_whitened_vectors_have_unit_covariance(spark):
    x = np.random.default_rng(5).normal(size=(300, 6)) @ np.diag([3, 2, 1, 1, 0.5, 0.1])
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(x)]
    rows += [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"),
             (903, [float("inf")] * 6, "x"), (904, [1.0, 2.0], "x"), (905, [1.5, 2.0], "x"), (906, [], "x"), (0, rows[0][1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string").repartition(4)
    found = whitened_vectors(df).toPandas()
    assert set(found.vec_id) == {*range(300), 904, 905}
    grid = np.floor(64 * np.vstack([x, x[:1]])).astype(np.int64) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    six = found[found.n == 301]
    for (vec_id, component), part in six.groupby(["vec_id", "component"]):
        assert len(part) == (2 if vec_id == 0 else 1)
        exact = sum((301 * int(c) - int(s)) ** 2 for c, s in zip(grid[vec_id], grid.sum(0)))
        assert (part.deviation == exact).all()
        assert part.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
    white = np.stack([g.sort_values("vec_id").whitened for _, g in six.groupby("component")])
    np.testing.assert_allclose(np.cov(white, bias=True), np.eye(6), atol=1e-9)
    assert six.identity_error.nunique() == 1 and six.identity_error.max() < 1e-9
    assert (found[found.n == 2].groupby("vec_id").size() == 1).all()
    assert whitened_vectors(df.limit(0)).count() == 0
    assert whitened_vectors(df.where("vec_id = 7")).count() == 0


def _expected(query: str, **tables) -> list[tuple]:
    db = duckdb.connect()
    for name, path in tables.items():
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return sorted(db.sql(query).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_differences_equal_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    found = source_divergence(spark.read.parquet(path)).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == _expected(SOURCE_DIVERGENCE_SQL, documents=path)


def test_source_differences_of_odd_rows(spark, no_docs, tmp_path):
    rows = [("Ab cd É" + " x" * (i % 3), "en", "s" + str(i % 4)) for i in range(90)] + [("same text", "en", "s1")] * 40
    rows += [("same text", "en", None)] * 5 + [(None, "fr", "s1"), ("", "fr", None), ("12 !", None, "s1"), ("z" * 300_000, "en", "s2")]
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("n", F.lit("x")).repartition(3)
    df.write.parquet(str(tmp_path / "docs"))
    found = source_divergence(df).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == _expected(SOURCE_DIVERGENCE_SQL, documents=f"{tmp_path}/docs/*.parquet")
    assert source_divergence(no_docs).count() == 0
