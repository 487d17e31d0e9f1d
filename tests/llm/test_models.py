"""Languages, grades, shards, the fixity audit and the pipeline."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from ledgerflow.llm.fixity import audit_replicas
from ledgerflow.llm.grades import grade_texts, learn_grades, rate
from ledgerflow.llm.jobs import document_languages
from ledgerflow.llm.languages import held_out_languages, learn_languages, predict_languages
from ledgerflow.llm.shards import assign_shards


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert {r.doc_id for r in rows} == {i for i in langs if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows)


def test_languages_of_odd_documents(docs, no_docs, texts):
    found = {r.doc_id: r for r in held_out_languages(docs).collect()}
    assert found.keys() == texts.keys()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i, r in found.items())
    assert all(0 <= r.score <= 1 for r in found.values())
    assert learn_languages(no_docs) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_grades(spark, docs, no_docs, data_root, texts):
    folder = f"{data_root}/sf0.1"
    rated = rate(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    model = learn_grades(rated.where("doc_id % 4 <> 1"))
    found = grade_texts(rated, model).join(rated.select("doc_id", "grade"), "doc_id").where("doc_id % 4 = 1").toPandas()
    mean = found.groupby("grade")[["kept", "expected_grade"]].mean()
    assert mean.kept[2] > 0.98 and mean.kept[0] < 0.6
    assert mean.expected_grade.is_monotonic_increasing
    assert grade_texts(docs, model).count() == len(texts) and grade_texts(no_docs, model).count() == 0
    empty = learn_grades(no_docs.selectExpr("doc_id", "text", "1 AS grade"))
    assert grade_texts(docs, empty).where("kept").count() == len(texts)


def test_shards(docs, no_docs, texts):
    rows = assign_shards(docs, shards=4).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 4 and slots == list(range(len(slots)))
    assert assign_shards(no_docs).count() == 0


def test_shards_of_equal_texts_are_spread(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same text', concat('text ', id)) AS text")
    sizes = [r.bytes for r in assign_shards(rows, 10).groupBy("shard").agg({"size": "sum"})
             .withColumnRenamed("sum(size)", "bytes").collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) < 100


def test_audit_finds_damaged_records(spark):
    # The damage is made up for the test.
    whole = [(i % 2, 400_000 * (i // 2), bytes([i % 250]) * 50) for i in range(200)] + [(0, None, b"x"), (None, 1, b"x")]
    damaged = [r for r in whole if r[:2] != (0, 800_000)]
    damaged[10] = (*damaged[10][:2], b"other")
    damaged += [(1, 7, b"new"), (2, 0, b"new"), whole[5]]
    table = lambda rows: spark.createDataFrame(rows, "archive int, offset long, record binary")
    found = {(r.archive, r.offset): r.status for r in audit_replicas(table(whole), table(damaged)).collect()}
    assert found == {(0, 800_000): "missing", damaged[10][:2]: "changed", (1, 7): "extra", (2, 0): "extra",
                     whole[5][:2]: "changed"}
    assert audit_replicas(table(whole), table(whole)).count() == 0
    assert audit_replicas(table(whole).limit(0), table(whole).limit(0)).count() == 0


def test_pipeline(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.7 * len(docs) < len(rows) < len(docs)
    assert all(len(r.token_ids) == r.n_tokens and len(r.text) <= len(docs[r.doc_id]) for r in rows)


def test_pipeline_stages_with_repeated_ids(spark, data_root, texts):
    import corpus_pipeline
    words = texts[16].split()
    folder = f"{data_root}/sf0.001"
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    text, other, third, longer = (" ".join(words[a:b]) for a, b in ((0, 60), (60, 120), (120, 180), (120, 400)))
    rows = [(7, text), (7, text), (7, other), (8, third), (8, longer), (9, None), (9, None)]
    table = lambda rows: spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = lambda stage, rows: sorted(((r.doc_id, r.text or "") for r in stage(spark, table(rows), folder).collect()))
    once = sorted({(i, t or "") for i, t in rows})
    assert found(corpus_pipeline.one_of_each, rows) == once
    rest = found(corpus_pipeline.first_passages, rows)
    assert [i for i, _ in rest if i != 8] == [7, 7, 9] and {(7, text), (7, other)} < set(rest)
    assert sum(t.count(third) for _, t in rest) == 1
    assert found(corpus_pipeline.no_benchmarks, [(7, text), (7, items[0])]) == [(7, text)]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'")
    known = corpus_pipeline.known_language(spark, docs, folder).first()
    odd = docs.where(docs.doc_id == known.doc_id).withColumn("text", docs.doc_id.cast("string"))
    kept = corpus_pipeline.known_language(spark, docs.unionByName(odd), folder).where(f"doc_id = {known.doc_id}")
    assert [r.text for r in kept.collect()] == [known.text]


def test_stages_with_clashing_and_missing_columns(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 40")
    twice = docs.unionByName(docs.where("doc_id = 3"))
    extra = {c: F.lit(-1) for c in ("rest", "given_doc_id", "kept", "n", "row", "digest")}
    for name, stage in corpus_pipeline.STAGES[:4]:
        plain = sorted(r.doc_id for r in stage(spark, twice, folder).collect())
        rows = stage(spark, twice.withColumns(extra), folder)
        assert rows.columns == [*docs.columns, *extra], name
        assert sorted(r.doc_id for r in rows.collect()) == plain and rows.where("given_doc_id <> -1").count() == 0
        if name != "known_language":  # the others need no more than ids and texts
            assert sorted(r.doc_id for r in stage(spark, twice.select("doc_id", "text"), folder).collect()) == plain
