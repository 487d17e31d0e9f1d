"""Near-copies, repeated passages, benchmark leaks and vectors against brute force."""

from __future__ import annotations

import re

import numpy as np

from ledgerflow.llm import passages
from ledgerflow.llm.near_copies import near_copies
from ledgerflow.llm.passages import remove_repeats
from ledgerflow.llm.tiling import benchmark_leaks, tiles
from ledgerflow.llm.vectors import near_vectors


def _groups(nodes, linked) -> dict:
    """Smallest reachable node per node, by repeated sweeps."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_copies(docs, no_docs, texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    group = _groups(list(texts), alike)
    rows = near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_copies(no_docs).count() == 0


def _without_repeats(texts) -> dict:
    seen, want = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[key] = (len(data), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]),
                     bytes(b for b, g in zip(data, gone) if not g))
    return want


def _removed(docs) -> dict:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}


def test_repeated_passages(docs, no_docs, texts):
    assert _removed(docs) == _without_repeats(texts)
    for row in remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()
    assert remove_repeats(no_docs).count() == 0


def test_a_phrase_in_many_texts_is_not_held_in_one_task(spark, texts, monkeypatch):
    words, compare = texts[16].split(), passages.repeats

    def bounded(texts):
        assert sum(map(len, texts)) <= 50_000
        return compare(texts)

    monkeypatch.setattr(passages, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(passages, "repeats", bounded)
    phrase = " ".join(words[:16])
    around = lambda i: (" ".join(words[100 + 20 * i:120 + 20 * i]), " ".join(words[15_000 + 20 * i:15_020 + 20 * i]))
    # Every third text also goes on like one of nine others, so some longer strings repeat.
    many = {i: f"{around(i)[0]} {phrase} {around(i % 9 if i % 3 == 0 else i)[1]}" for i in range(700)}
    want = _without_repeats(many)
    assert sum(n for _, n, _, _ in want.values()) > 10_000
    assert _removed(spark.createDataFrame(list(many.items()), "doc_id long, text string").repartition(6)) == want


def test_tiles_cover_reordered_passages():
    words = np.arange(100, 140, dtype=np.uint64)
    assert sorted(tiles(words, np.concatenate([words[20:], words[:20]]))) == [(0, 20, 20), (20, 0, 20)]
    assert tiles(words, words[::-1]) == [] and tiles(words[:0], words) == []


def test_benchmark_leaks(spark, docs, no_docs, texts):
    passage = texts[4].split(" É")[0].split()
    items = [(1, " ".join(passage)), (2, " ".join(passage[20:] + passage[:20]).upper()), (3, None), (4, ""),
             (5, "one two"), (6, " ".join(passage[:10] + ["other"] * 30)), (6, " ".join(passage))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d in (3, 4) for i in (1, 2, 6)} | {(8, 5), (9, 5)}
    assert benchmark_leaks(no_docs, benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.12).tolist(), "x") for i in range(600)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [1e300] * 16, [1e-300] * 16]
    rows += [(600 + i, vector, "x") for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit string")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    x = np.array([v for _, v, _ in rows[:600]] + [[1.0] * 16] * 2)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    want = dict(zip([*range(600), 606, 607], linked.sum(1)))
    links = [found[i].n_links for i in want]
    assert len(found) == len(rows) and all(found[i].n_links <= n for i, n in want.items())
    assert sum(links) >= 0.98 * linked.sum() > 0
    assert all(found[600 + i].n_links == 0 and found[600 + i].kept for i in range(6))
    assert found[607].component_id == 606
    assert near_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_copies_hides_no_other_links(spark):
    rng = np.random.default_rng(11)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.normal(size=(1500, 64)))
    x = np.concatenate([one, unit(one + 0.3 * unit(rng.normal(size=one.shape))), np.repeat(one[:1], 1500, 0)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    assert links[0] == 1501
    assert sum(links[i] for i in range(1, 1500)) >= 0.99 * 1499


def test_short_and_unspaced_items_equal_brute_force(spark):
    from ledgerflow.llm.tiling import SEED
    # Made-up items and texts.
    items = {1: "yes", 2: "two  Words!", 3: "私は昨日とても大きな犬を見ました", 4: "one two three four five", 5: "", 6: None, 7: "漢字"}
    texts = {1: "Yes.", 2: "yes it is", 3: "two words", 4: "前 私は昨日とても大きな犬を見ました 後", 5: "私は昨日", 6: None, 7: "漢 字",
             8: "so one two three four five", 9: "one two three four", 10: "yes", 11: "大きな犬を見ました私は昨日とても"}

    def words(text):
        return re.findall(r"[぀-鿿]|[a-z0-9]+", (text or "").lower())

    def holds(text, item):
        if len(item) < SEED:
            return bool(item) and text == item
        seeds = {tuple(text[i:i + SEED]) for i in range(len(text) - SEED + 1)}
        covered = {j for i in range(len(item) - SEED + 1) if tuple(item[i:i + SEED]) in seeds for j in range(i, i + SEED)}
        return len(covered) >= 0.8 * len(item)

    docs = spark.createDataFrame([*texts.items(), (10, "yes")], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    expected = {(d, i) for d, t in texts.items() for i, item in items.items() if holds(words(t), words(item))}
    assert {(r.doc_id, r.item_id) for r in found} == expected >= {(1, 1), (3, 2), (4, 3), (7, 7), (8, 4)}
    assert sum(r.doc_id == 10 for r in found) == 2


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=n) for n in (8, 8, 8, 8, 5, 5, 3, 1, 1, 1)]
    vectors[1], vectors[5] = vectors[0] * 2, vectors[4] + 0.01
    vectors[7:] = [np.array([2.0]), np.array([3.0]), np.array([-1.0])]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(10, [], "x"), (11, [0.0], "x")]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).collect()

    def linked(a, b):
        x, y = (np.array(rows[i][1]) for i in (a, b))
        return a == b or len(x) == len(y) and bool(x.any() and y.any()) and x @ y >= 0.95 * np.linalg.norm(x) * np.linalg.norm(y)

    assert {r.vec_id: r.component_id for r in found} == _groups(range(len(rows)), linked)
    assert {r.vec_id: r.n_links for r in found} == {a: sum(linked(a, b) for b in range(len(rows)) if b != a) for a in range(len(rows))}


def test_texts_of_one_template_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    template, fillers = [f"t{i}" for i in range(90)], [f"f{i}" for i in range(12)]
    rows = []
    for i in range(240):  # made-up letters that differ in one to four words, some of them drawn from a few
        words = list(template)
        for place in rng.choice(90, size=1 + i % 4, replace=False):
            words[place] = fillers[i % 12] if i % 3 == 0 else f"w{rng.integers(1 << 40)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(text.split()[k:k + 5]) for k in range(86)} for _, text in rows]
    linked = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if 100 * len(x & y) >= 85 * len(x | y)}
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    expected = _groups(range(len(rows)), lambda a, b: (a, b) in linked)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 20 < len(set(expected.values())) < 200
