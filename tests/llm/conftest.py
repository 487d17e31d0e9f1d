"""Small document tables for the corpus operators, odd rows included; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, token_ids string, span string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiourstlnd") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 120), prose(2, 40)
    words = base.split()
    return {
        0: base, 1: base, 2: " ".join(words[:60] + ["changed"] + words[61:]), 3: prose(3, 90) + " " + passage,
        4: passage + " É É " + prose(4, 80), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "One TWO",
        10: "x" * 3000, 11: "ab " * 2000, 12: "12345 !!! ???", 13: "日本語 テスト <|endoftext|> don't",
        14: "  two  gaps \n\n end ", 15: base.upper(), 16: prose(5, 30_000), 17: "a\x1cb c",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, ["en", "fr", None][i % 3], "s", len(t or ""), "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
