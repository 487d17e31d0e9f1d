"""Records of CSV files with line breaks in cells; all cells are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest

from ledgerflow.sources import records
from ledgerflow.sources.landing import CsvLanding


def _cells(n: int) -> list[list[str]]:
    rng = random.Random(n)
    texts = ['a\nb', 'say ""', '"', ',\n"', 'x,y', ' é ', '5" pipe', '\n\n', 'plain', '",\n"q', 'l\n' * 50 + 'z']
    return [[str(i), rng.choice(texts), rng.choice(texts) + str(i)] for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3])
def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch, parts):
    rows = _cells(3000)
    name = f"{scratch}/deposit.csv"
    if parts > 1:
        os.makedirs(name)
    for i in range(parts):
        with open(f"{name}/part-{i}.csv" if parts > 1 else name, "w", newline="") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerows([["id", "note", "memo"], *rows[i * 3000 // parts:(i + 1) * 3000 // parts]])
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "7000")
    try:
        found = CsvLanding(spark, scratch).rows("deposit.csv")
        assert found.rdd.getNumPartitions() > 3
        assert [list(r)[1:] for r in found.orderBy("src_line").collect()] == rows
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r.file_name for r in CsvLanding(spark, scratch).listing().collect()] == ["deposit.csv"]


def test_quotes_inside_plain_cells_open_nothing():
    assert records.cut_records('1,5" pipe,x\n2,"a\nb"\n3', False) == (['1,5" pipe,x', '2,"a\nb"', "3"], False)
    assert records.cut_records('b""\n",y\n"', True) == (['b""\n",y', '"'], True)
