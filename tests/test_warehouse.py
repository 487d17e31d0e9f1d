"""Stored tables: failed writes, units of several tables, slots, and files no longer in use."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.sources.files import create_text, list_files, read_text
from ledgerflow.sources.warehouse import Warehouse


def _ids(wh: Warehouse, name: str = "T") -> list[int]:
    return sorted(r.id for r in wh.read("clean", name).collect())


def _breaking(spark, rows: int):
    """Rows of which the last can't be made: the others are written first."""
    return spark.range(0, rows, 1, 4).select(
        F.when(F.col("id") == rows - 1, F.raise_error(F.lit("a bad row")).cast("long")).otherwise(F.col("id")).alias("id"))


def test_a_write_that_fails_leaves_the_last_good_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.range(5), "clean", "T")
    for write in (wh.replace, wh.append):
        with pytest.raises(PySparkException, match="a bad row"):
            write(_breaking(spark, 1000), "clean", "T")
        assert _ids(wh) == _ids(Warehouse(spark, scratch)) == list(range(5))
    old = wh.read("clean", "T")
    wh.replace(wh.read("clean", "T").where("id > 2"), "clean", "T")
    assert _ids(wh) == [3, 4] and old.count() == 5  # a reader of the old table can finish
    assert len(wh.unused()) == 3


def test_a_unit_shows_all_of_its_tables_or_none(spark, scratch):
    wh, reader = Warehouse(spark, scratch), Warehouse(spark, scratch)
    with wh.unit() as unit:
        unit.replace(spark.range(2), "clean", "T")
        with unit.unit() as inner:
            inner.append(spark.range(2, 3), "clean", "T")
            inner.mark(delivery="first")
        assert _ids(unit) == [0, 1, 2] and not reader.exists("clean", "T")
        unit.export_csv(unit.read("clean", "T"), "T")
    assert _ids(reader) == [0, 1, 2] and reader.marks() == {"delivery": "first"}
    exported = reader.exported("T")
    with pytest.raises(PySparkException):
        with wh.unit() as unit:
            unit.replace(spark.range(9), "clean", "T")
            unit.export_csv(unit.read("clean", "T"), "T")
            unit.mark(delivery="second")
            unit.replace(_breaking(spark, 100), "clean", "U")
    assert _ids(reader) == [0, 1, 2] and not reader.exists("clean", "U")
    assert reader.marks() == {"delivery": "first"} and reader.exported("T") == exported


def test_slots_are_replaced_and_dropped(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(4).withColumn("day", F.expr("CASE WHEN id > 0 THEN date_add(DATE'2024-03-01', CAST(id AS INT)) END"))
    wh.append(rows.where("id < 2"), "clean", "T", ["day"], slot="a")
    wh.append(rows.where("id >= 2"), "clean", "T", ["day"], slot="b")
    wh.append(rows.where("id = 3"), "clean", "T", ["day"], slot="b")
    found = {(r.id, str(r.day), r.slot) for r in wh.read("clean", "T", slot_column="slot").collect()}
    assert found == {(0, "None", "a"), (1, "2024-03-02", "a"), (3, "2024-03-04", "b")}
    wh.drop_slots("clean", "T", {"a"})
    assert _ids(wh) == [3]
    wh.drop_slots("clean", "T", {"b"})
    assert wh.read("clean", "T").columns == ["id", "day"] and _ids(wh) == []


def test_small_files(spark, scratch):
    assert create_text(spark, f"{scratch}/a/one.txt", "é\n") and not create_text(spark, f"{scratch}/a/one.txt", "two")
    assert read_text(spark, f"{scratch}/a/one.txt") == "é\n"
    create_text(spark, f"{scratch}/a/b/empty.txt", "")
    assert [(f.name, f.size) for f in list_files(spark, f"{scratch}/{{a,none}}")] == [("empty.txt", 0), ("one.txt", 3)]
