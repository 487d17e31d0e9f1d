"""Daily increments: stable ids, first-seen order, and resuming after a failed increment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans import increments as I
from ledgerflow.plans import star as ST


@pytest.fixture()
def warehouse(spark, scratch):
    spark.conf.set("ledgerflow.warehouse.dir", f"{scratch}/wh")
    yield
    spark.conf.unset("ledgerflow.warehouse.dir")


def test_currency_ids_follow_first_day(spark, warehouse, data_root):
    source = f"{data_root}/sf0.001"
    got = jobs.dim_daily_increments(spark, source).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(got) + 1))
    by_id = sorted(got, key=lambda r: r.id)
    assert [r.first_day for r in by_id] == sorted(r.first_day for r in by_id)
    clean = jobs.clean_tables(spark, source)
    firsts = (clean["DEPOSIT"].select("CURRENCY", "EVENT_TIMESTAMP")
              .unionByName(clean["WITHDRAWAL"].select("CURRENCY", "EVENT_TIMESTAMP"))
              .groupBy("CURRENCY").agg(F.min(F.to_date("EVENT_TIMESTAMP")).alias("d")))
    assert {r.CURRENCY: r.d for r in firsts.collect()} == {r.currency_name: r.first_day for r in got}


def _named(fact, dims):
    for spec in ST.VALUE_DIMENSIONS:
        dim = dims[spec.table].select(F.col("ID").alias("_k"), F.col(spec.value_column))
        fact = fact.join(F.broadcast(dim), F.col(spec.key_column) == F.col("_k"), "left").drop("_k")
    return fact.select("EVENT_TIMESTAMP", "USER_ID", "AMOUNT", "EVENT_DATE",
                       *[s.value_column for s in ST.VALUE_DIMENSIONS])


def test_daily_fact_equals_full_fact_and_resumes(spark, warehouse, data_root, monkeypatch):
    source = f"{data_root}/sf0.001"
    wh = jobs.ensure_clean(spark, source)
    real_add, calls = I._add, []

    def failing_add(unit, layer, rows, day, slot):
        real_add(unit, layer, rows, day, slot)
        calls.append(slot)
        if len(calls) == 3:
            raise RuntimeError("simulated failure after the third increment's fact write")

    monkeypatch.setattr(I, "_add", failing_add)
    with pytest.raises(RuntimeError):
        I.fact_by_day(wh)
    assert sorted(wh.slots(I.DAILY_STAR_LAYER, ST.FACT_TABLE)) == calls[:2]
    monkeypatch.setattr(I, "_add", real_add)
    daily = I.fact_by_day(wh)
    mart = jobs.ensure_star(spark, source)
    stacked = I._stacked(wh, I.DAILY_STAR_LAYER)
    daily_dims = {s.table: I.dimension_view(stacked, s) for s in ST.VALUE_DIMENSIONS}
    full_dims = {s.table: mart.dim(s.table) for s in ST.VALUE_DIMENSIONS}
    left = sorted(tuple(map(str, r)) for r in _named(daily, daily_dims).collect())
    right = sorted(tuple(map(str, r)) for r in _named(mart.fact, full_dims).collect())
    assert left == right
    for spec in ST.VALUE_DIMENSIONS:
        rows = daily_dims[spec.table].collect()
        assert sorted(r.ID for r in rows) == list(range(1, len(rows) + 1))
        by_id = sorted(rows, key=lambda r: r.ID)
        assert [r.FIRST_DAY for r in by_id] == sorted(r.FIRST_DAY for r in by_id)


def test_rows_of_one_date_are_written_as_they_are_read(spark, warehouse, data_root, monkeypatch):
    def sort_again(fact):
        raise AssertionError("rows of one date need no sorting by date")

    source = f"{data_root}/sf0.001"
    expected = jobs.fact_user_activities(spark, source).count()
    monkeypatch.setattr(ST, "by_date", sort_again)
    assert jobs.fact_daily_append(spark, source).count() == expected
