"""Loads that fail, share a table or find an empty file leave a defined state and audit trail."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.plans import etl as E
from ledgerflow.sources.landing import CsvLanding
from ledgerflow.sources.warehouse import Warehouse

RULE_SCHEMA = ("rule_id int, file_name string, table_name string, staging_table_name string, id_column_name string, "
               "conditions array<string>, filter_columns string, "
               "rename_columns array<struct<old_name string, new_name string>>, event_name string")


# The landed files here are made up for these tests.

def _landing(spark, folder, files: dict[str, str]) -> CsvLanding:
    import os
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    return CsvLanding(spark, folder)


def _rule(number, file_name, table, id_column="id"):
    return (number, file_name, table, f"RAW_{table}", id_column, ["dedup"], None, [], None)


def test_failed_file_is_audited_and_others_load(spark, scratch):
    landing = _landing(spark, f"{scratch}/in", {"a.csv": "id,name\n1,x\n1,y\n", "b.csv": "id,name\n1,x\n"})
    rules = spark.createDataFrame([_rule(1, "a.csv", "A"), _rule(2, "b.csv", "B", "no_such_column")], RULE_SCHEMA)
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception, match="no_such_column"):
        E.run_etl(spark, landing, rules, wh)
    rows = {(r.table_name, r.step_no, r.step, r.status, r.row_count) for r in wh.read("audit", E.RUN_LOG).collect()}
    assert rows == {("A", n, step, status, {"start": None, "end": 2 if step == "stage" else 1}[status])
                    for n, step in enumerate(["stage", "dedup", "final"], 1) for status in ("start", "end")} | {
        ("B", 1, "stage", "start", None), ("B", 1, "stage", "end", 1),
        ("B", 2, "dedup", "start", None), ("B", 2, "dedup", "error", None)}
    assert wh.read("clean", "C_A_FINAL").count() == 1


def test_last_file_of_a_table_stays(spark, scratch):
    landing = _landing(spark, f"{scratch}/in", {"a1.csv": "id,name\n1,x\n", "a2.csv": "id,name\n2,x\n3,y\n"})
    rules = spark.createDataFrame([_rule(1, "a1.csv", "A"), _rule(2, "a2.csv", "A")], RULE_SCHEMA)
    wh = Warehouse(spark, f"{scratch}/wh")
    outcome = {r.file_name: r.clean_rows for r in E.run_etl(spark, landing, rules, wh).collect()}
    assert outcome == {"a1.csv": 1, "a2.csv": 2}
    assert wh.read("clean", "C_A_FINAL").count() == 2


def test_empty_first_delivery_gives_an_empty_table(spark, data_root, scratch):
    folder = f"{scratch}/landing"
    for name in ("user_rows", "deposit_rows", "withdrawal_rows", "event_rows", "load_rules", "landed_files"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (rows.limit(0) if name == "withdrawal_rows" else rows).write.parquet(f"{folder}/{name}.parquet")
    full = jobs.clean_withdrawal(spark, f"{data_root}/sf0.001")
    empty = jobs.clean_withdrawal(spark, folder)
    assert empty.columns == full.columns and empty.count() == 0
    assert {r.source for r in jobs.exclusive_currencies(spark, folder).collect()} == {"deposit"}


def test_line_breaks_in_cells(spark, scratch):
    text = 'id,name,memo\n1,"a,b","one\ntwo ""2"""\n2,c,plain\n2,again,\n3,"é ","\n\n"\n'
    landing = _landing(spark, f"{scratch}/in", {"a.csv": text, "b.csv": 'id,name\n1,"x ""y"""\n', "empty.csv": ""})
    assert {r.file_name: r.byte_size for r in landing.listing().collect()} == {
        "a.csv": len(text.encode()), "b.csv": 20, "empty.csv": 0}
    rules = spark.createDataFrame([_rule(1, "a.csv", "A"), _rule(2, "b.csv", "B"), _rule(3, "empty.csv", "C")], RULE_SCHEMA)
    wh = Warehouse(spark, f"{scratch}/wh")
    outcome = {r.file_name: r.status for r in E.run_etl(spark, landing, rules, wh).collect()}
    assert outcome == {"a.csv": "cleaned", "b.csv": "cleaned", "empty.csv": "empty"}
    assert sorted(map(tuple, wh.read("clean", "C_A_FINAL").collect())) == [
        (1, "a,b", 'one\ntwo "2"'), (2, "c", "plain"), (3, "é ", "\n\n")]
    assert [tuple(r) for r in wh.read("clean", "C_B_FINAL").collect()] == [(1, 'x "y"')]


def test_a_repeated_delivery_is_appended_once(spark, data_root, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from ledgerflow.plans import increments as I
    from ledgerflow.plans import star as ST
    clean = jobs.clean_tables(spark, f"{data_root}/sf0.001")
    early = {t: df.where(F.col("EVENT_TIMESTAMP") < "2024-03-15") for t, df in clean.items() if t != "USERS"}
    wh = Warehouse(spark, scratch)
    assert I.append_delivery(wh, early, "one") and not I.append_delivery(wh, early, "one")
    first = {(r.event_date, r.event_name): r.n_rows for r in I.appended_rows(wh).collect()}
    build = ST.build_fact
    monkeypatch.setattr(ST, "build_fact", lambda *a: build(*a).withColumn("AMOUNT", F.raise_error(F.lit("broken")).cast("decimal(28,8)")))
    with pytest.raises(Exception, match="broken"):
        I.append_delivery(wh, clean, "two")
    monkeypatch.setattr(ST, "build_fact", build)
    assert I.append_delivery(wh, clean, "two")
    rows = I.appended_rows(wh).collect()
    assert {(r.event_date, r.event_name): r.n_rows for r in rows if r.delivery == "one"} == first
    total = sum(df.count() for t, df in clean.items() if t != "USERS")
    assert sum(r.n_rows for r in rows if r.delivery == "two") == total


def test_damaged_fact_and_vanished_date_are_noticed(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from ledgerflow.plans import increments as I
    from ledgerflow.plans import star as ST
    clean = {t: df for t, df in jobs.clean_tables(spark, f"{data_root}/sf0.001").items()}
    wh = Warehouse(spark, scratch)
    for table, df in clean.items():
        wh.replace(df, "clean", ST.clean_name(table))
    ST.star_build(wh, export=False)
    assert {r.unresolved for r in I.unresolved_rows(clean, ST.Mart(wh)).collect()} == {0}
    currency = F.when(F.col("EVENT_DATE") != "2024-03-15", F.col("CURRENCY_ID"))
    lost = wh.read("mart", ST.FACT_TABLE).where("EVENT_DATE = '2024-03-15' AND CURRENCY_ID IS NOT NULL").count()
    ST.write_fact(wh, wh.read("mart", ST.FACT_TABLE).withColumn("CURRENCY_ID", currency))
    assert sum(r.unresolved for r in I.unresolved_rows(clean, ST.Mart(wh)).collect()) == lost > 0

    few = {t: df.where("EVENT_TIMESTAMP IS NULL OR to_date(EVENT_TIMESTAMP) IN ('2024-03-10', '2024-03-11')")
           for t, df in clean.items() if t != "USERS"}
    for table, df in few.items():
        wh.replace(df, "clean", ST.clean_name(table))
    I.fact_by_day(wh)
    for table, df in few.items():
        wh.replace(df.where("to_date(EVENT_TIMESTAMP) = '2024-03-11'"), "clean", ST.clean_name(table))
    assert {str(r.EVENT_DATE) for r in I.fact_by_day(wh).select("EVENT_DATE").distinct().collect()} == {"2024-03-11"}
