"""Landed CSV files, the file manifest and the warehouse exports."""

from __future__ import annotations

import os

from ledgerflow.plans import etl as E
from ledgerflow.sources.landing import CsvLanding, parse_landed
from ledgerflow.sources.rules import file_manifest


def test_csv_landing_reads_text_cells_in_file_order(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    with open(f"{folder}/deposit.csv", "w") as fh:
        fh.write("id,event_timestamp,user_id,amount,currency,tx_status\n")
        for i in range(1, 2001):
            fh.write(f"{i % 700},2024-03-01 00:00:00,u{i},{' 1.5' if i % 2 else 'NA'},mxn,ok\n")
    open(f"{folder}/Event.csv", "w").close()
    landing = CsvLanding(spark, folder)
    rows = landing.rows("deposit.csv")
    ordered = [r.user_id for r in rows.orderBy("src_line").collect()]
    assert ordered == [f"u{i}" for i in range(1, 2001)]
    typed = parse_landed(rows)
    assert typed.where("amount IS NULL").count() == 1000
    names = sorted(r.file_name for r in landing.listing().collect())
    assert names == ["Event.csv", "deposit.csv"]


def test_manifest_matches_trimmed_names_case_sensitively(spark):
    listing = spark.createDataFrame(
        [("deposit.csv", 10), ("Event.csv", 0), ("notes.txt", 4)], "file_name string, byte_size long")
    rules = spark.createDataFrame(
        [(1, " deposit.csv", "DEPOSIT", "RAW_DEPOSIT"), (2, "deposit.csv", "OLD", "RAW_OLD"),
         (3, "event.csv", "EVENT", "RAW_EVENT")],
        "rule_id long, file_name string, table_name string, staging_table_name string")
    got = sorted(tuple(r) for r in file_manifest(listing, rules).collect())
    assert got == [("Event.csv", 0, None, None, None, False),
                   ("deposit.csv", 10, 1, "DEPOSIT", "RAW_DEPOSIT", True),
                   ("notes.txt", 4, None, None, None, False)]


def test_etl_run_skips_empty_files_and_keeps_last_clean_table(spark, scratch, data_root):
    from ledgerflow.sources.landing import TableLanding
    from ledgerflow.sources.warehouse import Warehouse
    source = f"{data_root}/sf0.001"
    wh = Warehouse(spark, f"{scratch}/wh")
    rules = spark.read.parquet(f"{source}/load_rules.parquet")
    outcome = {r.file_name: (r.status, r.clean_rows)
               for r in E.run_etl(spark, TableLanding(spark, source), rules, wh).collect()}
    assert outcome["Event.csv"] == ("unmatched", None)
    assert outcome["notes.txt"] == ("unmatched", None)
    assert outcome["deposit.csv"][0] == "cleaned"
    before = wh.read("clean", "C_DEPOSIT_FINAL").count()

    class EmptyDeposits(TableLanding):
        def rows(self, file_name):
            df = super().rows(file_name)
            return df.limit(0) if file_name == "deposit.csv" else df

    again = {r.file_name: r.status
             for r in E.run_etl(spark, EmptyDeposits(spark, source), rules, wh).collect()}
    assert again["deposit.csv"] == "empty"
    assert wh.read("clean", "C_DEPOSIT_FINAL").count() == before
    audit = wh.read("audit", E.RUN_LOG)
    assert audit.select("run_id").distinct().count() == 2
    assert audit.where("message IS NOT NULL").count() == 0


def test_mart_exports_have_headers_and_no_index(spark, scratch, data_root):
    from ledgerflow import jobs
    spark.conf.set("ledgerflow.warehouse.dir", f"{scratch}/wh")
    try:
        export = {r.table_name: (r.row_count, r.header)
                  for r in jobs.mart_csv_export(spark, f"{data_root}/sf0.001").collect()}
    finally:
        spark.conf.unset("ledgerflow.warehouse.dir")
    assert export["CURRENCY_DIM"][1] == "ID,CURRENCY_NAME"
    assert export["USER_ACTIVITIES_FACT"][1].startswith("EVENT_TIMESTAMP,USER_ID,AMOUNT")


def test_quoted_cells_keep_commas_and_doubled_quotes(spark, scratch):
    folder = f"{scratch}/quoted"
    os.makedirs(folder)
    with open(f"{folder}/deposit.csv", "w") as fh:
        fh.write('id,currency\n1,"a ""b"", c"\n2, mxn\n')
    got = [tuple(r) for r in CsvLanding(spark, folder).rows("deposit.csv")
           .orderBy("src_line").select("id", "currency").collect()]
    assert got == [("1", 'a "b", c'), ("2", " mxn")]


def test_csv_files_clean_like_captured_rows(spark, scratch, data_root):
    import pandas as pd
    import pyarrow.parquet as pq
    from ledgerflow import jobs
    from ledgerflow.plans import star as ST
    from ledgerflow.sources.landing import DEFAULT_ROW_TABLES
    from ledgerflow.sources.warehouse import Warehouse
    from helpers import assert_same_rows

    source = f"{data_root}/odd"
    folder = f"{scratch}/csv_landing"
    os.makedirs(folder)
    for file_name, table in DEFAULT_ROW_TABLES.items():
        frame = pq.read_table(f"{source}/{table}.parquet").to_pandas(types_mapper=pd.ArrowDtype)
        frame = frame.sort_values("src_line").drop(columns=["src_line"])
        frame.to_csv(f"{folder}/{file_name}", index=False)
    wh = Warehouse(spark, f"{scratch}/csv_wh")
    E.run_etl(spark, CsvLanding(spark, folder), jobs.rules(spark, source), wh)
    from_csv = ST.read_clean(wh)
    from_tables = jobs.clean_tables(spark, source)
    assert sorted(from_csv) == sorted(from_tables)
    for table, df in from_tables.items():
        assert from_csv[table].columns == df.columns
        assert_same_rows([tuple(r) for r in from_csv[table].collect()],
                         [tuple(r) for r in df.collect()], table)
