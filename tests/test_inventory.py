"""Smaller building blocks: step snapshots, value replacement, set operations, fact append."""

from __future__ import annotations

from ledgerflow.operators import cleaning as C
from ledgerflow.operators import sets as U
from ledgerflow.plans import etl as E
from ledgerflow.plans import star as ST
from ledgerflow.sources.warehouse import Warehouse
from test_cleaning import DEPOSIT_RULE


def test_step_snapshots_are_kept_on_request(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame(
        [(1, 1, "2024-03-01 00:00:00", "u", " 5", "mxn", "ok"),
         (2, 1, "2024-03-01 00:00:00", "u", "6", "mxn", "ok"),
         (3, 2, "2024-03-01 00:00:00", "u", "-1", "mxn", "ok")],
        "src_line long, id long, event_timestamp string, user_id string, amount string, "
        "currency string, tx_status string")
    counts = E.clean_file(wh, rows, DEPOSIT_RULE, keep_steps=True)
    assert counts == [("stage", 3), ("dedup", 2), ("fill_na", 2), ("drop_negatives", 1),
                      ("event_name", 1), ("final", 1)]
    for suffix, n in [("DEDUP", 2), ("FILLNA", 2), ("FILTER_AMOUNT", 1), ("EVENT_NAME", 1),
                      ("FINAL", 1)]:
        table = wh.read("clean", f"C_DEPOSIT_{suffix}")
        assert table.count() == n and "SRC_LINE" not in table.columns
    assert wh.read("raw", "RAW_DEPOSIT").count() == 3


def test_value_replace_and_zero_as_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 2), (None, 3)], "k string, v long")
    out = C.replace_values(df, {"k": {"a": "x", "z": "y"}})
    assert sorted((r.k or "-") for r in out.collect()) == ["-", "b", "x"]
    assert [r[0] for r in df.select(C.zero_as_null("v")).collect()] == [None, 2, 3]


def test_union_operations(spark):
    a = spark.createDataFrame([("mxn",), ("eth",), ("eth",)], "c string")
    b = spark.createDataFrame([("mxn",), ("xrp",)], "c string")
    assert sorted(r.c for r in U.union_distinct(a, b).collect()) == ["eth", "mxn", "xrp"]
    excl = sorted(tuple(r) for r in U.exclusive_members({"deposit": a, "withdrawal": b}, "c").collect())
    assert excl == [("eth", "deposit"), ("xrp", "withdrawal")]
    wide = U.union_by_name(a, spark.createDataFrame([(1,)], "n long"))
    assert wide.columns == ["c", "n"] and wide.count() == 4


def test_fact_append_mode_adds_rows_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = spark.createDataFrame([], ST.FACT_SCHEMA).unionByName(
        spark.sql("SELECT TIMESTAMP'2024-03-01 00:00:00' AS EVENT_TIMESTAMP, 'u' AS USER_ID, "
                  "CAST(1 AS DECIMAL(28,8)) AS AMOUNT, 1L AS EVENT_NAME_ID, 1L AS CURRENCY_ID, "
                  "1L AS TX_STATUS_ID, CAST(NULL AS BIGINT) AS INTERFACE_ID, "
                  "CAST(NULL AS BIGINT) AS LOGIN_TYPE_ID, DATE'2024-03-01' AS EVENT_DATE"))
    ST.write_fact(wh, fact, "overwrite")
    ST.write_fact(wh, fact, "append")
    assert wh.read("mart", ST.FACT_TABLE).count() == 2
    ST.write_fact(wh, fact, "overwrite")
    assert wh.read("mart", ST.FACT_TABLE).count() == 1
