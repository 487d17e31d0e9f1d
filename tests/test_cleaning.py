"""Cleaning steps, their order, rejects and audit counts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerflow.operators import cleaning as C
from ledgerflow.plans import etl as E
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.sources.rules import CleaningRule

DEPOSIT_RULE = CleaningRule(2, "deposit.csv", "DEPOSIT", "RAW_DEPOSIT", "id",
                            ("dedup", "fill_na", "drop_negatives", "event_name"), "amount", {},
                            "deposit")
EVENT_RULE = CleaningRule(4, "event.csv", "EVENT", "RAW_EVENT", "id",
                          ("dedup", "login_filter", "column_rename", "event_name"), None,
                          {"event_name": "login_type"}, "login")
DEPOSIT_SCHEMA = ("src_line long, id long, user_id string, amount decimal(28,8), "
                  "currency string, tx_status string")


def test_dedup_keeps_first_in_file_order_and_one_null_group(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, None, 3), (4, None, 4)],
                               "src_line long, id long, v long")
    got = sorted((r.id, r.v) for r in C.dedup_keep_first(df, "id").collect()
                 if r.id is not None)
    nulls = [r.v for r in C.dedup_keep_first(df, "id").collect() if r.id is None]
    assert got == [(1, 10)] and nulls == [3]


def test_first_row_lost_even_when_later_copy_is_valid(spark):
    raw = spark.createDataFrame([(1, 1, "u", Decimal(-5), "mxn", "complete"),
                                 (2, 1, "u", Decimal(5), "mxn", "complete")], DEPOSIT_SCHEMA)
    assert E.clean_frame(raw, DEPOSIT_RULE).count() == 0


def test_fill_then_drop_negatives_keeps_zero(spark):
    raw = spark.createDataFrame(
        [(i, i, "u", a, "mxn", "complete") for i, a in
         enumerate([None, Decimal(0), Decimal(-1), Decimal(2)], start=1)], DEPOSIT_SCHEMA)
    got = sorted(r.AMOUNT for r in E.clean_frame(raw, DEPOSIT_RULE).collect())
    assert got == [Decimal(0), Decimal(0), Decimal(2)]


def test_drop_negatives_drops_incomplete_rows_unless_asked(spark):
    df = spark.createDataFrame([(1, 1, "u", Decimal(5), None, "complete")], DEPOSIT_SCHEMA)
    assert C.drop_negatives(df, "amount").count() == 0
    assert C.drop_negatives(df, "amount", drop_incomplete=False).count() == 1


def test_login_filter_is_exact(spark):
    df = spark.createDataFrame([("login",), ("LOGIN",), ("login_api",), (None,), ("login ",)],
                               "event_name string")
    assert sorted(r[0] for r in C.allowlist_filter(df, "event_name").collect()) == [
        "login", "login_api"]


def test_rename_swaps_and_ignores_unknown_keys(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    out = C.rename_columns(df, {"a": "b", "b": "a", "z": "y"})
    assert out.columns == ["b", "a"] and tuple(out.first()) == (1, 2)


def test_event_chain_renames_then_stamps_login(spark):
    raw = spark.createDataFrame(
        [(1, 1, "u1", "2falogin"), (2, 2, "u2", "logout"), (3, 1, "u1", "login"),
         (4, None, None, "login")],
        "src_line long, id long, user_id string, event_name string")
    out = E.clean_frame(raw, EVENT_RULE)
    assert out.columns == ["ID", "USER_ID", "LOGIN_TYPE", "EVENT_NAME"]
    assert sorted(tuple(r) for r in out.collect() if r.ID is not None) == [
        (1, "u1", "2falogin", "login")]
    assert out.where("ID IS NULL").count() == 1


@pytest.mark.parametrize("rule", [DEPOSIT_RULE])
def test_classification_agrees_with_the_clean_chain(spark, rule):
    rows = [(1, 1, "u", Decimal(3), "mxn", "complete"), (2, 1, "u", Decimal(4), "mxn", "ok"),
            (3, None, "u", Decimal(1), "mxn", "ok"), (4, None, "u", Decimal(1), "mxn", "ok"),
            (5, 2, "u", Decimal(-1), "btc", "ok"), (6, 3, None, Decimal(1), "btc", "ok"),
            (7, 4, "u", None, "btc", "ok"), (8, 5, "u", Decimal(0), None, "ok")]
    raw = spark.createDataFrame(rows, DEPOSIT_SCHEMA)
    classified = {r.src_line: r.reject_reason for r in E.classify_rows(raw, rule).collect()}
    assert classified == {1: None, 2: "duplicate_id", 3: "missing_field", 4: "duplicate_id",
                          5: "negative_amount", 6: "missing_field", 7: None, 8: "missing_field"}
    kept = sorted(r.ID for r in E.clean_frame(raw, rule).collect())
    assert kept == sorted(rows[i - 1][1] for i, v in classified.items() if v is None)


def test_rows_are_counted_while_a_file_is_written(spark, scratch):
    rows = [(1, 1, "3", "a"), (2, 1, "4", "a"), (3, None, "1", "a"), (4, 2, "-1", "a"), (5, 4, "NA", "a"), (6, 5, "0", None)]
    landed = spark.createDataFrame(rows, "src_line long, id long, amount string, currency string")
    counts = E.clean_file(Warehouse(spark, scratch), landed, DEPOSIT_RULE)
    assert dict(counts) == {"stage": 6, "dedup": 5, "fill_na": 5, "drop_negatives": 2, "event_name": 2, "final": 2}
    empty = E.clean_file(Warehouse(spark, f"{scratch}/empty"), landed.limit(0), DEPOSIT_RULE)
    assert set(dict(empty).values()) == {0}


def test_only_rows_of_repeated_ids_are_compared(spark):
    rows = [(1, 1, "a"), (2, 2, "b"), (3, 1, "c"), (4, None, "d"), (5, None, "e"), (6, 3, "f"), (6, 3, "f")]
    df = spark.createDataFrame(rows, "src_line long, id long, v string")
    repeated = C.repeated_keys(df, "id")
    assert sorted(r.id for r in repeated.collect()) == [1, 3]
    got = C.dedup_repeated(df, "id", repeated)
    assert got.columns == df.columns
    assert sorted(r.v for r in got.collect()) == ["a", "b", "d", "f"]
