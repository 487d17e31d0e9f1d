"""Streams over built files: restarts lose and repeat nothing, first rows win across batches."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from ledgerflow.sources.rules import CleaningRule
from ledgerflow.streaming import activity as SA

POLL_SCHEMA = "poll_ts timestamp, book string, http_status int, body string, landed_at timestamp"
ROW_SCHEMA = ("src_line long, id long, event_timestamp string, user_id string, amount string, "
              "currency string, tx_status string")
DEPOSIT_RULE = CleaningRule(2, "deposit.csv", "DEPOSIT", "RAW_DEPOSIT", "id",
                            ("dedup", "fill_na", "drop_negatives", "event_name"), "amount", {},
                            "deposit")


# Polls and landed rows here are made up for these tests.


def _poll(sec, bid, landed_after, book="btc_mxn"):
    ts = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=sec)
    body = json.dumps({"payload": {"bids": [{"price": bid}], "asks": [{"price": "100"}]}})
    return (ts, book, 200, body, ts + dt.timedelta(seconds=landed_after))


def test_clean_stream_keeps_first_row_per_id_across_batches(spark, scratch):
    ts = "2024-03-01 10:00:00"
    batches = [
        [(1, 1, ts, "u", "-5", "mxn", "ok"), (2, 2, ts, "u", "7", "mxn", "ok"),
         (3, 2, ts, "u", "8", "mxn", "ok")],
        [(4, 1, ts, "u", "5", "mxn", "ok"), (5, 3, ts, "u", "NA", "btc", "ok"),
         (6, None, ts, "u", "1", "btc", "ok")],
        [(7, 2, ts, "u", "9", "mxn", "ok"), (8, None, ts, "u", "2", "btc", "ok")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ROW_SCHEMA).write.parquet(f"{scratch}/land/a={i}")
        SA.start_clean_stream(spark, f"{scratch}/land/*/*.parquet",
                              spark.createDataFrame([], ROW_SCHEMA).schema, DEPOSIT_RULE,
                              f"{scratch}/out", f"{scratch}/ck", available_now=True
                              ).awaitTermination()
    got = sorted((r.ID, r.AMOUNT) for r in SA.read_output(spark, f"{scratch}/out").collect())
    assert got == [(2, Decimal("7")), (3, Decimal("0"))]


def test_totals_and_members_add_up_over_batches(spark, scratch):
    ts = "2024-03-01 10:00:00"
    deposits = [[(1, 1, ts, "u", "5", "mxn", "ok"), (2, 2, ts, "u", "7", "btc", "ok")],
                [(3, 1, ts, "u", "9", "mxn", "ok"), (4, 3, ts, "u", "1.5", "mxn", "ok")]]
    users = [[(1, "a"), (2, None), (3, "A")], [(4, "a"), (5, "NA"), (6, "b ")]]
    users_rule = CleaningRule(1, "users.csv", "USERS", "RAW_USERS", "user_id", ("dedup",))
    for name, batches, schema, rule, summarize in [
            ("deposits", deposits, ROW_SCHEMA, DEPOSIT_RULE, SA.deposit_totals),
            ("users", users, "src_line long, user_id string", users_rule, SA.user_members)]:
        for i, rows in enumerate(batches):
            landed = spark.createDataFrame(rows, schema)
            landed.write.parquet(f"{scratch}/{name}/land/a={i}")
            SA.start_clean_stream(spark, f"{scratch}/{name}/land/*/*.parquet", landed.schema, rule,
                                  f"{scratch}/{name}/out", f"{scratch}/{name}/ck", summarize,
                                  available_now=True).awaitTermination()
    totals = SA.add_deposit_totals(SA.read_output(spark, f"{scratch}/deposits/out")).collect()
    assert sorted((r.currency, r.n_deposits, r.total_amount) for r in totals) == [
        ("btc", 1, Decimal("7")), ("mxn", 2, Decimal("6.5"))]
    members = SA.read_output(spark, f"{scratch}/users/out").collect()
    assert sorted(r.USER_ID for r in members) == ["A", "a", "b "]
