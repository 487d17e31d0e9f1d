"""Reading landed text cells: missing tokens, decimal amounts and event times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import cells
from ledgerflow.sources.landing import parse_landed


# Cell values below, malformed ones included, are made up for these tests.


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "N/A", "", "None", "#N/A", "x", None]
    got = _one(spark, values, cells.text_cell)
    assert got == [None, "na", " NA", None, None, None, None, "x", None]


def test_amounts(spark):
    values = [" 12.5", "NaN", "NA", "-3", "0", "abc", "1e5", ".5", None]
    got = _one(spark, values, cells.amount_cell)
    assert got == [Decimal("12.5"), None, None, Decimal("-3"), Decimal("0"), None, None,
                   Decimal("0.5"), None]
    bad = _one(spark, values, cells.amount_is_bad)
    assert bad == [False, False, False, False, False, True, True, False, False]


def test_event_times_convert_offsets_to_utc(spark):
    values = ["2024-03-01 01:19:43", "2024-02-29T20:54:47-06:00",
              "2024-03-01T09:27:21.430202+00:00", "2020-01-01 23:30:00-06:00",
              "2024-03-01 01:19:43Z", "0", "N/A", "2024-02-30 10:00:00", " 2024-03-01 01:19:43"]
    got = _one(spark, values, cells.timestamp_cell)
    assert got == [dt.datetime(2024, 3, 1, 1, 19, 43), dt.datetime(2024, 3, 1, 2, 54, 47),
                   dt.datetime(2024, 3, 1, 9, 27, 21, 430202), dt.datetime(2020, 1, 2, 5, 30),
                   dt.datetime(2024, 3, 1, 1, 19, 43), None, None, None, None]


def test_parse_landed_types_by_name(spark):
    rows = spark.createDataFrame(
        [(1, 7, "2024-03-01 00:00:00", "u1", " 5.10", "NA")],
        "src_line long, id long, event_timestamp string, user_id string, amount string, "
        "currency string")
    out = parse_landed(rows)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "bigint", "bigint", "timestamp", "string", "decimal(28,8)", "string"]
    row = out.first()
    assert row["amount"] == Decimal("5.10") and row["currency"] is None
