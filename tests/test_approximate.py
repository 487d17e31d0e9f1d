"""Approximate reports stay within their error of the exact result; daily files only grow."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import activity as A
from ledgerflow.operators import spreads as S

DAYS, USERS = 5, 20_000


@pytest.fixture(scope="module")
def mart(spark):
    """Deposits made up for these tests: on day d, (d + 1) * USERS users deposit 1, 2, 3, ..."""
    rows = spark.range(DAYS).select(F.col("id").alias("d")).select(
        "d", F.explode(F.sequence(F.lit(1), (F.col("d") + 1) * USERS)).alias("n"))
    rows = rows.select(
        F.lit("deposit").alias("EVENT_NAME"), F.concat(F.lit("user-"), "n").alias("USER_ID"),
        F.date_add(F.lit("2024-03-01").cast("date"), F.col("d").cast("int")).alias("EVENT_DATE"),
        F.concat(F.lit("c"), "d").alias("CURRENCY_NAME"), F.col("n").cast("decimal(38,8)").alias("AMOUNT"))
    return SimpleNamespace(activity=lambda *_, **__: rows, fact=rows)


@pytest.mark.parametrize("report, count", [(A.approx_daily_active_users, "active_users"),
                                           (A.approx_distinct_users_per_currency, "n_users")])
def test_distinct_users_within_two_percent(mart, report, count):
    def worst(frame):
        return max(abs(got / (n * USERS) - 1) for n, got in enumerate(sorted(r[count] for r in frame.collect()), 1))
    assert worst(report(mart)) <= 0.02 < worst(report(mart, rsd=0.2))


def _rank_error(row, n: int) -> float:
    return max(abs(row[c] / n - q) for c, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))


def test_quantiles_within_their_rank_error(spark, mart):
    for row in A.approx_deposit_quantiles(mart).collect():
        assert _rank_error(row, row.n_deposits) <= 0.001
    n = 200_000
    records = spark.range(1, n + 1).select(
        F.lit("btc_mxn").alias("book"), F.lit("2024-03-01 10:00:00").cast("timestamp").alias("poll_ts"),
        F.col("id").cast("double").alias("spread"))
    assert _rank_error(S.spread_quantiles(records).first(), n) <= 0.001
    assert _rank_error(S.spread_quantiles(records, accuracy=5).first(), n) > 0.001
