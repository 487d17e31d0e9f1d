"""Business questions and time-series analytics, checked against brute force on built rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import activity as A
from ledgerflow.operators.series import cumulative, cumulative_of_many, with_previous
from helpers import assert_same_rows

ACTIVITY_SCHEMA = ("EVENT_TIMESTAMP timestamp, USER_ID string, AMOUNT decimal(28,8), "
                   "EVENT_NAME string, CURRENCY_NAME string, TX_STATUS string, INTERFACE string, "
                   "LOGIN_TYPE string")


class RowsMart:
    """A mart over given activity rows (names already resolved)."""

    def __init__(self, spark, rows, users=()):
        df = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
        self._activity = df.withColumn("EVENT_DATE", F.to_date("EVENT_TIMESTAMP"))
        self.users = spark.createDataFrame([(u,) for u in users], "USER_ID string")

    def activity(self, event_names=None):
        if event_names is None:
            return self._activity
        return self._activity.where(F.col("EVENT_NAME").isin(*event_names))

    @property
    def fact(self):
        return self._activity


# Users, amounts and times below are made up for these tests.


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _dep(ts, user, amount, cur="mxn"):
    return (_t(ts), user, Decimal(str(amount)), "deposit", cur, "complete", None, None)


def _wd(ts, user, amount, cur="mxn"):
    return (_t(ts), user, Decimal(str(amount)), "withdrawal", cur, "complete", "app", None)


def _login(ts, user, kind="login"):
    return (_t(ts) if ts else None, user, None, "login", None, None, None, kind)


def test_more_than_is_strict(spark):
    rows = [_dep(f"2024-03-0{d} 10:00:00", "five", 1) for d in range(1, 6)]
    rows += [_dep(f"2024-03-0{d} 10:00:00", "six", 1) for d in range(1, 7)]
    got = [tuple(r) for r in A.frequent_depositors(RowsMart(spark, rows), "2024-03-15").collect()]
    assert got == [("six", 6)]


def test_logins_between_includes_the_last_second_of_the_end_date(spark):
    rows = [_login("2024-03-14 23:59:59", "a"), _login("2024-03-15 00:00:00", "a"),
            _login("2024-03-08 00:00:00", "b", "2falogin"), _login(None, "c")]
    got = sorted(tuple(r) for r in A.logins_between(RowsMart(spark, rows)).collect())
    assert got == [("a", 1), ("b", 1)]


def test_zero_amounts_total_zero_or_null(spark):
    rows = [_dep("2024-03-15 01:00:00", "a", 0, "usd"), _dep("2024-03-15 02:00:00", "b", 2.5)]
    mart = RowsMart(spark, rows)
    plain = {r.currency_name: r.total_amount for r in A.deposit_totals(mart).collect()}
    nulled = {r.currency_name: r.total_amount
              for r in A.deposit_totals(mart, zero_as_null=True).collect()}
    assert plain == {"usd": Decimal("0E-8"), "mxn": Decimal("2.5")}
    assert nulled == {"usd": None, "mxn": Decimal("2.5")}


def _random_transfers(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 6)}"
        ts = start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4))
        amount = Decimal(rnd.randint(0, 5000)) / 100
        kind = _dep if rnd.random() < 0.55 else _wd
        rows.append(kind(ts.isoformat(sep=" "), user, amount, rnd.choice(["mxn", "btc"])))
    rows += rows[:5]
    return rows


def test_running_balance_matches_brute_force(spark):
    rows = _random_transfers(7)
    got = A.running_balance(RowsMart(spark, rows), bucket_seconds=3 * 3600)
    expected = []
    for ts, user, amount, kind, cur, *_ in rows:
        bal = sum((a if k == "deposit" else -a) for t, u, a, k, c, *_ in rows
                  if u == user and c == cur and t <= ts)
        expected.append((user, cur, ts, kind, amount, bal))
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def _shuffles(df) -> int:
    """Shuffles that took place when the rows were collected."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0].count("ShuffleQueryStage")


def test_running_balance_shuffles_rows_of_light_users_once(spark):
    balance = A.running_balance(RowsMart(spark, _random_transfers(5)))
    assert _shuffles(balance) <= 2  # the rows, and their counts by hash


def test_cumulative_of_many_is_the_same_for_light_and_heavy_keys(spark):
    rows = [(k, _t(f"2024-03-0{d} 0{h}:00:00") if h else None, d * h) for k in ("a", "b", None)
            for d in (1, 2, 3) for h in (0, 1, 5, 5)] + [("c", _t("2024-03-01 00:00:00"), 7)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, v long")
    expected = [(k, t, v, t and sum(x for kk, tt, x in rows if kk == k and tt and tt <= t)) for k, t, v in rows]
    for rows_together in (0, 5, 1000):
        got = cumulative_of_many(df, ["key"], "ts", sums={"s": F.col("v")}, rows_together=rows_together)
        assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_sessions_are_the_same_for_light_and_heavy_users(spark):
    rows = [_login("2024-03-01 23:40:00", "a"), _login("2024-03-01 23:40:00", "a"), _dep("2024-03-02 00:10:00", "a", 1),
            _wd("2024-03-02 00:40:01", "a", 1), _login("2024-03-04 10:00:00", "a"), _login("2024-03-01 23:50:00", "b"),
            _login(None, "a"), _login("2024-03-01 10:00:00", None)]
    expected = [("a", _t("2024-03-01 23:40:00"), _t("2024-03-02 00:10:00"), 2, 1, 0),
                ("a", _t("2024-03-02 00:40:01"), _t("2024-03-02 00:40:01"), 0, 0, 1),
                ("a", _t("2024-03-04 10:00:00"), _t("2024-03-04 10:00:00"), 1, 0, 0),
                ("b", _t("2024-03-01 23:50:00"), _t("2024-03-01 23:50:00"), 1, 0, 0)]
    for rows_together in (0, 3, 1000):
        got = A.user_sessions(RowsMart(spark, rows), rows_together=rows_together)
        assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert _shuffles(A.user_sessions(RowsMart(spark, rows))) <= 2


def test_quick_withdrawals_matches_brute_force(spark):
    rows = _random_transfers(11)
    rows += [_dep("2024-03-10 00:00:00", "edge", 1), _wd("2024-03-11 00:00:00", "edge", 1),
             _dep("2024-03-12 00:00:00", "edge", 2), _wd("2024-03-12 00:00:00", "edge", 3),
             _wd("2024-03-12 00:00:00", "edge", 3)]
    got = A.quick_withdrawals(RowsMart(spark, rows), 24.0, bucket_seconds=5 * 3600)
    window = dt.timedelta(hours=24)
    expected = []
    for ts, user, amount, kind, cur, *_ in rows:
        if kind != "withdrawal":
            continue
        matches = [(t, a) for t, u, a, k, c, *_ in rows
                   if k == "deposit" and u == user and c == cur and t <= ts < t + window]
        if matches:
            expected.append((user, cur, ts, amount, len(matches), max(t for t, _ in matches),
                             sum(a for _, a in matches)))
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_cumulative_and_previous_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = [("k" if rnd.random() < 0.5 else f"k{rnd.randint(1, 3)}",
             base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400)), rnd.randint(-5, 9))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, v long")
    got = cumulative(df, ["key"], "ts", sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                     bucket_seconds=7200)
    expected = [(k, t, v, sum(x for kk, tt, x in rows if kk == k and tt <= t),
                 max(x for kk, tt, x in rows if kk == k and tt <= t)) for k, t, v in rows]
    assert_same_rows([tuple(r) for r in got.select("key", "ts", "v", "s", "m").collect()],
                     expected)
    distinct = {(k, t) for k, t, _ in rows}
    dedup = spark.createDataFrame(sorted(distinct), "key string, ts timestamp")
    prev = with_previous(dedup, ["key"], "ts", [], bucket_seconds=3600)
    expected_prev = [(k, t, max((tt for kk, tt in distinct if kk == k and tt < t), default=None))
                     for k, t in distinct]
    assert_same_rows([tuple(r) for r in prev.select("key", "ts", "prev_ts").collect()],
                     expected_prev)


def test_top_depositors_ties_in_byte_order(spark):
    rows = [_dep("2024-03-01 00:00:00", u, 5) for u in ["b", "a", "B", "é", "c"]]
    got = [(r.rank, r.user_id) for r in A.top_depositors(RowsMart(spark, rows), 3)
           .orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]


def test_weekly_retention(spark):
    rows = [_login("2024-03-04 10:00:00", "a"), _login("2024-03-12 10:00:00", "a"),
            _login("2024-03-10 10:00:00", "b"), _dep("2024-03-20 00:00:00", "b", 1)]
    got = sorted(tuple(r) for r in A.weekly_retention_cohorts(RowsMart(spark, rows)).collect())
    monday = dt.date(2024, 3, 4)
    assert got == [(monday, 0, 2, 2), (monday, 1, 2, 1), (monday, 2, 2, 1)]


def test_rolling_active_users_fill_days_without_users(spark):
    rows = [_dep("2024-03-01 10:00:00", "a", 1), _wd("2024-03-03 10:00:00", "b", 1)]
    got = {r.day.day: r.active_users_7d for r in
           A.rolling_active_users(RowsMart(spark, rows), "2024-03-01", "2024-03-12").collect()}
    assert got[1] == 1 and got[3] == 2 and got[7] == 2 and got[8] == 1 and got[10] == 0
    assert len(got) == 12
