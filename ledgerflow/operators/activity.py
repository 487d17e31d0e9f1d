"""Business questions and activity analytics over the star schema.

Every function takes a :class:`~ledgerflow.plans.star.Mart` (or the clean tables) and returns a
lazy DataFrame. Day filters name the fact's partition column ``EVENT_DATE``, so they prune date
folders at the scan. Spark sizes the dimension joins itself. Aggregations are partial (map-side)
before any shuffle, which keeps hot users cheap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.series import ROWS_TOGETHER, by_weight, cumulative, cumulative_of_many
from ledgerflow.operators.sets import exclusive_members, union_by_name
from ledgerflow.plans.star import VALUE_DIMENSIONS

DEFAULT_DAY = "2024-03-15"
MONEY = T.DecimalType(38, 8)
TRANSFERS = ("deposit", "withdrawal")


def _date(value) -> F.Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast(T.DateType())


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _of(mart, *event_names: str) -> DataFrame:
    return mart.activity(event_names)


# --- the eight questions ------------------------------------------------------------------

def active_users(mart, day=DEFAULT_DAY) -> DataFrame:
    """Distinct users with a deposit or withdrawal on ``day``; always one row."""
    rows = _of(mart, *TRANSFERS).where(F.col("EVENT_DATE") == _date(day))
    return rows.agg(F.countDistinct("USER_ID").cast(T.LongType()).alias("active_users"))


def users_without_deposit(mart) -> DataFrame:
    """Users-dimension members with no deposit, users without any activity included."""
    depositors = _of(mart, "deposit").select("USER_ID").distinct()
    return (mart.users.select("USER_ID").join(depositors, "USER_ID", "left_anti")
            .select(F.col("USER_ID").alias("user_id")))


def _frequent(rows: DataFrame, day, more_than: int) -> DataFrame:
    counted = (rows.where(F.col("EVENT_DATE") <= _date(day))
               .groupBy("USER_ID").agg(F.count(F.lit(1)).alias("n_events")))
    return (counted.where(F.col("n_events") > more_than)
            .select(F.col("USER_ID").alias("user_id"), "n_events")
            .orderBy(F.desc("n_events"), F.asc_nulls_last("user_id")))


def frequent_depositors(mart, day=DEFAULT_DAY, more_than: int = 5) -> DataFrame:
    """Users with more than ``more_than`` deposits up to and including ``day``, most first."""
    return _frequent(_of(mart, "deposit"), day, more_than)


def frequent_users(mart, day=DEFAULT_DAY, more_than: int = 5) -> DataFrame:
    """Users with more than ``more_than`` activity rows of any kind up to ``day``, most first."""
    return _frequent(mart.fact, day, more_than)


def last_login(mart) -> DataFrame:
    """Latest login per user who logged in, newest first."""
    return (_of(mart, "login").groupBy("USER_ID")
            .agg(F.max("EVENT_TIMESTAMP").alias("last_login"))
            .select(F.col("USER_ID").alias("user_id"), "last_login")
            .orderBy(F.desc_nulls_last("last_login"), F.asc_nulls_last("user_id")))


def logins_between(mart, start="2024-03-08", end="2024-03-14") -> DataFrame:
    """Logins per user with ``start <= EVENT_DATE <= end``, most first."""
    rows = _of(mart, "login").where(F.col("EVENT_DATE").between(_date(start), _date(end)))
    return (rows.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("logins"))
            .select(F.col("USER_ID").alias("user_id"), "logins")
            .orderBy(F.desc("logins"), F.asc_nulls_last("user_id")))


def _currencies(mart, event_name: str, day) -> DataFrame:
    rows = _of(mart, event_name).where(F.col("EVENT_DATE") == _date(day))
    return rows.select(F.col("CURRENCY_NAME").alias("currency_name")).distinct()


def currencies_deposited(mart, day=DEFAULT_DAY) -> DataFrame:
    """Distinct currencies deposited on ``day``."""
    return _currencies(mart, "deposit", day)


def currencies_withdrawn(mart, day=DEFAULT_DAY) -> DataFrame:
    """Distinct currencies withdrawn on ``day``."""
    return _currencies(mart, "withdrawal", day)


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))


def currencies_deposited_count(mart, day=DEFAULT_DAY) -> DataFrame:
    return _count_rows(currencies_deposited(mart, day), "n_currencies")


def currencies_withdrawn_count(mart, day=DEFAULT_DAY) -> DataFrame:
    return _count_rows(currencies_withdrawn(mart, day), "n_currencies")


def deposit_totals(mart, day=DEFAULT_DAY, currency: str | None = None,
                   zero_as_null: bool = False) -> DataFrame:
    """Exact amount deposited per currency on ``day``, largest first.

    ``zero_as_null`` treats zero amounts as missing, so an all-zero currency totals null.
    """
    rows = _of(mart, "deposit").where(F.col("EVENT_DATE") == _date(day))
    if currency is not None:
        rows = rows.where(F.col("CURRENCY_NAME") == F.lit(currency))
    amount = F.col("AMOUNT")
    if zero_as_null:
        amount = F.when(amount != 0, amount)
    return (rows.groupBy("CURRENCY_NAME").agg(F.sum(amount).cast(MONEY).alias("total_amount"))
            .select(F.col("CURRENCY_NAME").alias("currency_name"), "total_amount")
            .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("currency_name")))


# --- set questions over the clean tables --------------------------------------------------

def exclusive_values(clean: dict[str, DataFrame], column: str, out: str) -> DataFrame:
    """Values of ``column`` used by exactly one of clean deposits and withdrawals."""
    sources = {"deposit": clean["DEPOSIT"], "withdrawal": clean["WITHDRAWAL"]}
    return exclusive_members(sources, column).select(F.col(column).alias(out), "source")


# --- daily and per-user activity ----------------------------------------------------------

def daily_active_users(mart) -> DataFrame:
    """Distinct depositing or withdrawing users per day."""
    rows = _of(mart, *TRANSFERS).where(F.col("EVENT_DATE").isNotNull())
    return (rows.groupBy("EVENT_DATE")
            .agg(F.countDistinct("USER_ID").cast(T.LongType()).alias("active_users"))
            .select(F.col("EVENT_DATE").alias("day"), "active_users"))


def approx_daily_active_users(mart, rsd: float = 0.005) -> DataFrame:
    """Approximate (HyperLogLog++) distinct active users per day."""
    rows = _of(mart, *TRANSFERS).where(F.col("EVENT_DATE").isNotNull())
    return (rows.groupBy("EVENT_DATE")
            .agg(F.approx_count_distinct("USER_ID", rsd).cast(T.LongType()).alias("active_users"))
            .select(F.col("EVENT_DATE").alias("day"), "active_users"))


def rolling_active_users(mart, start="2024-03-01", end="2024-03-30", days: int = 7) -> DataFrame:
    """Distinct active users in the ``days`` days ending on each date from ``start`` to ``end``.

    Each distinct (user, date) pair is spread to the dates whose window covers it, then users
    are counted per date; dates without users get 0 from a generated calendar.
    """
    lo, hi = _date(start), _date(end)
    pairs = (_of(mart, *TRANSFERS).where(F.col("USER_ID").isNotNull())
             .where(F.col("EVENT_DATE").between(F.date_sub(lo, days - 1), hi))
             .select("USER_ID", "EVENT_DATE").distinct())
    spread = pairs.select("USER_ID", F.explode(F.sequence(
        F.col("EVENT_DATE"), F.date_add(F.col("EVENT_DATE"), days - 1))).alias("day"))
    counts = (spread.where(F.col("day").between(lo, hi)).groupBy("day")
              .agg(F.countDistinct("USER_ID").cast(T.LongType()).alias("active_users_7d")))
    calendar = mart.fact.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi)).alias("day"))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("active_users_7d", F.lit(0).cast(T.LongType()))
                    .alias("active_users_7d")))


def _flows(rows: DataFrame, keys: list) -> DataFrame:
    is_dep = F.col("EVENT_NAME") == "deposit"
    is_wd = F.col("EVENT_NAME") == "withdrawal"
    agg = rows.groupBy(*keys).agg(
        F.count_if(is_dep).alias("n_deposits"),
        F.coalesce(F.sum(F.when(is_dep, F.col("AMOUNT"))).cast(MONEY), _zero()).alias("deposited"),
        F.count_if(is_wd).alias("n_withdrawals"),
        F.coalesce(F.sum(F.when(is_wd, F.col("AMOUNT"))).cast(MONEY), _zero()).alias("withdrawn"))
    return agg.withColumn("net", (F.col("deposited") - F.col("withdrawn")).cast(MONEY))


def daily_currency_flows(mart) -> DataFrame:
    """Deposits and withdrawals per day and currency: counts, exact totals and net flow."""
    rows = _of(mart, *TRANSFERS).where(F.col("EVENT_DATE").isNotNull())
    return _flows(rows, ["EVENT_DATE", "CURRENCY_NAME"]).select(
        F.col("EVENT_DATE").alias("day"), F.col("CURRENCY_NAME").alias("currency_name"),
        "n_deposits", "deposited", "n_withdrawals", "withdrawn", "net")


def user_net_flow(mart) -> DataFrame:
    """Deposited, withdrawn and net per user and currency over all dates."""
    return _flows(_of(mart, *TRANSFERS), ["USER_ID", "CURRENCY_NAME"]).select(
        F.col("USER_ID").alias("user_id"), F.col("CURRENCY_NAME").alias("currency_name"),
        "deposited", "withdrawn", "net")


def running_balance(mart, bucket_seconds: int = 3600) -> DataFrame:
    """Net balance per user and currency after each transfer; rows at the same time share one.

    Deposits count +AMOUNT and withdrawals -AMOUNT. The running sum of a heavy user is split into
    time buckets, so that history is spread over many tasks.
    """
    rows = _of(mart, *TRANSFERS).select("USER_ID", "CURRENCY_NAME", "EVENT_TIMESTAMP", "EVENT_NAME", "AMOUNT")
    signed = F.when(F.col("EVENT_NAME") == "deposit", F.col("AMOUNT")).otherwise(-F.col("AMOUNT"))
    out = cumulative_of_many(rows, ["USER_ID", "CURRENCY_NAME"], "EVENT_TIMESTAMP",
                             sums={"balance": signed.cast(MONEY)}, bucket_seconds=bucket_seconds)
    return out.select(
        F.col("USER_ID").alias("user_id"), F.col("CURRENCY_NAME").alias("currency_name"),
        F.col("EVENT_TIMESTAMP").alias("event_timestamp"), F.col("EVENT_NAME").alias("event_name"),
        F.col("AMOUNT").alias("amount"), F.col("balance").cast(MONEY).alias("balance"))


def user_activity_summary(mart) -> DataFrame:
    """Per user: deposits, withdrawals, logins, first and last activity, users-dim membership."""
    rows = mart.activity().where(F.col("USER_ID").isNotNull())
    per_user = rows.groupBy("USER_ID").agg(
        F.count_if(F.col("EVENT_NAME") == "deposit").alias("n_deposits"),
        F.count_if(F.col("EVENT_NAME") == "withdrawal").alias("n_withdrawals"),
        F.count_if(F.col("EVENT_NAME") == "login").alias("n_logins"),
        F.min("EVENT_TIMESTAMP").alias("first_activity"),
        F.max("EVENT_TIMESTAMP").alias("last_activity"))
    members = mart.users.select("USER_ID").distinct().withColumn("in_users_dim", F.lit(True))
    return (per_user.join(members, "USER_ID", "left")
            .select(F.col("USER_ID").alias("user_id"), "n_deposits", "n_withdrawals", "n_logins",
                    "first_activity", "last_activity",
                    F.coalesce("in_users_dim", F.lit(False)).alias("in_users_dim")))


def orphan_activity_users(mart) -> DataFrame:
    """Fact user ids that are not users-dimension members, with their row counts by kind."""
    rows = mart.activity().where(F.col("USER_ID").isNotNull())
    per_user = rows.groupBy("USER_ID").agg(
        F.count_if(F.col("EVENT_NAME") == "deposit").alias("n_deposits"),
        F.count_if(F.col("EVENT_NAME") == "withdrawal").alias("n_withdrawals"),
        F.count_if(F.col("EVENT_NAME") == "login").alias("n_logins"))
    return (per_user.join(mart.users.select("USER_ID"), "USER_ID", "left_anti")
            .select(F.col("USER_ID").alias("user_id"), "n_deposits", "n_withdrawals", "n_logins"))


def login_type_daily(mart) -> DataFrame:
    """Logins and distinct logged-in users per day and login type."""
    rows = _of(mart, "login").where(F.col("EVENT_DATE").isNotNull())
    return (rows.groupBy("EVENT_DATE", "LOGIN_TYPE")
            .agg(F.count(F.lit(1)).alias("n_logins"),
                 F.countDistinct("USER_ID").cast(T.LongType()).alias("n_users"))
            .select(F.col("EVENT_DATE").alias("day"), F.col("LOGIN_TYPE").alias("login_type"),
                    "n_logins", "n_users"))


def withdrawals_by_interface(mart) -> DataFrame:
    """Withdrawals per day, interface and currency: count and exact total."""
    rows = _of(mart, "withdrawal")
    return (rows.groupBy("EVENT_DATE", "INTERFACE", "CURRENCY_NAME")
            .agg(F.count(F.lit(1)).alias("n_withdrawals"),
                 F.sum("AMOUNT").cast(MONEY).alias("withdrawn"))
            .select(F.col("EVENT_DATE").alias("day"), F.col("INTERFACE").alias("interface"),
                    F.col("CURRENCY_NAME").alias("currency_name"), "n_withdrawals", "withdrawn"))


def tx_status_breakdown(mart) -> DataFrame:
    """Transfers by kind, currency and status: rows, exact amount and distinct users."""
    rows = _of(mart, *TRANSFERS)
    return (rows.groupBy("EVENT_NAME", "CURRENCY_NAME", "TX_STATUS")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("AMOUNT").cast(MONEY).alias("total_amount"),
                 F.countDistinct("USER_ID").cast(T.LongType()).alias("n_users"))
            .select(F.col("EVENT_NAME").alias("event_name"),
                    F.col("CURRENCY_NAME").alias("currency_name"),
                    F.col("TX_STATUS").alias("tx_status"), "n_rows", "total_amount", "n_users"))


def top_depositors(mart, k: int = 10) -> DataFrame:
    """Top ``k`` users per currency by total deposited; ties by user id in byte order.

    ``row_number() <= k`` lets Spark keep only a per-task top ``k`` before the shuffle.
    """
    totals = (_of(mart, "deposit").groupBy("CURRENCY_NAME", "USER_ID")
              .agg(F.sum("AMOUNT").cast(MONEY).alias("total_amount")))
    order = Window.partitionBy("CURRENCY_NAME").orderBy(
        F.desc_nulls_last("total_amount"), F.asc_nulls_last("USER_ID"))
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("CURRENCY_NAME").alias("currency_name"),
                         F.col("rank").cast(T.IntegerType()).alias("rank"),
                         F.col("USER_ID").alias("user_id"), "total_amount")


def weekly_retention_cohorts(mart) -> DataFrame:
    """Users by the ISO week of their first activity, and how many are active in later weeks."""
    rows = mart.fact.where(F.col("USER_ID").isNotNull() & F.col("EVENT_TIMESTAMP").isNotNull())
    weeks = rows.select("USER_ID", F.date_trunc("week", "EVENT_TIMESTAMP").cast(T.DateType())
                        .alias("week")).distinct()
    cohorts = weeks.groupBy("USER_ID").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "USER_ID").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast(T.IntegerType()))
    per_offset = active.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("n_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_offset.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "n_users")


def dormant_users(mart, as_of="2024-03-30", days: int = 14) -> DataFrame:
    """Users-dimension members with no login in the ``days`` days up to ``as_of``."""
    logins = _of(mart, "login").where(F.col("EVENT_DATE") <= _date(as_of))
    recent = (logins.where(F.col("EVENT_DATE") >= F.date_sub(_date(as_of), days - 1))
              .select("USER_ID").distinct())
    last = logins.groupBy("USER_ID").agg(F.max("EVENT_TIMESTAMP").alias("last_login"))
    members = mart.users.select("USER_ID").join(recent, "USER_ID", "left_anti")
    return members.join(last, "USER_ID", "left").select(
        F.col("USER_ID").alias("user_id"), "last_login")


def quick_withdrawals(mart, window_hours: float = 24.0, bucket_seconds: int = 3600) -> DataFrame:
    """Withdrawals made within ``window_hours`` after deposits of the same user and currency.

    A deposit at ``t`` matches withdrawal ``W`` when ``t <= W.ts < t + window``. Instead of
    pairing rows, each withdrawal reads running deposit totals (count, sum, latest time) at its
    own time and at a probe placed ``window`` earlier; the difference is the matched set. The
    running totals are bucketed per key, so heavy users stay balanced, and no pairs are formed.
    Identical withdrawal rows are evaluated once and repeated in the output.
    """
    window_us = int(window_hours * 3600 * 1_000_000)
    keys = ["USER_ID", "CURRENCY_NAME"]
    acts = _of(mart, *TRANSFERS).where(F.col("EVENT_TIMESTAMP").isNotNull())
    withdrawals = (acts.where(F.col("EVENT_NAME") == "withdrawal")
                   .groupBy(*keys, "EVENT_TIMESTAMP", "AMOUNT")
                   .agg(F.count(F.lit(1)).alias("_copies")))
    no_ts = F.lit(None).cast(T.TimestampType())
    deposits = acts.where(F.col("EVENT_NAME") == "deposit").select(
        *keys, F.col("EVENT_TIMESTAMP").alias("_t"), F.lit(1).alias("_n"),
        F.col("AMOUNT").cast(MONEY).alias("_amt"), F.col("EVENT_TIMESTAMP").alias("_dep_ts"),
        no_ts.alias("_wts"), F.lit(None).cast(MONEY).alias("_wamt"),
        F.lit(None).cast(T.LongType()).alias("_copies"), F.lit("deposit").alias("_role"))
    probe_at = {"hi": F.col("EVENT_TIMESTAMP"),
                "lo": F.timestamp_micros(F.unix_micros("EVENT_TIMESTAMP") - F.lit(window_us))}
    probes = [withdrawals.select(
        *keys, at.alias("_t"), F.lit(0).alias("_n"), _zero().alias("_amt"), no_ts.alias("_dep_ts"),
        F.col("EVENT_TIMESTAMP").alias("_wts"), F.col("AMOUNT").cast(MONEY).alias("_wamt"),
        "_copies", F.lit(role).alias("_role")) for role, at in probe_at.items()]
    timeline = deposits.unionByName(probes[0]).unionByName(probes[1])
    totals = cumulative_of_many(timeline, keys, "_t", sums={"_cn": F.col("_n"), "_cs": F.col("_amt")},
                                maxes={"_cm": F.col("_dep_ts")}, bucket_seconds=bucket_seconds)
    w_key = [*keys, "_wts", "_wamt"]
    hi, lo = F.col("_role") == "hi", F.col("_role") == "lo"
    # Each withdrawal has exactly one probe of each role; one aggregation pairs them.
    paired = totals.where(hi | lo).groupBy(*w_key).agg(
        F.max(F.when(hi, F.col("_copies"))).alias("_copies"),
        F.max(F.when(hi, F.col("_cn"))).alias("_cn"), F.max(F.when(hi, F.col("_cs"))).alias("_cs"),
        F.max(F.when(hi, F.col("_cm"))).alias("_cm"),
        F.max(F.when(lo, F.col("_cn"))).alias("_lo_n"),
        F.max(F.when(lo, F.col("_cs"))).alias("_lo_s"))
    matched = (paired
               .withColumn("n_deposits", (F.col("_cn") - F.col("_lo_n")).cast(T.LongType()))
               .where(F.col("n_deposits") > 0)
               .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))))
    return matched.select(
        F.col("USER_ID").alias("user_id"), F.col("CURRENCY_NAME").alias("currency_name"),
        F.col("_wts").alias("withdrawal_ts"),
        F.col("_wamt").cast(T.DecimalType(28, 8)).alias("withdrawal_amount"), "n_deposits",
        F.col("_cm").alias("last_deposit_ts"),
        (F.col("_cs") - F.col("_lo_s")).cast(MONEY).alias("deposited"))


def first_deposit_lag(mart) -> DataFrame:
    """Seconds from each user's first login to first deposit (negative when deposit came first)."""
    rows = (_of(mart, "login", "deposit")
            .where(F.col("USER_ID").isNotNull() & F.col("EVENT_TIMESTAMP").isNotNull()))
    firsts = rows.groupBy("USER_ID").agg(
        F.min(F.when(F.col("EVENT_NAME") == "login", F.col("EVENT_TIMESTAMP"))).alias("first_login"),
        F.min(F.when(F.col("EVENT_NAME") == "deposit", F.col("EVENT_TIMESTAMP")))
        .alias("first_deposit"))
    both = firsts.where(F.col("first_login").isNotNull() & F.col("first_deposit").isNotNull())
    lag = (F.unix_micros("first_deposit") - F.unix_micros("first_login")) / F.lit(1_000_000.0)
    return both.select(F.col("USER_ID").alias("user_id"), "first_login", "first_deposit",
                       lag.cast(T.DoubleType()).alias("lag_s"))


def approx_deposit_quantiles(mart, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of deposit amounts per currency, with exact counts."""
    rows = _of(mart, "deposit")
    q = F.percentile_approx(F.col("AMOUNT").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("CURRENCY_NAME").agg(F.count(F.lit(1)).alias("n_deposits"), q.alias("_q"))
            .select(F.col("CURRENCY_NAME").alias("currency_name"), "n_deposits",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_users_per_currency(mart, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct users per transfer kind and currency."""
    rows = _of(mart, *TRANSFERS)
    return (rows.groupBy("EVENT_NAME", "CURRENCY_NAME")
            .agg(F.approx_count_distinct("USER_ID", rsd).cast(T.LongType()).alias("n_users"))
            .select(F.col("EVENT_NAME").alias("event_name"),
                    F.col("CURRENCY_NAME").alias("currency_name"), "n_users"))


def value_in_pesos(transfers: DataFrame, records: DataFrame) -> DataFrame:
    """Each transfer with the latest mid price of its currency's peso book at or before its time.

    Prices and transfers of a book form one timeline, and the latest price is a running maximum over
    it by time. The timeline is split into hours, so a busy book is spread over many tasks.
    """
    columns = {c: F.col(c.upper()).alias(c) for c in ("event_name", "id", "event_timestamp", "currency", "amount")}
    wanted = transfers.select(*columns.values())
    own = F.coalesce(F.col("currency") == "mxn", F.lit(False))
    price = F.struct(F.col("poll_ts").alias("price_ts"),
                     ((F.col("bid") + F.col("ask")) / F.lit(2.0)).alias("price_mxn"))
    prices = records.select("book", F.col("poll_ts").alias("event_timestamp"), price.alias("_price"))
    timeline = wanted.where(~own).withColumns({
        "book": F.concat("currency", F.lit("_mxn")), "_transfer": F.lit(True)}).unionByName(
        prices, allowMissingColumns=True)
    priced = cumulative(timeline, ["book"], "event_timestamp", maxes={"_latest": F.col("_price")})
    foreign = priced.where("_transfer").select(*columns, "_latest.price_ts", "_latest.price_mxn")
    pesos = wanted.where(own).select(*columns, F.lit(None).cast("timestamp").alias("price_ts"),
                                     F.lit(1.0).alias("price_mxn"))
    return foreign.unionByName(pesos).withColumn("value_mxn", F.col("amount").cast("double") * F.col("price_mxn"))


def corrected_rows(rows: DataFrame, clean: DataFrame, order: str = "src_line") -> DataFrame:
    """Ids whose last landed row differs from their first one, with both rows' amount and status.

    First and last rows are found by partial aggregation, so an id with many rows costs one row per
    task. ``first_kept`` tells whether cleaning kept the first row.
    """
    cells = F.struct(*[c for c in rows.columns if c not in (order, "id")])
    ends = rows.where("id IS NOT NULL").groupBy("id").agg(
        F.count("*").alias("n_rows"), F.min_by(cells, order).alias("first"), F.max_by(cells, order).alias("last"))
    changed = ends.where(~F.col("first").eqNullSafe(F.col("last")))
    kept = clean.select(F.col("ID").alias("id"), F.lit(True).alias("_kept"))
    return changed.join(kept, "id", "left").select(
        "id", "n_rows", F.col("first.amount").alias("first_amount"), F.col("last.amount").alias("last_amount"),
        F.col("first.tx_status").alias("first_status"), F.col("last.tx_status").alias("last_status"),
        F.coalesce("_kept", F.lit(False)).alias("first_kept"))


def member_usage(mart) -> DataFrame:
    """Every member of the value dimensions with its id and the fact rows that carry it."""
    keys = F.array(*[F.struct(F.lit(d.table).alias("dimension"), F.col(d.key_column).alias("id"))
                     for d in VALUE_DIMENSIONS])
    used = mart.fact.select(F.inline(keys)).where("id IS NOT NULL").groupBy("dimension", "id").agg(
        F.count("*").alias("fact_rows"))
    members = union_by_name(*[mart.dim(d.table).select(
        F.lit(d.table).alias("dimension"), F.col(d.value_column).alias("member"), F.col("ID").alias("id"))
        for d in VALUE_DIMENSIONS])
    return members.join(used, ["dimension", "id"], "left").select(
        "dimension", "member", "id", F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"))


SKETCH_SIZE = 16  # 2**16 registers: a relative error of about 0.4 percent


def daily_user_sketches(mart) -> DataFrame:
    """One small summary per day of the users who made a transfer: ``day`` and ``users``.

    Its size is bounded whatever the number of users, and repeated users don't change it.
    """
    return _of(mart, *TRANSFERS).where("EVENT_DATE IS NOT NULL AND USER_ID IS NOT NULL").groupBy(
        F.col("EVENT_DATE").alias("day")).agg(F.hll_sketch_agg("USER_ID", SKETCH_SIZE).alias("users"))


def active_users_any_range(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Approximate distinct users for every range of days between two dates, from daily summaries alone."""
    span = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    days = sketches.sparkSession.range(1).select(F.explode(span).alias("day")).join(sketches, "day", "left")
    firsts = days.select("*", F.explode(F.sequence(F.lit(start).cast("date"), F.col("day"))).alias("first_day"))
    upto = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return firsts.select("first_day", F.col("day").alias("last_day"), F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("users").over(upto)), F.lit(0)).cast("long").alias("active_users"))


def _joined_sessions(rows: DataFrame, keys: list[str], max_gap_s: float) -> DataFrame:
    """Sessions of the same keys with at most ``max_gap_s`` seconds between them, made into one."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    gap = (F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))) / F.lit(1_000_000.0)
    marked = rows.withColumn("_start", F.when(gap <= max_gap_s, F.lit(None)).otherwise(F.col("session_start")))
    named = marked.withColumn("session_start", F.max("_start").over(in_order))
    counts = [c for c in rows.columns if c.startswith("n_")]
    return named.groupBy(*keys, "session_start").agg(
        F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in counts])


def user_sessions(mart, max_gap_s: float = 1800.0, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """Each user's activity in sessions that end after more than ``max_gap_s`` seconds without any.

    Every row begins as a session of its own. Those of most users are joined in one task. A heavy user's are
    joined day by day in many tasks first; what is left is few, as sessions of one user lie apart in time.
    """
    kinds = {"n_logins": "login", "n_deposits": "deposit", "n_withdrawals": "withdrawal"}
    rows = mart.activity().where("USER_ID IS NOT NULL AND EVENT_TIMESTAMP IS NOT NULL").select(
        F.col("USER_ID").alias("user_id"), F.col("EVENT_TIMESTAMP").alias("session_start"),
        F.col("EVENT_TIMESTAMP").alias("session_end"),
        *[F.coalesce(F.col("EVENT_NAME") == kind, F.lit(False)).cast("long").alias(name) for name, kind in kinds.items()])
    light, heavy = by_weight(rows, ["user_id"], rows_together)
    daily = _joined_sessions(heavy.withColumn("_day", F.to_date("session_start")), ["user_id", "_day"], max_gap_s)
    return _joined_sessions(light, ["user_id"], max_gap_s).unionByName(
        _joined_sessions(daily.drop("_day"), ["user_id"], max_gap_s))
