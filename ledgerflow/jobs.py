"""Named jobs: one function per report or load, each taking ``(spark, source_dir)``.

``source_dir`` holds the landed inputs: the row tables of the landed CSV files, ``load_rules``,
``landed_files``, ``book_polls`` and ``alert_levels`` (one Parquet table each). Jobs that need
the clean layer or the star schema build them once per source folder in a workspace under the
session's warehouse folder (see :mod:`ledgerflow.session`) and then read the stored tables, the
way a scheduled load followed by reports would run.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import __version__
from ledgerflow.functions import book as B
from ledgerflow.operators import activity as A
from ledgerflow.operators import cleaning as C
from ledgerflow.operators import sets as U
from ledgerflow.operators import spreads as S
from ledgerflow.plans import etl as E
from ledgerflow.plans import increments as I
from ledgerflow.plans import monitor as M
from ledgerflow.plans import star as ST
from ledgerflow.session import configure, warehouse_dir
from ledgerflow.sources.files import list_files
from ledgerflow.sources.landing import TableLanding, parse_landed
from ledgerflow.sources.rules import rule_for
from ledgerflow.sources.warehouse import Warehouse

SOURCE_OF_TABLE = {"USERS": "users", "DEPOSIT": "deposit", "WITHDRAWAL": "withdrawal",
                   "EVENT": "event"}
FILE_OF_TABLE = {"USERS": "users.csv", "DEPOSIT": "deposit.csv", "WITHDRAWAL": "withdrawal.csv",
                 "EVENT": "event.csv"}


# --- workspace ----------------------------------------------------------------------------

def workspace(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of one source folder: ``<warehouse>/<hash of folder and version>``."""
    configure(spark)
    key = hashlib.sha1(f"{os.path.abspath(source_dir)}|{__version__}".encode()).hexdigest()[:16]
    return Warehouse(spark, f"{warehouse_dir(spark)}/{key}")


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, source_dir: str) -> TableLanding:
    return TableLanding(spark, source_dir)


def rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "load_rules")


LANDED = ("user_rows", "deposit_rows", "withdrawal_rows", "event_rows", "load_rules", "landed_files")


def delivery(spark: SparkSession, source_dir: str) -> str:
    """What tells one delivery of the landed inputs from another: file names, sizes and times."""
    files = list_files(spark, f"{source_dir.rstrip('/')}/{{{','.join(LANDED)}}}.parquet")
    return hashlib.sha1(repr(files).encode()).hexdigest()


def load_clean(spark: SparkSession, source_dir: str, into: Warehouse | None = None) -> Warehouse:
    """Run the cleaning load: replaces the raw and clean tables of this source folder together."""
    wh = workspace(spark, source_dir)
    made_from, run_id = delivery(spark, source_dir), uuid.uuid4().hex
    with (into or wh).unit() as unit:
        outcome = E.run_etl(spark, landing(spark, source_dir), rules(spark, source_dir), unit,
                            run_id=run_id, log_to=wh)
        unit.replace(outcome, "audit", "ETL_OUTCOME")
        unit.mark(clean_from=made_from, clean_run=run_id)
    return wh


def ensure_clean(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of this source folder, loaded again if the landed files have changed."""
    wh = workspace(spark, source_dir)
    if wh.marks().get("clean_from") != delivery(spark, source_dir):
        load_clean(spark, source_dir)
    return wh


def load_star(spark: SparkSession, source_dir: str) -> Warehouse:
    """Build the star schema: new dimension members are added, the fact is replaced.

    If the landed files have changed, they are cleaned first; readers then get the new clean tables and
    the new star at once, or keep the old ones if the load fails.
    """
    wh = workspace(spark, source_dir)
    with wh.unit() as unit:
        if unit.marks().get("clean_from") != delivery(spark, source_dir):
            load_clean(spark, source_dir, unit)
        counts = ST.star_build(unit)
        unit.replace(spark.createDataFrame(counts, "table_name string, row_count bigint"), "audit", "MART_ROWS")
        unit.mark(star_from=unit.marks()["clean_run"])
    return wh


def ensure_star(spark: SparkSession, source_dir: str) -> ST.Mart:
    """The star schema of this source folder, built again after each new cleaning run."""
    wh = workspace(spark, source_dir)
    marks = wh.marks()
    if marks.get("clean_from") != delivery(spark, source_dir) or marks.get("star_from") != marks["clean_run"]:
        load_star(spark, source_dir)
    return ST.Mart(wh)


def clean_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return ST.read_clean(ensure_clean(spark, source_dir))


def _rule_of(spark: SparkSession, source_dir: str, file_name: str):
    return rule_for(rules(spark, source_dir), file_name)


# --- cleaning -----------------------------------------------------------------------------

def _clean_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = ensure_clean(spark, source_dir)
    if wh.exists("clean", ST.clean_name(table)):
        return wh.read("clean", ST.clean_name(table))
    # Every delivery of this file was empty so far: no rows, in the columns that cleaning gives.
    name = FILE_OF_TABLE[table]
    return E.clean_frame(parse_landed(landing(spark, source_dir).rows(name)),
                         _rule_or_fail(spark, source_dir, name)).limit(0)


def clean_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean deposit table: first row per id, missing amounts 0, negatives and gaps dropped."""
    return _clean_table(spark, source_dir, "DEPOSIT")


def clean_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean withdrawal table, cleaned like deposits (interface is required too)."""
    return _clean_table(spark, source_dir, "WITHDRAWAL")


def clean_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean login table: first row per id, login types only, renamed, stamped ``login``."""
    return _clean_table(spark, source_dir, "EVENT")


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean users table: first row per exact user id, in file order."""
    return _clean_table(spark, source_dir, "USERS")


# Misspelt category values and what they should be (a case variant, padding, full-width letters).
CATEGORY_CORRECTIONS = {
    "CURRENCY": {"MXN": "mxn", " btc": "btc", "ｍｘｎ": "mxn"},
    "TX_STATUS": {"COMPLETE": "complete"},
    "INTERFACE": {"App": "app"},
}


def category_corrections(spark: SparkSession, source_dir: str,
                         mapping: dict[str, dict[str, str]] = CATEGORY_CORRECTIONS) -> DataFrame:
    """Clean deposits and withdrawals with misspelt category values replaced from a mapping."""
    deposits = clean_deposit(spark, source_dir).withColumn("INTERFACE", F.lit(None).cast("string"))
    columns = ["EVENT_NAME", "ID", "EVENT_TIMESTAMP", "USER_ID", "AMOUNT", "INTERFACE", "CURRENCY", "TX_STATUS"]
    both = deposits.select(columns).unionByName(clean_withdrawal(spark, source_dir).select(columns))
    return C.replace_values(both, mapping)


def file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files with their first rule by trimmed, case-sensitive name."""
    configure(spark)
    return E.manifest(landing(spark, source_dir), rules(spark, source_dir))


def etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome per landed file of the cleaning load: cleaned, empty or unmatched."""
    return load_clean(spark, source_dir).read("audit", "ETL_OUTCOME")


def clean_step_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of the cleaning load: one per table and executed step, with rows produced."""
    wh = ensure_clean(spark, source_dir)
    ended = wh.read("audit", E.RUN_LOG).where((F.col("run_id") == wh.marks()["clean_run"]) & (F.col("status") == "end"))
    return ended.select("table_name", "step_no", "step", F.lit("ok").alias("status"), "message", "row_count")


def last_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of the latest cleaning run, failed or not: a row as each step began, and as it ended or failed."""
    log = workspace(spark, source_dir).read("audit", E.RUN_LOG)
    last = log.select(F.max_by("run_id", "logged_at").alias("run_id"))
    return log.join(last, "run_id", "left_semi").select("table_name", "step_no", "step", "status", "message")


def clean_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: every landed row cleaning removes, with the first step that removed it."""
    wh = ensure_clean(spark, source_dir)
    parts = []
    for table, file_name in FILE_OF_TABLE.items():
        rule = _rule_of(spark, source_dir, file_name)
        if rule is None or not wh.exists("raw", rule.staging_table_name):
            continue
        staged = wh.read("raw", rule.staging_table_name)
        parts.append(E.rejected_rows(staged, rule, SOURCE_OF_TABLE[table]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    wh.replace(out, "quarantine", "REJECTED_ROWS")
    return wh.read("quarantine", "REJECTED_ROWS")


def raw_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed table and column: nulls, missing tokens, unparsable cells, distinct values."""
    from ledgerflow.operators.profile import parse_report
    configure(spark)
    tables = {t: source_table(spark, source_dir, t)
              for t in ("user_rows", "deposit_rows", "withdrawal_rows", "event_rows")}
    return parse_report(tables)


# --- star schema --------------------------------------------------------------------------

def _dim(spark, source_dir, table) -> DataFrame:
    return ensure_star(spark, source_dir).dim(table)


def dim_event_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-name dimension from clean deposits, withdrawals and logins."""
    return _dim(spark, source_dir, "EVENT_NAME_DIM")


def dim_login_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login-type dimension from clean logins."""
    return _dim(spark, source_dir, "LOGIN_TYPE_DIM")


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension from clean deposit and withdrawal currencies."""
    return _dim(spark, source_dir, "CURRENCY_DIM")


def dim_interface(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawal-interface dimension."""
    return _dim(spark, source_dir, "INTERFACE_DIM")


def dim_tx_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction-status dimension from clean deposits and withdrawals."""
    return _dim(spark, source_dir, "TX_STATUS_DIM")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension from the clean users table only."""
    return _dim(spark, source_dir, "USERS_DIM")


def fact_user_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user-activity fact: clean transfers and logins with dimension keys."""
    return ensure_star(spark, source_dir).fact.select(*ST.FACT_SCHEMA.fieldNames())


def star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per mart table after building the six dimensions and the fact."""
    return load_star(spark, source_dir).read("audit", "MART_ROWS")


def mart_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exported mart table: data lines over all CSV parts and the header's column names."""
    mart = ensure_star(spark, source_dir)
    rows = []
    for table in ST.MART_TABLES:
        df = spark.read.option("header", True).csv(mart.wh.exported(table))
        rows.append(df.agg(F.lit(table).alias("table_name"),
                           F.count(F.lit(1)).alias("row_count"),
                           F.lit(",".join(df.columns)).alias("header")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def dim_daily_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension loaded day by day; each member with its id and first day."""
    wh = ensure_clean(spark, source_dir)
    return I.currency_by_day(wh)


def fact_daily_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star schema loaded in daily increments; the final fact rows."""
    wh = ensure_clean(spark, source_dir)
    return I.fact_by_day(wh)


def append_delivery(spark: SparkSession, source_dir: str, wh: Warehouse, delivery: str) -> bool:
    """Clean a delivery of landed files on its own and append it to the fact of another warehouse."""
    return I.append_delivery(wh, clean_tables(spark, source_dir), delivery)


def star_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity source: landed, clean and fact rows, and fact keys that did not resolve."""
    mart = ensure_star(spark, source_dir)
    clean = ST.read_clean(mart.wh)
    named = {"DEPOSIT": "deposit", "WITHDRAWAL": "withdrawal", "EVENT": "login"}
    raw_tables = {"DEPOSIT": "deposit_rows", "WITHDRAWAL": "withdrawal_rows",
                  "EVENT": "event_rows"}

    def counted(frames: list[DataFrame], name: str) -> DataFrame:
        stacked = frames[0]
        for f in frames[1:]:
            stacked = stacked.unionByName(f)
        return stacked.groupBy("source").agg(F.count(F.lit(1)).alias(name))

    raw = counted([source_table(spark, source_dir, raw_tables[t]).select(F.lit(s).alias("source"))
                   for t, s in named.items()], "raw_rows")
    cleaned = counted([clean[t].select(F.lit(s).alias("source")) for t, s in named.items()
                       if t in clean], "clean_rows")
    fact = counted([mart.activity().select(F.col("EVENT_NAME").alias("source"))], "fact_rows")
    unresolved = I.unresolved_rows(clean, mart).withColumnRenamed("EVENT_NAME", "source")
    sources = spark.createDataFrame([(s,) for s in named.values()], "source string")
    out = sources
    for part in (raw, cleaned, fact, unresolved):
        out = out.join(part, "source", "left")
    zero = F.lit(0).cast(T.LongType())
    return out.select("source", *[F.coalesce(c, zero).alias(c) for c in
                                  ("raw_rows", "clean_rows", "fact_rows", "unresolved")])


def member_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension members with their ids and fact rows, to compare the star before and after a load."""
    return A.member_usage(ensure_star(spark, source_dir))


def orphan_activity_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact user ids missing from the users dimension, with their activity counts."""
    return A.orphan_activity_users(ensure_star(spark, source_dir))


def _clean_transfers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {table: _clean_table(spark, source_dir, table) for table in ("DEPOSIT", "WITHDRAWAL")}


def exclusive_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies used by exactly one of clean deposits and withdrawals."""
    return A.exclusive_values(_clean_transfers(spark, source_dir), "CURRENCY", "currency")


def exclusive_tx_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction statuses used by exactly one of clean deposits and withdrawals."""
    return A.exclusive_values(_clean_transfers(spark, source_dir), "TX_STATUS", "tx_status")


# --- business questions -------------------------------------------------------------------

def _mart(spark, source_dir) -> ST.Mart:
    return ensure_star(spark, source_dir)


def active_users(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Users with a deposit or withdrawal on a day."""
    return A.active_users(_mart(spark, source_dir), day)


def users_without_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users-dimension members who never deposited."""
    return A.users_without_deposit(_mart(spark, source_dir))


def frequent_depositors(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY,
                        more_than: int = 5) -> DataFrame:
    """Users with more than ``more_than`` deposits up to a day."""
    return A.frequent_depositors(_mart(spark, source_dir), day, more_than)


def frequent_users(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY,
                   more_than: int = 5) -> DataFrame:
    """Users with more than ``more_than`` activity rows up to a day."""
    return A.frequent_users(_mart(spark, source_dir), day, more_than)


def last_login(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest login per user."""
    return A.last_login(_mart(spark, source_dir))


def logins_between(spark: SparkSession, source_dir: str, start="2024-03-08",
                   end="2024-03-14") -> DataFrame:
    """Logins per user between two dates, both included."""
    return A.logins_between(_mart(spark, source_dir), start, end)


def currencies_deposited(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Distinct currencies deposited on a day."""
    return A.currencies_deposited(_mart(spark, source_dir), day)


def currencies_deposited_count(spark: SparkSession, source_dir: str,
                               day=A.DEFAULT_DAY) -> DataFrame:
    """Number of distinct currencies deposited on a day."""
    return A.currencies_deposited_count(_mart(spark, source_dir), day)


def currencies_withdrawn(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Distinct currencies withdrawn on a day."""
    return A.currencies_withdrawn(_mart(spark, source_dir), day)


def currencies_withdrawn_count(spark: SparkSession, source_dir: str,
                               day=A.DEFAULT_DAY) -> DataFrame:
    """Number of distinct currencies withdrawn on a day."""
    return A.currencies_withdrawn_count(_mart(spark, source_dir), day)


def deposit_totals(spark: SparkSession, source_dir: str, day=A.DEFAULT_DAY,
                   currency: str | None = None) -> DataFrame:
    """Exact deposit totals per currency on a day, largest first."""
    return A.deposit_totals(_mart(spark, source_dir), day, currency)


def deposit_totals_zero_as_null(spark: SparkSession, source_dir: str,
                                day=A.DEFAULT_DAY) -> DataFrame:
    """Deposit totals with zero amounts treated as missing."""
    return A.deposit_totals(_mart(spark, source_dir), day, zero_as_null=True)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.daily_active_users(_mart(spark, source_dir))


def rolling_7day_active_users(spark: SparkSession, source_dir: str, start="2024-03-01",
                              end="2024-03-30") -> DataFrame:
    return A.rolling_active_users(_mart(spark, source_dir), start, end, 7)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_daily_active_users(_mart(spark, source_dir))


def daily_currency_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.daily_currency_flows(_mart(spark, source_dir))


def user_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.user_net_flow(_mart(spark, source_dir))


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.running_balance(_mart(spark, source_dir))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.user_activity_summary(_mart(spark, source_dir))


def login_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.login_type_daily(_mart(spark, source_dir))


def withdrawals_by_interface(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.withdrawals_by_interface(_mart(spark, source_dir))


def tx_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.tx_status_breakdown(_mart(spark, source_dir))


def top_depositors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.top_depositors(_mart(spark, source_dir), k)


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.weekly_retention_cohorts(_mart(spark, source_dir))


def dormant_users(spark: SparkSession, source_dir: str, as_of="2024-03-30",
                  days: int = 14) -> DataFrame:
    return A.dormant_users(_mart(spark, source_dir), as_of, days)


def quick_withdrawals(spark: SparkSession, source_dir: str, window_hours: float = 24.0) -> DataFrame:
    return A.quick_withdrawals(_mart(spark, source_dir), window_hours)


def first_deposit_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.first_deposit_lag(_mart(spark, source_dir))


def approx_deposit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_deposit_quantiles(_mart(spark, source_dir))


def active_users_any_range(spark: SparkSession, source_dir: str, start="2024-03-01", end="2024-03-30") -> DataFrame:
    """Users active in every range of days, from one stored summary per day."""
    mart = _mart(spark, source_dir)
    if mart.wh.marks().get("sketches_from") != mart.wh.marks()["star_from"]:
        with mart.wh.unit() as unit:
            unit.replace(A.daily_user_sketches(mart), "mart", "DAILY_USER_SKETCHES")
            unit.mark(sketches_from=mart.wh.marks()["star_from"])
    return A.active_users_any_range(mart.wh.read("mart", "DAILY_USER_SKETCHES"), start, end)


def user_sessions(spark: SparkSession, source_dir: str, max_gap_s: float = 1800.0) -> DataFrame:
    """Sessions of each user's activity, which end after half an hour without any."""
    return A.user_sessions(_mart(spark, source_dir), max_gap_s)


def approx_distinct_users_per_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_users_per_currency(_mart(spark, source_dir))


# --- order book ---------------------------------------------------------------------------

def _polls(spark, source_dir) -> DataFrame:
    configure(spark)
    return source_table(spark, source_dir, "book_polls")


def _records(spark, source_dir, books=S.DEFAULT_BOOKS) -> DataFrame:
    return S.spread_records(_polls(spark, source_dir), books)


def _levels(spark, source_dir) -> DataFrame:
    return source_table(spark, source_dir, "alert_levels")


def spread_records(spark: SparkSession, source_dir: str, books=S.DEFAULT_BOOKS) -> DataFrame:
    """One bid-ask spread record per usable poll of the monitored books."""
    return _records(spark, source_dir, books).select(*S.RECORD_COLUMNS)


def spread_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per record and threshold it exceeds."""
    alerts = S.spread_alerts(_records(spark, source_dir), _levels(spark, source_dir))
    return alerts.select(*S.RECORD_COLUMNS, "threshold")


def _fresh_output(spark, source_dir, name) -> str:
    wh = workspace(spark, source_dir)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return wh.path("files", f"{name}/run={stamp}-{uuid.uuid4().hex[:8]}")


def spread_daily_jsonl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append spread records that are not yet written to the daily JSON-lines folders.

    Returns what the folders hold; files of earlier runs are never rewritten.
    """
    path = workspace(spark, source_dir).path("files", "spread_days")
    M.append_new_records(_records(spark, source_dir), path)
    return M.read_daily_jsonl(spark, path)


def spread_10min_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write spread records into per-book 10-minute batch folders; returns a batch summary."""
    path = _fresh_output(spark, source_dir, "spread_batches")
    M.write_batches(_records(spark, source_dir), path)
    return M.summarize_batches(M.read_batches(spark, path))


def poll_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.poll_health(_polls(spark, source_dir))


def poll_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.poll_arrival_lag(_polls(spark, source_dir))


def spread_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.spread_daily_stats(_records(spark, source_dir))


def spread_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.spread_quantiles(_records(spark, source_dir))


def mid_price_ohlc_10min(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.mid_price_ohlc(_records(spark, source_dir), 600)


def alert_episodes(spark: SparkSession, source_dir: str, max_gap_s: float = 5.0) -> DataFrame:
    return S.alert_episodes(_records(spark, source_dir), _levels(spark, source_dir), max_gap_s)


def alert_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    alerts = S.spread_alerts(_records(spark, source_dir), _levels(spark, source_dir))
    return S.alert_daily_counts(alerts)


def tick_gaps(spark: SparkSession, source_dir: str, max_gap_s: float = 5.0) -> DataFrame:
    return S.tick_gaps(_records(spark, source_dir), max_gap_s)


def crossed_book_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.crossed_book_ticks(_records(spark, source_dir))


def order_book_depth(spark: SparkSession, source_dir: str, band_pct: float = 1.0) -> DataFrame:
    """Bid and ask volume near the mid price per poll, from the full level lists."""
    return S.order_book_depth(_polls(spark, source_dir), band_pct=band_pct)


def market_order_cost(spark: SparkSession, source_dir: str, order_value: float = 100_000.0) -> DataFrame:
    """Average price of a market order of a given value at each poll, for both sides."""
    return S.market_order_cost(_polls(spark, source_dir), order_value=order_value)


def monitor_runs(spark: SparkSession, source_dir: str, max_gap_s: float = 5.0) -> DataFrame:
    """The monitor's runs with each book's coverage, telling downtime from failed polls."""
    return S.monitor_runs(_polls(spark, source_dir), max_gap_s=max_gap_s)


def transaction_value_mxn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean deposits and withdrawals valued in pesos at the latest mid price known at their time."""
    clean = _clean_transfers(spark, source_dir)
    transfers = U.union_by_name(*[t.select("EVENT_NAME", "ID", "EVENT_TIMESTAMP", "CURRENCY", "AMOUNT")
                                  for t in clean.values()])
    return A.value_in_pesos(transfers, _records(spark, source_dir, books=None))


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers whose last landed row differs from the first, which cleaning keeps."""
    clean = _clean_transfers(spark, source_dir)
    return U.union_by_name(*[
        A.corrected_rows(parsed_rows(spark, source_dir, f"{source}_rows"), clean[source.upper()])
        .select(F.lit(source).alias("source"), "*") for source in ("deposit", "withdrawal")])


def parsed_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A landed row table with its cells typed (missing tokens to null, amounts, times)."""
    configure(spark)
    return parse_landed(source_table(spark, source_dir, table))


# --- building blocks, each run on its own over a whole landed table -------------------------
#
# The loads above chain these steps; run alone they show what one step does to the landed rows
# (to check a rule change, or to inspect a delivery before it is loaded).

def typed_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit rows typed by column name: the scan every deposit load starts from."""
    return parsed_rows(spark, source_dir, "deposit_rows")


def first_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first landed deposit row per id in file order; rows without an id form one group."""
    return C.dedup_keep_first(typed_deposit_rows(spark, source_dir), "id")


def deposit_rows_amount_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit rows with a missing amount set to 0."""
    return C.fill_null(typed_deposit_rows(spark, source_dir), "amount", 0)


def complete_nonnegative_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit rows with an amount of at least 0 and no missing cell."""
    return C.drop_negatives(typed_deposit_rows(spark, source_dir), "amount")


def login_type_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed event rows whose event name is one of the login types, compared exactly."""
    return C.allowlist_filter(parsed_rows(spark, source_dir, "event_rows"), "event_name",
                              C.LOGIN_TYPES)


def _rule_or_fail(spark: SparkSession, source_dir: str, file_name: str):
    rule = _rule_of(spark, source_dir, file_name)
    if rule is None:
        raise ValueError(f"no cleaning rule matches landed file {file_name!r}")
    return rule


def renamed_event_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed event rows with columns renamed by the event file's cleaning rule."""
    rule = _rule_or_fail(spark, source_dir, "event.csv")
    return C.rename_columns(parsed_rows(spark, source_dir, "event_rows"), rule.renames)


def stamped_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit rows with ``event_name`` set to the deposit file rule's event name."""
    rule = _rule_or_fail(spark, source_dir, "deposit.csv")
    return C.constant_column(typed_deposit_rows(spark, source_dir), "event_name", rule.event_name)


def uppercased_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit rows with upper-case column names, as clean tables are stored."""
    return C.uppercase_columns(typed_deposit_rows(spark, source_dir))


def deposit_currency_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct currency cells of the landed deposit rows, a missing one included."""
    return typed_deposit_rows(spark, source_dir).select("currency").distinct()


def landed_activity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deposit, withdrawal and event rows stacked by column name, duplicates kept."""
    return U.union_by_name(*[parsed_rows(spark, source_dir, t)
                             for t in ("deposit_rows", "withdrawal_rows", "event_rows")])


def transfer_currency_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct union of the currency cells of landed deposits and withdrawals."""
    return U.union_distinct(*[parsed_rows(spark, source_dir, t).select("currency")
                              for t in ("deposit_rows", "withdrawal_rows")])


def poll_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed poll with its best bid and ask (element 0 of each side) and the spread.

    Prices are null unless the body has both sides as lists; the spread is null for a zero ask.
    Nothing is dropped or deduplicated, so failed polls and re-landings stay visible.
    """
    facts = S.poll_facts(_polls(spark, source_dir))
    bid = F.when(F.col("body_ok"), F.col("bid"))
    ask = F.when(F.col("body_ok"), F.col("ask"))
    return facts.select("book", "poll_ts", "landed_at", "http_status", bid.alias("bid"),
                        ask.alias("ask"), B.spread_pct(bid, ask).alias("spread"))


def named_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact joined back to its five dimensions: each activity row with its names."""
    return ensure_star(spark, source_dir).activity().select(
        "EVENT_TIMESTAMP", "USER_ID", "AMOUNT", "CURRENCY_NAME", "TX_STATUS", "INTERFACE",
        "LOGIN_TYPE", "EVENT_NAME", "EVENT_DATE")


def staged_deposit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw deposit table the cleaning load staged (typed landed rows, replaced each run)."""
    wh = ensure_clean(spark, source_dir)
    rule = _rule_or_fail(spark, source_dir, "deposit.csv")
    return wh.read("raw", rule.staging_table_name)


def deposit_step_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each stored step output of the deposit file's cleaning, in step order.

    The file is cleaned with every step's output kept as its own table, in a fresh folder of
    the workspace, so the load's own tables are untouched.
    """
    rule = _rule_or_fail(spark, source_dir, "deposit.csv")
    wh = Warehouse(spark, _fresh_output(spark, source_dir, "deposit_steps"))
    E.clean_file(wh, landing(spark, source_dir).rows("deposit.csv"), rule, keep_steps=True)
    tables = [f"C_{rule.table_name}_{E.SNAPSHOT_SUFFIX[s]}" for s in E.executed_steps(rule)]
    tables.append(rule.clean_table_name)
    counted = [wh.read("clean", t).agg(F.lit(i).alias("step_no"), F.lit(t).alias("table_name"),
                                       F.count(F.lit(1)).alias("row_count"))
               for i, t in enumerate(tables, start=1)]
    return U.union_by_name(*counted)
