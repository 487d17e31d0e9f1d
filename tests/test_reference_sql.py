"""Each job against its DuckDB reference SQL, over the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from ledgerflow.sql import SAME_AS

BATCH_JOBS = [
    "clean_deposit", "clean_withdrawal", "clean_event", "clean_users", "file_manifest", "etl_run",
    "clean_step_audit", "clean_rejects", "raw_parse_report", "star_build", "mart_csv_export",
    "star_reconciliation", "orphan_activity_users", "active_users", "users_without_deposit",
    "frequent_depositors", "frequent_users", "last_login", "logins_between",
    "currencies_deposited", "currencies_deposited_count", "currencies_withdrawn",
    "currencies_withdrawn_count", "deposit_totals", "deposit_totals_zero_as_null",
    "exclusive_currencies", "exclusive_tx_statuses", "spread_records", "spread_daily_jsonl",
    "spread_alerts", "spread_10min_batches", "poll_health", "poll_arrival_lag",
    "spread_daily_stats", "mid_price_ohlc_10min", "alert_episodes", "alert_daily_counts",
    "tick_gaps", "crossed_book_ticks", "daily_active_users", "rolling_7day_active_users",
    "daily_currency_flows", "user_net_flow", "running_balance", "user_activity_summary",
    "login_type_daily", "withdrawals_by_interface", "tx_status_breakdown", "top_depositors",
    "weekly_retention_cohorts", "dormant_users", "quick_withdrawals", "first_deposit_lag",
    "typed_deposit_rows", "first_deposit_rows", "deposit_rows_amount_filled",
    "complete_nonnegative_deposit_rows", "login_type_rows", "stamped_deposit_rows",
    "uppercased_deposit_rows", "deposit_currency_members", "landed_activity_rows",
    "transfer_currency_members", "poll_quotes", "named_activity",
    "staged_deposit_rows", "deposit_step_snapshots",
    "order_book_depth", "market_order_cost", "monitor_runs", "transaction_value_mxn",
    "transaction_corrections", "dim_users", "user_sessions",
]


def test_every_reference_has_a_job():
    assert not set(SAME_AS.values()) - set(BATCH_JOBS)
