"""Physical plans: broadcast dimensions, pruned date partitions, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerflow import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def test_day_filter_prunes_fact_partitions(spark, source):
    plan = _plan(jobs.deposit_totals(spark, source))
    assert "PartitionFilters: [isnotnull(EVENT_DATE" in plan
    assert "(EVENT_DATE#" in plan and "= 2024-03-15)]" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, source):
    plan = _plan(jobs.active_users(spark, source))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<USER_ID:string,EVENT_NAME_ID:bigint>" in schemas
    assert "PushedFilters: [In(EVENT_NAME, [deposit,withdrawal])" in plan


@pytest.mark.parametrize("name", ["running_balance", "quick_withdrawals", "spread_records",
                                  "alert_episodes", "clean_rejects", "raw_parse_report"])
def test_batch_jobs_stay_in_the_jvm(spark, source, name):
    plan = _plan(getattr(jobs, name)(spark, source))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dedup_uses_a_partial_group_limit(spark, source):
    from ledgerflow.plans import etl as E
    wh = jobs.ensure_clean(spark, source)
    rule = jobs._rule_of(spark, source, "deposit.csv")
    plan = _plan(E.clean_frame(wh.read("raw", rule.staging_table_name), rule))
    assert "WindowGroupLimit" in plan
