"""Results that must not depend on partitioning, bucket sizes or repeated application."""

from __future__ import annotations

import contextlib

from ledgerflow import jobs
from ledgerflow.operators import activity as A
from ledgerflow.operators import cleaning as C
from ledgerflow.plans import etl as E
from helpers import assert_same_rows
from test_activity import RowsMart, _random_transfers


@contextlib.contextmanager
def shuffle_partitions(spark, n: int):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_ignores_partitioning(spark, data_root):
    source = f"{data_root}/odd"
    rule = jobs._rule_of(spark, source, "deposit.csv")
    typed = jobs.typed_deposit_rows(spark, source)
    with shuffle_partitions(spark, 1):
        one = _rows(E.clean_frame(typed.coalesce(1), rule))
    with shuffle_partitions(spark, 13):
        many = _rows(E.clean_frame(typed.repartition(7), rule))
    assert_same_rows(one, many)


def test_dedup_is_idempotent(spark, data_root):
    typed = jobs.typed_deposit_rows(spark, f"{data_root}/odd")
    once = C.dedup_keep_first(typed, "id")
    assert_same_rows(_rows(C.dedup_keep_first(once, "id")), _rows(once))


def test_transfer_timelines_ignore_bucket_size(spark):
    mart = RowsMart(spark, _random_transfers(5))
    results = []
    for seconds in (60, 3600, 30 * 86400):
        results.append((_rows(A.quick_withdrawals(mart, 24.0, bucket_seconds=seconds)),
                        _rows(A.running_balance(mart, bucket_seconds=seconds))))
    for quick, balance in results[1:]:
        assert_same_rows(quick, results[0][0])
        assert_same_rows(balance, results[0][1])
