"""Single cleaning steps run alone over landed tables, checked against their own definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.sources.rules import rule_for
from helpers import assert_same_rows


def test_renamed_event_rows_follow_the_rule(spark, data_root):
    source = f"{data_root}/odd"
    rule = rule_for(jobs.rules(spark, source), "event.csv")
    parsed = jobs.parsed_rows(spark, source, "event_rows")
    out = jobs.renamed_event_rows(spark, source)
    assert out.columns == [rule.renames.get(c, c) for c in parsed.columns]
    assert_same_rows(out.collect(), parsed.collect())


def test_steps_run_alone_keep_types(spark, data_root):
    source = f"{data_root}/odd"
    typed = jobs.typed_deposit_rows(spark, source)
    for step in (jobs.first_deposit_rows, jobs.deposit_rows_amount_filled,
                 jobs.complete_nonnegative_deposit_rows):
        assert step(spark, source).dtypes == typed.dtypes
    filled = jobs.deposit_rows_amount_filled(spark, source)
    assert filled.where(F.col("amount").isNull()).count() == 0
    assert filled.count() == typed.count()


def test_poll_quotes_keep_every_landing(spark, data_root):
    source = f"{data_root}/odd"
    quotes = jobs.poll_quotes(spark, source)
    assert quotes.count() == jobs.source_table(spark, source, "book_polls").count()
    records = jobs.spread_records(spark, source).count()
    usable = quotes.where("http_status = 200 AND spread IS NOT NULL")
    assert usable.select("book", "poll_ts").distinct().count() >= records
