"""A newer delivery in the same folder is loaded; dimension ids stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import spreads as S
from ledgerflow.sources.warehouse import Warehouse

TABLES = ["user_rows", "deposit_rows", "withdrawal_rows", "event_rows", "load_rules", "landed_files"]


def test_new_delivery_is_loaded(spark, data_root, scratch):
    folder = f"{scratch}/landing"
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = {r.ID: r for r in jobs.clean_deposit(spark, folder).collect()}
    ids = {tuple(r) for r in jobs.dim_currency(spark, folder).collect()}
    assert jobs.fact_daily_append(spark, folder).where("EVENT_NAME_ID IS NOT NULL").count() > 0
    dated = jobs.fact_daily_append(spark, folder).count()

    # A late row for a date that is loaded already, with a new currency.
    one = spark.read.parquet(f"{folder}/deposit_rows.parquet").where(
        "event_timestamp LIKE '2024-03-1%' AND tx_status = 'complete' AND user_id IS NOT NULL").limit(1)
    number = F.lit(10**9).cast("long")
    one.withColumns({"src_line": number, "id": number, "currency": F.lit("new"), "amount": F.lit("5")}).write.mode("append").parquet(f"{folder}/deposit_rows.parquet")
    after = {r.ID: r for r in jobs.clean_deposit(spark, folder).collect()}
    assert after.keys() - before.keys() == {10**9}
    grown = {tuple(r) for r in jobs.dim_currency(spark, folder).collect()}
    assert ids < grown and len(grown) == len(ids) + 1
    used = jobs.member_usage(spark, folder).where("dimension = 'EVENT_NAME_DIM'").agg(F.sum("fact_rows")).first()[0]
    assert used == jobs.fact_user_activities(spark, folder).count()
    assert jobs.fact_daily_append(spark, folder).count() == dated + 1
    assert jobs.fact_daily_append(spark, folder).count() == dated + 1


def test_exported_values_read_back_unchanged(spark, scratch):
    wh = Warehouse(spark, scratch)
    values = {" btc", "btc ", 'a "quoted" one', "plain,comma"}
    path = wh.export_csv(spark.createDataFrame([(v,) for v in values], "name string"), "NAMES")
    read = spark.read.option("header", True).option("escape", '"').csv(path)
    assert {r.name for r in read.collect()} == values


def test_many_and_repeated_thresholds(spark):
    records = spark.createDataFrame(
        [("2024-03-01T00:00:00.000000", "btc_mxn", 1.0, 2.0, 50.0)],
        "orderbook_timestamp string, book string, bid double, ask double, spread double").withColumn(
        "poll_ts", F.to_timestamp("orderbook_timestamp"))
    levels = spark.range(100_001).selectExpr("id AS level_id", "id / 1000D AS threshold_pct")
    assert S.spread_alerts(records, levels).count() == 50_000
    twice = levels.limit(1).union(levels.limit(1))
    assert [r.n_records for r in S.alert_episodes(records, twice).collect()] == [1]


def test_prices_must_be_numbers(spark):
    rows = [(p,) for p in ("1.5", "NaN", "12d", " 2 ", "1e3", "", None)]
    from ledgerflow.functions.book import top_price
    prices = spark.createDataFrame(rows, "p string").select(
        top_price(F.array(F.struct(F.col("p").alias("price")))).alias("x")).collect()
    assert [r.x for r in prices] == [1.5, None, None, 2.0, 1000.0, None, None]
