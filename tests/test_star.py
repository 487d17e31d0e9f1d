"""Insert-only dimensions, dense ids, key lookup and the fact load."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.operators import keys as K
from ledgerflow.plans import star as ST
from ledgerflow.sources.warehouse import Warehouse

CURRENCY = ST.DIMENSIONS_BY_TABLE["CURRENCY_DIM"]


def _cands(spark, values):
    return spark.createDataFrame([(v,) for v in values], "CURRENCY_NAME string")


def test_dimension_load_appends_unseen_members_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append(spark.createDataFrame([(1, "usd")], "ID long, CURRENCY_NAME string"), "mart",
              "CURRENCY_DIM")
    ST.load_dimension(wh, CURRENCY, _cands(spark, ["usd", "mxn", "btc", "btc", None]))
    dim = {r.CURRENCY_NAME: r.ID for r in wh.read("mart", "CURRENCY_DIM").collect()}
    assert dim["usd"] == 1 and sorted(dim.values()) == [1, 2, 3] and set(dim) == {
        "usd", "mxn", "btc"}
    ST.load_dimension(wh, CURRENCY, _cands(spark, ["btc", "mxn"]))
    again = {r.CURRENCY_NAME: r.ID for r in wh.read("mart", "CURRENCY_DIM").collect()}
    assert again == dim
    ST.load_dimension(wh, CURRENCY, _cands(spark, ["MXN", " btc", "ｍｘｎ"]))
    final = {r.CURRENCY_NAME: r.ID for r in wh.read("mart", "CURRENCY_DIM").collect()}
    assert len(final) == 6 and sorted(final.values()) == list(range(1, 7))
    assert all(final[k] == v for k, v in dim.items())


def test_dense_ids_over_many_buckets(spark):
    members = spark.range(1000).select(F.concat(F.lit("m"), F.col("id").cast("string"))
                                       .alias("v"))
    ids = K.assign_dense_ids(members, "v", 40, rows_per_bucket=37)
    got = sorted(r.ID for r in ids.collect())
    assert got == list(range(41, 1041))


def test_stacked_new_members_per_dimension(spark):
    existing = spark.createDataFrame([("A", 1, "x"), ("A", 2, "y"), ("B", 1, "p")],
                                     "DIM string, ID long, VALUE string")
    cands = spark.createDataFrame([("A", "x"), ("A", "z"), ("A", "w"), ("B", "q"), ("C", "k"),
                                   ("C", None)], "DIM string, VALUE string")
    got = sorted((r.DIM, r.ID) for r in K.stacked_new_members(cands, existing, buckets=3).collect())
    assert got == [("A", 3), ("A", 4), ("B", 2), ("C", 1)]


def test_lookup_fails_on_values_missing_from_dimension(spark):
    dim = spark.createDataFrame([(1, "usd")], "ID long, CURRENCY_NAME string")
    rows = spark.createDataFrame([("usd",), (None,), ("eur",)], "CURRENCY string")
    keyed = K.lookup_keys(rows, dim, "CURRENCY", "CURRENCY_NAME", "CURRENCY_ID", on_missing="null")
    assert sorted((r.CURRENCY, r.CURRENCY_ID) for r in keyed.collect() if r.CURRENCY) == [
        ("eur", None), ("usd", 1)]
    with pytest.raises(PySparkException):
        K.lookup_keys(rows, dim, "CURRENCY", "CURRENCY_NAME", "CURRENCY_ID").collect()


def test_star_build_reruns_keep_ids_and_replace_the_fact(spark, scratch):
    wh = Warehouse(spark, scratch)
    ts = "2024-03-15 10:00:00"
    dep = spark.createDataFrame(
        [(1, ts, "u1", Decimal("5"), "mxn", "complete", "deposit"),
         (2, ts, "u1", Decimal("0"), "btc", "failed", "deposit")],
        "ID long, EVENT_TIMESTAMP string, USER_ID string, AMOUNT decimal(28,8), CURRENCY string, "
        "TX_STATUS string, EVENT_NAME string").withColumn("EVENT_TIMESTAMP",
                                                          F.to_timestamp("EVENT_TIMESTAMP"))
    wd = (dep.withColumn("INTERFACE", F.lit("app")).withColumn("EVENT_NAME", F.lit("withdrawal")))
    ev = spark.createDataFrame([(9, None, "u2", "2falogin", "login")],
                               "ID long, EVENT_TIMESTAMP timestamp, USER_ID string, "
                               "LOGIN_TYPE string, EVENT_NAME string")
    users = spark.createDataFrame([("u1",), ("u3",)], "USER_ID string")
    for name, df in {"DEPOSIT": dep, "WITHDRAWAL": wd, "EVENT": ev, "USERS": users}.items():
        wh.replace(df, "clean", ST.clean_name(name))
    first = dict(ST.star_build(wh))
    ids1 = {r.CURRENCY_NAME: r.ID for r in wh.read("mart", "CURRENCY_DIM").collect()}
    second = dict(ST.star_build(wh))
    ids2 = {r.CURRENCY_NAME: r.ID for r in wh.read("mart", "CURRENCY_DIM").collect()}
    assert first == second and ids1 == ids2
    assert first["USER_ACTIVITIES_FACT"] == 5 and first["USERS_DIM"] == 2
    fact = wh.read("mart", "USER_ACTIVITIES_FACT")
    assert fact.where("EVENT_DATE IS NULL").count() == 1
    assert fact.where("AMOUNT = 0").count() == 2
