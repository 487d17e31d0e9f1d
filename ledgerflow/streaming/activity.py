"""Incremental cleaning and running totals over landed account-activity rows.

Rows land as files in file order (``src_line``). Every micro-batch writes three things, each in a
folder of its own (``batch=<number>``) that a replay after a restart overwrites, so no row is lost or
counted twice:

- ``firsts``: the first row of every id that no earlier batch held, rejected rows included, since a
  later copy must not revive them;
- ``output``: those rows cleaned by the rest of the rule, or their totals.

Earlier batches are never rewritten: totals are kept per batch and added up when read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import book as B
from ledgerflow.operators.activity import MONEY
from ledgerflow.plans import etl as E
from ledgerflow.sources.landing import ORDER_COLUMN, parse_landed
from ledgerflow.sources.rules import CleaningRule


def read_rows(spark: SparkSession, path: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _unseen(firsts: DataFrame, path: str, key: str, batch_id: int) -> DataFrame:
    """The rows whose ``key`` no batch before this one held; a missing key counts as one key."""
    if batch_id == 0:
        return firsts
    seen = firsts.sparkSession.read.parquet(path).where(F.col("batch") < batch_id).select(F.col(key).alias("_seen"))
    return firsts.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")


def start_clean_stream(spark: SparkSession, rows_path: str, schema: T.StructType,
                       rule: CleaningRule, output_path: str, checkpoint: str,
                       summarize: Callable[[DataFrame], DataFrame] | None = None,
                       available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Clean landed rows as they arrive, as the batch load would clean them all at once.

    ``summarize`` turns a batch's clean rows into what is stored (by default the rows themselves).
    Use one output folder per checkpoint, and read it with :func:`read_output`.
    """
    firsts_path = f"{output_path}/firsts"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parse_landed(batch)
        if "dedup" in E.executed_steps(rule):
            rows = _unseen(E.apply_step(rows, "dedup", rule), firsts_path, rule.id_column, batch_id)
        here = f"{firsts_path}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(here)
        clean = batch.sparkSession.read.schema(rows.schema).parquet(here)
        for step in E.executed_steps(rule):
            if step != "dedup":
                clean = E.apply_step(clean, step, rule)
        clean = E.publish(clean)
        result = summarize(clean) if summarize else clean
        result.write.mode("overwrite").parquet(f"{output_path}/output/batch={batch_id}")

    writer = (read_rows(spark, rows_path, schema).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=interval)).start()


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    """What all batches of a clean stream have stored so far."""
    return spark.read.parquet(f"{output_path}/output").drop("batch")


def login_counts(clean_logins: DataFrame, seconds: int = 600) -> DataFrame:
    """Kept logins per clock-aligned window and login type (rows without a time excluded)."""
    timed = clean_logins.where(F.col("EVENT_TIMESTAMP").isNotNull())
    return timed.groupBy(B.floor_time("EVENT_TIMESTAMP", seconds).alias("window_start"),
                         F.col("LOGIN_TYPE").alias("login_type")).agg(
        F.count(F.lit(1)).alias("n_logins"))


def add_login_counts(per_batch: DataFrame) -> DataFrame:
    """:func:`login_counts` of all batches together."""
    return per_batch.groupBy("window_start", "login_type").agg(F.sum("n_logins").alias("n_logins"))


def deposit_totals(clean_deposits: DataFrame) -> DataFrame:
    """Kept deposits per UTC day and currency: count and exact total."""
    return clean_deposits.groupBy(F.to_date("EVENT_TIMESTAMP").alias("day"),
                                  F.col("CURRENCY").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_deposits"),
        F.sum("AMOUNT").cast(MONEY).alias("total_amount"))


def add_deposit_totals(per_batch: DataFrame) -> DataFrame:
    """:func:`deposit_totals` of all batches together."""
    return per_batch.groupBy("day", "currency").agg(
        F.sum("n_deposits").alias("n_deposits"), F.sum("total_amount").cast(MONEY).alias("total_amount"))


def user_members(clean_users: DataFrame) -> DataFrame:
    """New members of the users dimension: every first row with an id."""
    return clean_users.select("USER_ID").where("USER_ID IS NOT NULL")
