"""Spread alerts kept as state: opened, closed and corrected while polls land.

An alert opens at a record above its threshold and closes at the next record that isn't. Polls may
land hours late and then move, split or join alerts. So the state is kept in stored tables, by hour of
the poll time: the polls seen so far, and per hour the runs of records above each threshold. A
micro-batch reads and works out anew only the hours that its own polls belong to; alerts are then put
together from the runs, which are few.

All that a micro-batch changes becomes visible at once, with the number of the batch, so a batch that
is repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import book as B
from ledgerflow.operators import spreads as S
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.spreads import read_polls

LAYER, POLLS, RUNS, REPORTS = "monitor", "POLLS", "RUNS", "ALERT_REPORTS"
DONE = "alert_batch"
FOLDED = 50  # micro-batches whose polls are then stored together

RUN_SCHEMA = T.StructType([
    T.StructField("book", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("n_records", T.LongType()),
    T.StructField("peak_spread", T.DoubleType()), T.StructField("version", T.LongType()),
])


def hourly_runs(records: DataFrame, thresholds: list[float]) -> DataFrame:
    """Runs of records above each threshold within each hour, cut at hour ends.

    ``ended_at`` is the record that ends the run, null if the hour has none. An hour that begins at or
    below the threshold gets a first run of no records, which ends the run of an earlier hour.
    """
    of_hour = Window.partitionBy("book", "hour", "threshold").orderBy("poll_ts")
    level = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    rows = records.select("book", "hour", "poll_ts", "spread", level).withColumn("above", F.col("spread") > F.col("threshold"))
    below = F.when(~F.col("above"), F.col("poll_ts"))
    rows = rows.select("*", F.count(below).over(of_hour).alias("nth"), F.row_number().over(of_hour).alias("place"),
                       F.min(below).over(of_hour.rowsBetween(1, Window.unboundedFollowing)).alias("next_below"))
    return rows.where("above OR place = 1").groupBy("book", "hour", "threshold", "nth", "above").agg(
        F.min("poll_ts").alias("started_at"), F.min("next_below").alias("ended_at"),
        F.count_if("above").alias("n_records"), F.max(F.when(F.col("above"), F.col("spread"))).alias("peak_spread")).select(
        "book", "hour", "threshold", "started_at", "ended_at", "n_records", "peak_spread")


def joined_alerts(runs: DataFrame) -> DataFrame:
    """Alerts from the runs of all hours: a run that no record ended goes on in the next hour with records."""
    latest = runs.groupBy("book", "hour").agg(F.max("version").alias("version"))
    in_time = Window.partitionBy("book", "threshold").orderBy("started_at")
    rows = runs.join(latest, ["book", "hour", "version"], "left_semi").select(
        "*", F.lag(F.expr("n_records > 0 AND ended_at IS NULL"), 1, False).over(in_time).alias("goes_on"),
        F.lead(F.when(F.col("n_records") == 0, F.col("started_at"))).over(in_time).alias("after"))
    rows = rows.where("n_records > 0").withColumn("opened_at", F.max(F.when(
        ~F.col("goes_on"), F.col("started_at"))).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("book", "threshold", "opened_at").agg(
        F.max(F.coalesce("ended_at", "after")).alias("closed_at"), F.sum("n_records").alias("n_records"),
        F.max("peak_spread").alias("peak_spread"))


def read_alerts(wh: Warehouse) -> DataFrame:
    """All alerts so far: ``book, threshold, opened_at, closed_at`` (null while open), ``n_records, peak_spread``."""
    return joined_alerts(wh.read_or_empty(LAYER, RUNS, RUN_SCHEMA))


def read_reports(wh: Warehouse) -> DataFrame:
    """What was reported, by micro-batch: alerts ``opened``, ``closed``, ``corrected`` or ``withdrawn``."""
    return wh.read(LAYER, REPORTS)


def _reports(before: DataFrame, after: DataFrame) -> DataFrame:
    key = ["book", "threshold", "opened_at"]
    old = before.select(*key, F.struct("closed_at", "n_records", "peak_spread").alias("old"))
    new = after.select(*key, F.struct("closed_at", "n_records", "peak_spread").alias("new"))
    status = (F.when(F.col("new").isNull(), "withdrawn")
              .when(F.col("old").isNull(), F.when(F.col("new.closed_at").isNull(), "opened").otherwise("closed"))
              .when(F.col("old.closed_at").isNull() & F.col("new.closed_at").isNotNull(), "closed")
              .when(F.col("old.closed_at").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")), "corrected"))
    return old.join(new, key, "full").select(*key, status.alias("status"), "new.*").where("status IS NOT NULL")


def update_alerts(wh: Warehouse, polls: DataFrame, thresholds: list[float], batch_id: int,
                  books=S.DEFAULT_BOOKS) -> None:
    """Take in the polls of one micro-batch; one that was taken in before changes nothing."""
    if int(wh.marks().get(DONE, -1)) >= batch_id:
        return
    landed = S.first_landings(S.poll_facts(polls.where(F.col("book").isin(*books))))
    spread = F.when(S.is_usable_poll(landed), B.spread_pct(F.col("bid"), F.col("ask")))
    landed = landed.select("book", "poll_ts", spread.alias("spread"), F.date_format("poll_ts", "yyyyMMddHH").alias("hour"))
    with wh.unit() as unit:
        unit.replace(landed, "work", "LANDED_POLLS")
        landed = unit.read("work", "LANDED_POLLS")
        hours = [r.hour for r in landed.select("hour").distinct().collect()]  # few: those that the batch spans
        if unit.exists(LAYER, POLLS):
            seen = unit.read(LAYER, POLLS).where(F.col("hour").isin(hours)).select("book", "poll_ts")
            landed = landed.join(seen, ["book", "poll_ts"], "left_anti")
        unit.append(landed.repartition("hour"), LAYER, POLLS, ["hour"], slot=str(batch_id))
        known = unit.read(LAYER, POLLS).where(F.col("hour").isin(hours) & F.col("spread").isNotNull())
        before = read_alerts(unit)
        unit.append(hourly_runs(known, thresholds).withColumn("version", F.lit(batch_id).cast("long")).coalesce(1), LAYER, RUNS)
        unit.append(_reports(before, read_alerts(unit)).withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1), LAYER, REPORTS)
        if batch_id % FOLDED == FOLDED - 1:
            _fold(unit)
        unit.mark(**{DONE: str(batch_id)})


def _fold(unit: Warehouse) -> None:
    """Store the newest polls together, and only the latest runs, so that files don't grow in number."""
    slots = {slot for slot in unit.slots(LAYER, POLLS) if not slot.startswith("to-")}
    newest = unit.read(LAYER, POLLS, slot_column="slot").where(F.col("slot").isin(*slots)).drop("slot")
    unit.append(newest.repartition("hour"), LAYER, POLLS, ["hour"], slot=f"to-{max(map(int, slots))}")
    unit.drop_slots(LAYER, POLLS, slots)
    runs = unit.read(LAYER, RUNS)
    latest = runs.groupBy("book", "hour").agg(F.max("version").alias("version"))
    unit.replace(runs.join(latest, ["book", "hour", "version"], "left_semi").select(runs.columns), LAYER, RUNS)
    unit.replace(unit.read(LAYER, REPORTS), LAYER, REPORTS)


def start_alert_state(spark: SparkSession, polls_path: str, levels: DataFrame, wh: Warehouse, checkpoint: str,
                      books=S.DEFAULT_BOOKS, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep alerts for every distinct ``threshold_pct`` of ``levels`` while polls land.

    Use one warehouse per checkpoint; :func:`read_alerts` and :func:`read_reports` read it at any time.
    """
    thresholds = sorted({r[0] for r in levels.select(F.col("threshold_pct").cast("double")).distinct().collect()})
    writer = read_polls(spark, polls_path).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda polls, batch_id: update_alerts(wh, polls, thresholds, batch_id, books))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
