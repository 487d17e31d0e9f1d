"""Incremental star loads: by date, or by delivery.

An increment adds its unseen members to the dimensions, then its rows to the fact, and both become
visible together with a mark that it is loaded. So a load that fails leaves no trace, and a restart
goes on at the first increment without a mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import keys as K
from ledgerflow.operators.sets import union_by_name
from ledgerflow.plans import star as ST
from ledgerflow.sources.warehouse import Warehouse

DAILY_CURRENCY_LAYER = "increments_currency"
DAILY_STAR_LAYER = "increments_star"
DELIVERY_LAYER = "deliveries_star"
NO_DATE = "no-date"

def _contents(df: DataFrame, column: str) -> list[tuple]:
    """Per date, in order and null last: the date, and a mark that changes with its rows."""
    mark = F.concat_ws("|", F.count("*").cast("string"),
                       F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string"))
    rows = df.groupBy(column).agg(mark.alias("mark")).orderBy(F.col(column).asc_nulls_last())
    return [tuple(row) for row in rows.collect()]


STACKED = "VALUE_DIMENSIONS"
STACKED_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("VALUE", T.StringType()),
    T.StructField("FIRST_DAY", T.DateType()), T.StructField("DIM", T.StringType()),
])


def _stacked(wh: Warehouse, layer: str) -> DataFrame:
    if wh.exists(layer, STACKED):
        return wh.read(layer, STACKED)
    return wh.spark.createDataFrame([], STACKED_SCHEMA)


def load_increment_dimensions(wh: Warehouse, layer: str, candidates: DataFrame, day) -> None:
    """Insert-only load of several dimensions from one increment, in a single append.

    The dimensions share one table partitioned by ``DIM``; ``candidates`` holds
    ``(DIM, VALUE)``. ``FIRST_DAY`` records the increment that added each member.
    """
    existing = _stacked(wh, layer)
    added = K.stacked_new_members(candidates, existing).withColumn(
        "FIRST_DAY", F.lit(day).cast(T.DateType()))
    wh.append(added.select("ID", "VALUE", "FIRST_DAY", "DIM"), layer, STACKED, ["DIM"])


def dimension_view(stacked: DataFrame, spec: ST.DimensionSpec) -> DataFrame:
    """One dimension of the stacked table, with its own column names."""
    return (stacked.where(F.col("DIM") == spec.table)
            .select("ID", F.col("VALUE").alias(spec.value_column), "FIRST_DAY"))


def currency_by_day(wh: Warehouse, layer: str = DAILY_CURRENCY_LAYER) -> DataFrame:
    """Load ``CURRENCY_DIM`` one UTC date at a time from clean deposits and withdrawals.

    Output: ``currency_name, id, first_day`` (the date of the load that added the member).
    """
    clean = ST.read_clean(wh, ("DEPOSIT", "WITHDRAWAL"))
    spec = ST.DIMENSIONS_BY_TABLE["CURRENCY_DIM"]
    stacked = union_by_name(*[clean[t].select("CURRENCY", "EVENT_TIMESTAMP") for t in clean])
    pairs = (stacked.select(F.lit(spec.table).alias("DIM"), F.col("CURRENCY").alias("VALUE"),
                            F.to_date("EVENT_TIMESTAMP").alias("DAY"))
             .where(F.col("DAY").isNotNull()).distinct())
    wh.replace(pairs, "work", "CURRENCY_DAY_PAIRS", ["DAY"])
    pairs = wh.read("work", "CURRENCY_DAY_PAIRS")
    for day, mark in _contents(pairs, "DAY"):
        key = f"{layer}/{day}"
        if wh.marks().get(key) == mark:
            continue
        with wh.unit() as unit:
            load_increment_dimensions(unit, layer, pairs.where(F.col("DAY") == F.lit(day)), day)
            unit.mark(**{key: mark})
    dim = dimension_view(_stacked(wh, layer), spec)
    return dim.select(F.col(spec.value_column).alias("currency_name"), F.col("ID").alias("id"),
                      F.col("FIRST_DAY").alias("first_day"))


def fact_by_day(wh: Warehouse, layer: str = DAILY_STAR_LAYER) -> DataFrame:
    """Load the value dimensions and the fact one UTC date at a time, then rows without a time.

    Each date has its own slot in the fact. A date that has gained or changed rows since is loaded
    again, one that the clean tables no longer have is taken out, others are left alone. Returns the final
    fact rows.
    """
    activity = ST.activity_rows(ST.read_clean(wh, ST.ACTIVITY_SOURCES))
    staged = activity.withColumn("EVENT_DATE", F.to_date("EVENT_TIMESTAMP"))
    wh.replace(staged.repartitionByRange("EVENT_DATE", F.xxhash64("USER_ID", "EVENT_TIMESTAMP")),
               "work", "ACTIVITY_BY_DATE", ["EVENT_DATE"])
    staged = wh.read("work", "ACTIVITY_BY_DATE")
    last, contents = None, _contents(staged, "EVENT_DATE")
    for day, mark in contents:
        slot, last = str(day or NO_DATE), day or last  # rows without a time count with the last date
        if slot in wh.slots(layer, ST.FACT_TABLE) and wh.marks().get(f"{layer}/{slot}") == mark:
            continue
        rows = staged.where(F.col("EVENT_DATE").eqNullSafe(F.lit(day).cast("date"))).drop("EVENT_DATE")
        with wh.unit() as unit:
            _add(unit, layer, rows, last, slot)
            unit.mark(**{f"{layer}/{slot}": mark})
    if wh.exists(layer, ST.FACT_TABLE):
        wh.drop_slots(layer, ST.FACT_TABLE, wh.slots(layer, ST.FACT_TABLE).keys() - {str(day or NO_DATE) for day, _ in contents})
    return wh.read_or_empty(layer, ST.FACT_TABLE, ST.FACT_SCHEMA).select(*ST.FACT_SCHEMA.fieldNames())


def _add(unit: Warehouse, layer: str, activity: DataFrame, day, slot: str) -> None:
    """Unseen members of some activity rows, then the rows themselves under a slot of the fact.

    Rows of one ``day`` go to one folder, so they are written as they are read; without it, they are sorted by
    date first.
    """
    found = activity.select(*[spec.source_column for spec in ST.VALUE_DIMENSIONS]).distinct()
    members = found.select(F.inline(F.array(*[
        F.struct(F.lit(spec.table).alias("DIM"), F.col(spec.source_column).alias("VALUE")) for spec in ST.VALUE_DIMENSIONS])))
    load_increment_dimensions(unit, layer, members, day)
    stacked = _stacked(unit, layer)
    dims = {spec.table: dimension_view(stacked, spec) for spec in ST.VALUE_DIMENSIONS}
    fact = ST.build_fact(activity, dims)
    unit.append(ST.by_date(fact) if day is None else fact, layer, ST.FACT_TABLE, ["EVENT_DATE"], slot)


def append_delivery(wh: Warehouse, clean: dict[str, DataFrame], delivery: str, layer: str = DELIVERY_LAYER) -> bool:
    """Append the clean rows of one delivery to the fact, late rows for earlier dates included.

    Rows of earlier deliveries stay as they are. A delivery that is loaded already is left alone: False.
    """
    if delivery in wh.slots(layer, ST.FACT_TABLE):
        return False
    with wh.unit() as unit:
        _add(unit, layer, ST.activity_rows(clean), None, delivery)
    return True


def appended_rows(wh: Warehouse, layer: str = DELIVERY_LAYER) -> DataFrame:
    """Fact rows and their exact total per date, event name and delivery."""
    names = dimension_view(_stacked(wh, layer), ST.DIMENSIONS_BY_TABLE["EVENT_NAME_DIM"])
    fact = wh.read(layer, ST.FACT_TABLE, slot_column="delivery")
    return fact.join(names.withColumnRenamed("ID", "EVENT_NAME_ID"), "EVENT_NAME_ID", "left").groupBy(
        F.col("EVENT_DATE").alias("event_date"), F.col("EVENT_NAME").alias("event_name"), "delivery").agg(
        F.count("*").alias("n_rows"), F.sum("AMOUNT").cast("decimal(38,8)").alias("amount"))


def unresolved_rows(clean: dict[str, DataFrame], mart: ST.Mart) -> DataFrame:
    """Per event name, how many stored fact rows lack a key for a value that the clean tables have.

    Rows have no id in the fact, so the rows of each date, time, user and amount are counted by which of
    their keys are set, on both sides: ``EVENT_NAME`` and ``unresolved``.
    """
    row = ["EVENT_NAME", "EVENT_TIMESTAMP", "USER_ID", "AMOUNT"]
    keys = [spec for spec in ST.VALUE_DIMENSIONS if spec.table != "EVENT_NAME_DIM"]
    wanted = ST.activity_rows(clean).groupBy(*row).agg(*[F.count(s.source_column).alias(f"{s.table}_values") for s in keys])
    stored = mart.activity().groupBy(*row).agg(*[F.count(s.key_column).alias(f"{s.table}_keys") for s in keys])
    stored = stored.select(*[F.col(c).alias(f"fact_{c}") for c in row], *[f"{s.table}_keys" for s in keys])
    same = F.lit(True)
    for c in row:
        same = same & F.col(c).eqNullSafe(F.col(f"fact_{c}"))
    missing = F.greatest(F.lit(0), *[F.col(f"{s.table}_values") - F.col(f"{s.table}_keys") for s in keys])
    return wanted.join(stored, same).groupBy("EVENT_NAME").agg(F.sum(missing).alias("unresolved"))
