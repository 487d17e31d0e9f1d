"""Star schema: insert-only dimensions and the user-activity fact.

Dimensions are loaded insert-only: unseen non-null values are appended with ids above the
current maximum, so ids never change between loads. The fact stacks the clean deposits,
withdrawals and logins, swaps each attribute for its dimension id and is written partitioned by
``EVENT_DATE``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import keys as K
from ledgerflow.operators.sets import union_by_name
from ledgerflow.sources.warehouse import Warehouse

MART = "mart"
FACT_TABLE = "USER_ACTIVITIES_FACT"
ACTIVITY_SOURCES = ("DEPOSIT", "WITHDRAWAL", "EVENT")


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table, its value column, where candidates come from, its fact key."""

    table: str
    value_column: str
    source_column: str
    sources: tuple[str, ...]
    key_column: str | None
    surrogate: bool = True

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.value_column, T.StringType())]
        if self.surrogate:
            fields.insert(0, T.StructField("ID", T.LongType()))
        return T.StructType(fields)


VALUE_DIMENSIONS = (
    DimensionSpec("EVENT_NAME_DIM", "EVENT_NAME", "EVENT_NAME", ACTIVITY_SOURCES, "EVENT_NAME_ID"),
    DimensionSpec("LOGIN_TYPE_DIM", "LOGIN_TYPE", "LOGIN_TYPE", ("EVENT",), "LOGIN_TYPE_ID"),
    DimensionSpec("CURRENCY_DIM", "CURRENCY_NAME", "CURRENCY", ("DEPOSIT", "WITHDRAWAL"),
                  "CURRENCY_ID"),
    DimensionSpec("INTERFACE_DIM", "INTERFACE", "INTERFACE", ("WITHDRAWAL",), "INTERFACE_ID"),
    DimensionSpec("TX_STATUS_DIM", "TX_STATUS", "TX_STATUS", ("DEPOSIT", "WITHDRAWAL"),
                  "TX_STATUS_ID"),
)
USERS_DIMENSION = DimensionSpec("USERS_DIM", "USER_ID", "USER_ID", ("USERS",), None,
                                surrogate=False)
ALL_DIMENSIONS = VALUE_DIMENSIONS + (USERS_DIMENSION,)
DIMENSIONS_BY_TABLE = {d.table: d for d in ALL_DIMENSIONS}

FACT_SCHEMA = T.StructType([
    T.StructField("EVENT_TIMESTAMP", T.TimestampType()),
    T.StructField("USER_ID", T.StringType()),
    T.StructField("AMOUNT", T.DecimalType(28, 8)),
    T.StructField("EVENT_NAME_ID", T.LongType()),
    T.StructField("CURRENCY_ID", T.LongType()),
    T.StructField("TX_STATUS_ID", T.LongType()),
    T.StructField("INTERFACE_ID", T.LongType()),
    T.StructField("LOGIN_TYPE_ID", T.LongType()),
    T.StructField("EVENT_DATE", T.DateType()),
])
ACTIVITY_COLUMNS = {
    "ID": T.LongType(), "EVENT_TIMESTAMP": T.TimestampType(), "USER_ID": T.StringType(),
    "AMOUNT": T.DecimalType(28, 8), "CURRENCY": T.StringType(), "TX_STATUS": T.StringType(),
    "INTERFACE": T.StringType(), "LOGIN_TYPE": T.StringType(), "EVENT_NAME": T.StringType(),
}

MART_TABLES = tuple(d.table for d in ALL_DIMENSIONS) + (FACT_TABLE,)


def clean_name(table_name: str) -> str:
    return f"C_{table_name}_FINAL"


def read_clean(wh: Warehouse, tables=ACTIVITY_SOURCES + ("USERS",)) -> dict[str, DataFrame]:
    """Clean tables that exist, keyed by table name."""
    return {t: wh.read("clean", clean_name(t)) for t in tables if wh.exists("clean", clean_name(t))}


def candidates(spec: DimensionSpec, clean: dict[str, DataFrame]) -> DataFrame | None:
    """Distinct non-null values of the spec's source column over its sources."""
    cols = [clean[s].select(F.col(spec.source_column).alias(spec.value_column))
            for s in spec.sources if s in clean and spec.source_column in clean[s].columns]
    if not cols:
        return None
    return union_by_name(*cols).where(F.col(spec.value_column).isNotNull()).distinct()


def load_dimension(wh: Warehouse, spec: DimensionSpec, cands: DataFrame | None,
                   layer: str = MART, extra: dict | None = None) -> int | None:
    """Append the candidates the dimension lacks; returns the dimension's new row count.

    Surrogate dimensions read the current maximum id and the number of new members in one
    job (two scalar subqueries), then rank and append the new members in a second job.
    ``extra`` adds constant columns to the appended rows (such as the load date).
    """
    schema = spec.schema()
    for name, value in (extra or {}).items():
        schema = schema.add(name, T.DateType() if hasattr(value, "isoformat") else T.StringType())
    exists = wh.exists(layer, spec.table)
    existing = wh.read(layer, spec.table) if exists else wh.spark.createDataFrame([], schema)
    if cands is None:
        if not exists:
            wh.append(existing, layer, spec.table)
        return None
    added = K.new_members(cands, existing, spec.value_column)
    size = None
    if spec.surrogate:
        stats = wh.spark.range(1).select(
            existing.select(F.max("ID")).scalar().alias("start"),
            added.select(F.count(F.lit(1))).scalar().alias("n")).first()
        start, n = int(stats["start"] or 0), int(stats["n"])
        if n == 0 and exists:
            return start
        added = K.assign_dense_ids(added, spec.value_column, start, n=n)
        size = start + n
    for name, value in (extra or {}).items():
        added = added.withColumn(name, F.lit(value))
    wh.append(added.select(*schema.fieldNames()), layer, spec.table)
    return size


def activity_rows(clean: dict[str, DataFrame]) -> DataFrame:
    """Clean deposits, withdrawals and logins stacked by name, every activity column present."""
    frames = [clean[t] for t in ACTIVITY_SOURCES if t in clean]
    stacked = union_by_name(*frames)
    for name, dtype in ACTIVITY_COLUMNS.items():
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast(dtype))
    return stacked


def build_fact(activity: DataFrame, dims: dict[str, DataFrame],
               on_missing: str = "error") -> DataFrame:
    """Fact rows: attributes swapped for dimension ids, ``EVENT_DATE`` = UTC date of the time."""
    df = activity
    for spec in VALUE_DIMENSIONS:
        df = K.lookup_keys(df, dims[spec.table], spec.source_column, spec.value_column,
                           spec.key_column, on_missing=on_missing)
    return df.select(
        "EVENT_TIMESTAMP", "USER_ID", "AMOUNT", "EVENT_NAME_ID", "CURRENCY_ID", "TX_STATUS_ID",
        "INTERFACE_ID", "LOGIN_TYPE_ID", F.to_date("EVENT_TIMESTAMP").alias("EVENT_DATE"))


def by_date(fact: DataFrame) -> DataFrame:
    """Fact rows laid out for a write partitioned by ``EVENT_DATE``.

    Rows are range-partitioned by date, time and user, so each task writes one or two date folders:
    few, large files per date, and neither a hot day nor the rows without a time meet in one task.
    """
    return fact.repartitionByRange("EVENT_DATE", "EVENT_TIMESTAMP", F.xxhash64("USER_ID", "AMOUNT"))


def write_fact(wh: Warehouse, fact: DataFrame, mode: str = "overwrite",
               layer: str = MART) -> None:
    """Replace the fact, or add rows to it (``mode="append"``)."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    write = wh.replace if mode == "overwrite" else wh.append
    write(by_date(fact), layer, FACT_TABLE, ["EVENT_DATE"])


def read_dims(wh: Warehouse, layer: str = MART) -> dict[str, DataFrame]:
    return {d.table: wh.read_or_empty(layer, d.table, d.schema()) for d in ALL_DIMENSIONS}


def load_dimensions(wh: Warehouse, clean: dict[str, DataFrame], layer: str = MART,
                    export: bool = True, parallel: int = 6) -> dict[str, int | None]:
    """Load all six dimensions from the clean tables, exporting each; returns known sizes.

    The dimensions are independent tables, so their loads run as concurrent Spark jobs.
    """
    def load(spec: DimensionSpec):
        size = load_dimension(wh, spec, candidates(spec, clean), layer)
        if export:
            wh.export_csv(wh.read(layer, spec.table), spec.table)
        return spec.table, size

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(load, ALL_DIMENSIONS))


def table_counts(wh: Warehouse, tables=MART_TABLES, layer: str = MART) -> list[tuple[str, int]]:
    """Rows per table, counted in one job."""
    counts = [wh.read(layer, t).agg(F.lit(t).alias("table_name"),
                                   F.count(F.lit(1)).alias("row_count")) for t in tables]
    found = {r["table_name"]: r["row_count"] for r in reduce(DataFrame.unionByName, counts).collect()}
    return [(t, int(found[t])) for t in tables]


def star_build(wh: Warehouse, export: bool = True) -> list[tuple[str, int]]:
    """Build the six dimensions, then the fact; returns rows per mart table.

    All mart tables and their exports change together, once the last of them is written.
    """
    with wh.unit() as unit:
        clean = read_clean(unit)
        load_dimensions(unit, clean, MART, export)
        write_fact(unit, build_fact(activity_rows(clean), read_dims(unit)))
        if export:
            unit.export_csv(unit.read(MART, FACT_TABLE), FACT_TABLE)
        return table_counts(unit)


class Mart:
    """Read access to the stored mart, with the fact's attribute names resolved."""

    def __init__(self, wh: Warehouse, layer: str = MART):
        self.wh = wh
        self.layer = layer
        self._tables: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.wh.read(self.layer, name)
        return self._tables[name]

    @property
    def fact(self) -> DataFrame:
        return self._table(FACT_TABLE)

    def dim(self, table: str) -> DataFrame:
        return self._table(table)

    @property
    def users(self) -> DataFrame:
        return self.dim("USERS_DIM")

    def activity(self, event_names=None) -> DataFrame:
        """Fact rows with ``EVENT_NAME, CURRENCY_NAME, TX_STATUS, INTERFACE, LOGIN_TYPE``.

        ``event_names`` keeps only those kinds of activity: the event-name dimension is filtered
        at its scan and inner-joined. Each dimension is declared unique on its id
        (``dropDuplicates``), so the optimizer removes the join of any dimension whose name
        column the query never reads.
        """
        df = self.fact
        for spec in VALUE_DIMENSIONS:
            dim = self.dim(spec.table).select(F.col("ID").alias("_id"), F.col(spec.value_column))
            how = "left"
            if event_names is not None and spec.table == "EVENT_NAME_DIM":
                dim = dim.where(F.col(spec.value_column).isin(*event_names))
                how = "inner"
            dim = dim.dropDuplicates(["_id"])
            df = df.join(dim, F.col(spec.key_column) == F.col("_id"), how).drop("_id")
        return df
