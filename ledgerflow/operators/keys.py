"""Dimension keys: new members, dense surrogate ids and the value-to-id swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# New members per id bucket; each bucket is ranked in one task.
ROWS_PER_ID_BUCKET = 2_000_000


def new_members(candidates: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Distinct non-null candidate values that the dimension lacks (exact comparison)."""
    distinct = candidates.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.join(dimension.select(column), column, "left_anti")


def assign_dense_ids(members: DataFrame, column: str, start: int, id_column: str = "ID",
                     rows_per_bucket: int = ROWS_PER_ID_BUCKET, n: int | None = None) -> DataFrame:
    """Give distinct ``members`` the ids ``start + 1 .. start + n``.

    Members are hashed into buckets of bounded size, ranked within their bucket, and offset by
    the sizes of the buckets before them. Only the per-bucket counts (one row per bucket) meet
    in one place; the assignment is deterministic, so a recomputed task gets the same ids.
    """
    n = members.count() if n is None else n
    buckets = max(1, -(-n // rows_per_bucket))
    keyed = members.withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(column)))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .select((F.lit(start) + F.col("_offset") + F.col("_rank")).cast(T.LongType())
                    .alias(id_column), column))


def stacked_new_members(candidates: DataFrame, existing: DataFrame, buckets: int = 16,
                        dim: str = "DIM", value: str = "VALUE", id_column: str = "ID") -> DataFrame:
    """New members of several dimensions at once, with ids, computed inside one plan.

    ``candidates`` holds ``(dim, value)``; ``existing`` holds ``(dim, id, value)``. Each
    dimension's unseen values get ids above its current maximum, dense and in hash-bucket then
    value order. Only per-(dimension, bucket) sizes and per-dimension maxima meet in one place,
    both tiny and broadcast; ranking runs per (dimension, bucket).
    """
    new = (candidates.select(dim, value).where(F.col(value).isNotNull()).distinct()
           .join(existing.select(dim, value), [dim, value], "left_anti"))
    starts = existing.groupBy(dim).agg(F.max(id_column).alias("_start"))
    keyed = new.withColumn("_bucket", F.pmod(F.xxhash64(value), F.lit(buckets)))
    sizes = keyed.groupBy(dim, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(dim).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(dim, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(dim, "_bucket").orderBy(value)))
    with_ids = (ranked.join(F.broadcast(offsets), [dim, "_bucket"])
                .join(F.broadcast(starts), dim, "left"))
    new_id = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_offset") + F.col("_rank")
    return with_ids.select(dim, new_id.cast(T.LongType()).alias(id_column), value)


def lookup_keys(df: DataFrame, dimension: DataFrame, value_column: str, dim_value_column: str,
                key_column: str, id_column: str = "ID", on_missing: str = "error") -> DataFrame:
    """Add ``key_column``: the id of ``value_column`` in ``dimension``.

    Row count is unchanged (members are unique). A null value gives a null key. A non-null
    value missing from the dimension fails the job (``on_missing="error"``) or gets a null key
    (``"null"``). Spark broadcasts the dimension if its measured size allows.
    """
    dim = dimension.select(F.col(id_column).alias(key_column),
                           F.col(dim_value_column).alias("_dim_value"))
    joined = df.join(dim,
                     F.col(value_column) == F.col("_dim_value"), "left").drop("_dim_value")
    if on_missing == "error":
        missing = F.col(value_column).isNotNull() & F.col(key_column).isNull()
        checked = F.when(missing, F.raise_error(F.concat(
            F.lit(f"value of {value_column} missing from its dimension: "),
            F.col(value_column)))).otherwise(F.col(key_column))
        joined = joined.withColumn(key_column, checked.cast(T.LongType()))
    elif on_missing != "null":
        raise ValueError("on_missing must be 'error' or 'null'")
    return joined
