"""Time-series helpers that stay balanced when one key holds a large share of the rows.

A window partitioned only by a key sends all of that key's rows to one task. These helpers
split each key's timeline into time buckets: per-bucket partial results are computed in
parallel, carried across buckets through a small per-key table (one row per bucket), and
finished inside each bucket.

Where keys are many and most have few rows, as users do, the buckets hold a row or two each and cost more
than they save. :func:`by_weight` tells such keys from the heavy ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000
ROWS_TOGETHER = 500_000  # rows that one task may hold of keys that share a hash
KEY_HASHES = 65_536


def time_bucket(ts: Column | str, seconds: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * _MICROS)).cast("long")


def join_keys(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on columns in which null equals null; the left side's columns are kept."""
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in columns]
    return left.join(right, same, "inner").drop(*[f"_r_{c}" for c in columns])


def cumulative(df: DataFrame, keys: list[str], ts: str, sums: dict[str, Column] | None = None,
               maxes: dict[str, Column] | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Add running totals per key over time, ties included (``ts <= this row's ts``).

    ``sums`` and ``maxes`` map output names to the expressions to accumulate. Rows with a null
    ``ts`` get null results. Each key's rows are split into ``bucket_seconds`` buckets, so no
    task holds more than one bucket of one key.
    """
    sums, maxes = dict(sums or {}), dict(maxes or {})
    timed = df.where(F.col(ts).isNotNull())
    untimed = df.where(F.col(ts).isNull())
    vals = {**{f"_s_{k}": v for k, v in sums.items()}, **{f"_m_{k}": v for k, v in maxes.items()}}
    base = timed.withColumn("_bucket", time_bucket(ts, bucket_seconds)).withColumns(vals)
    per_bucket = base.groupBy(*keys, "_bucket").agg(
        *[F.sum(f"_s_{k}").alias(f"_bs_{k}") for k in sums],
        *[F.max(f"_m_{k}").alias(f"_bm_{k}") for k in maxes])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, "_bucket",
        *[F.sum(f"_bs_{k}").over(before).alias(f"_cs_{k}") for k in sums],
        *[F.max(f"_bm_{k}").over(before).alias(f"_cm_{k}") for k in maxes])
    joined = join_keys(base, carried, [*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    outs = {}
    for k in sums:
        running = F.sum(f"_s_{k}").over(within)
        outs[k] = F.coalesce(F.col(f"_cs_{k}"), F.lit(0)) + running
    for k in maxes:
        running = F.max(f"_m_{k}").over(within)
        outs[k] = F.greatest(F.col(f"_cm_{k}"), running)
    helper = [c for c in joined.columns if c.startswith(("_s_", "_m_", "_cs_", "_cm_"))]
    result = joined.withColumns(outs).drop("_bucket", *helper)
    nulls = {k: F.lit(None).cast(result.schema[k].dataType) for k in outs}
    return result.unionByName(untimed.withColumns(nulls))


def by_weight(df: DataFrame, keys: list[str], rows_together: int = ROWS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """The rows of keys that a task can hold whole, and the rows of heavy keys.

    Rows are counted by a hash of their keys, so the counts stay few however many keys there are; a light
    key that shares its hash with a heavy one goes along with it.
    """
    hashed = df.withColumn("_hash", F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES)))
    heavy = F.broadcast(hashed.groupBy("_hash").count().where(F.col("count") > rows_together).select("_hash"))
    return tuple(hashed.join(heavy, "_hash", how).select(df.columns) for how in ("left_anti", "left_semi"))


def cumulative_of_many(df: DataFrame, keys: list[str], ts: str, sums: dict[str, Column] | None = None,
                       maxes: dict[str, Column] | None = None, bucket_seconds: int = 3600,
                       rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """:func:`cumulative` for many keys: rows are shuffled once, and only heavy keys are split into buckets."""
    light, heavy = by_weight(df, keys, rows_together)
    upto = Window.partitionBy(*keys).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.col(ts).isNotNull()
    totals = {name: F.when(timed, total(F.when(timed, value)).over(upto))
              for total, columns in ((F.sum, sums), (F.max, maxes)) for name, value in (columns or {}).items()}
    return light.withColumns(totals).unionByName(cumulative(heavy, keys, ts, sums, maxes, bucket_seconds))


def with_previous(df: DataFrame, keys: list[str], ts: str, cols: list[str],
                  bucket_seconds: int = 86_400, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``ts`` and ``cols`` per key in time order (null for the first).

    Within a bucket the previous row comes from ``lag``; the first row of a bucket takes the
    last row of the nearest earlier non-empty bucket, found in a per-key table of bucket ends.
    """
    carried_cols = [ts, *cols]
    base = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    lagged = base.withColumns({f"{prefix}{c}": F.lag(c).over(within) for c in carried_cols})
    ends = base.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*carried_cols), F.col(ts)).alias("_last"))
    prior = Window.partitionBy(*keys).orderBy("_bucket")
    ends = ends.select(*keys, "_bucket", F.lag("_last").over(prior).alias("_prior"))
    joined = join_keys(lagged, ends, [*keys, "_bucket"])
    first_in_bucket = F.col(f"{prefix}{ts}").isNull()
    filled = {f"{prefix}{c}": F.when(first_in_bucket, F.col(f"_prior.{c}"))
              .otherwise(F.col(f"{prefix}{c}")) for c in carried_cols}
    return joined.withColumns(filled).drop("_bucket", "_prior")
