"""Set operations over frames and columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become null."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(*columns: DataFrame) -> DataFrame:
    """Distinct union of single-column frames (null included, as one value)."""
    return union_by_name(*columns).distinct()


def exclusive_members(sources: dict[str, DataFrame], column: str) -> DataFrame:
    """Values of ``column`` found in exactly one source, with that source's name.

    Each source is reduced to its distinct non-null values first (partial aggregation), so the
    final count per value sees at most one row per source.
    """
    tagged = [df.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
              .withColumn("source", F.lit(name)) for name, df in sources.items()]
    stacked = union_by_name(*tagged)
    counted = stacked.groupBy(column).agg(F.count(F.lit(1)).alias("_n"),
                                          F.first("source").alias("source"))
    return counted.where(F.col("_n") == 1).select(column, "source")
