"""Cleaning transforms: pure ``DataFrame -> DataFrame`` functions, chained with ``df.transform``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event names that count as logins, compared exactly.
LOGIN_TYPES = ("login", "2falogin", "login_api")


def dedup_keep_first(df: DataFrame, key: str, order: str = "src_line") -> DataFrame:
    """Keep the first row per ``key`` by ``order``; null keys form one group.

    ``row_number() == 1`` lets Spark insert a partial per-task group limit before the shuffle,
    so a hot key ships at most one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("_first_rank", rank).where(F.col("_first_rank") == 1).drop("_first_rank")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys that more than one row has."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)


def dedup_repeated(df: DataFrame, key: str, repeated: DataFrame, order: str = "src_line") -> DataFrame:
    """:func:`dedup_keep_first` for rows whose :func:`repeated_keys` are known: only their rows are compared.

    All others stay where they are, so a file with few repeated keys is hardly shuffled.
    """
    marked = df.join(repeated.withColumn("_again", F.lit(True)), key, "left")
    alone = F.col("_again").isNull() & F.col(key).isNotNull()
    once, again = (marked.where(rows).select(df.columns) for rows in (alone, ~alone))
    return once.unionByName(dedup_keep_first(again, key, order))


def fill_null(df: DataFrame, column: str, value=0) -> DataFrame:
    """Set nulls in ``column`` to ``value``, keeping the column's type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def drop_negatives(df: DataFrame, column: str, drop_incomplete: bool = True,
                   required: list[str] | None = None) -> DataFrame:
    """Keep rows with ``column >= 0`` (zero stays).

    With ``drop_incomplete`` (the load's behaviour) a row also needs every column in
    ``required`` non-null; by default that is every column.
    """
    kept = df.where(F.col(column) >= 0)
    if drop_incomplete:
        kept = kept.dropna("any", subset=list(required) if required else df.columns)
    return kept


def allowlist_filter(df: DataFrame, column: str, values=LOGIN_TYPES) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; nulls are dropped."""
    return df.where(F.col(column).isin(*values))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all at once, case-sensitively; keys naming no column are ignored.

    Names are computed first and applied with ``toDF``, so swaps work.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def constant_column(df: DataFrame, column: str, value) -> DataFrame:
    """Add or overwrite ``column`` with a constant."""
    return df.withColumn(column, F.lit(value).cast(T.StringType()) if isinstance(value, str)
                         else F.lit(value))


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case the column names (not the values)."""
    return df.toDF(*[c.upper() for c in df.columns])


def zero_as_null(c: Column | str) -> Column:
    """Null for a numeric zero, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != 0, c)


def replace_values(df: DataFrame, mapping: dict[str, dict]) -> DataFrame:
    """Replace values per column from ``{column: {old: new}}``; unmatched values pass through."""
    out = df
    for column, pairs in mapping.items():
        expr = F.col(column)
        for old, new in pairs.items():
            expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
        out = out.withColumn(column, expr)
    return out
