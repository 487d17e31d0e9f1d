"""Validation profile of landed text cells: nulls, missing tokens, unparsable and distinct values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import cells
from ledgerflow.sources.landing import ORDER_COLUMN


def _cell_checks(name: str, dtype: T.DataType) -> F.Column:
    col = F.col(name)
    if not isinstance(dtype, T.StringType):
        null, token, bad, value = col.isNull(), F.lit(False), F.lit(False), col.cast("string")
    else:
        null, token = col.isNull(), cells.is_token(col)
        if name == "amount":
            bad, value = cells.amount_is_bad(col), cells.amount_cell(col).cast("string")
        elif name == "event_timestamp":
            bad = cells.timestamp_is_bad(col)
            value = F.unix_micros(cells.timestamp_cell(col)).cast("string")
        else:
            bad, value = F.lit(False), cells.text_cell(col)
    return F.struct(F.lit(name).alias("column_name"), null.cast("int").alias("is_null"),
                    token.cast("int").alias("is_token"), bad.cast("int").alias("is_bad"),
                    value.alias("value"))


def parse_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column (``src_line`` excluded).

    Cells are unpivoted to ``(table, column, value)``; a first aggregation (partial, map-side)
    reduces them to distinct values with their flag counts, a second one to the column totals.
    """
    parts = []
    for table, df in tables.items():
        checks = [_cell_checks(f.name, f.dataType) for f in df.schema.fields
                  if f.name != ORDER_COLUMN]
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*checks))))
    cells_df = reduce(DataFrame.unionByName, parts)
    per_value = cells_df.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_null").alias("nn"),
        F.sum("is_token").alias("nt"), F.sum("is_bad").alias("nb"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast(T.LongType()).alias("n_rows"),
        F.sum("nn").cast(T.LongType()).alias("n_null"),
        F.sum("nt").cast(T.LongType()).alias("n_token"),
        F.sum("nb").cast(T.LongType()).alias("n_bad"),
        F.count("value").cast(T.LongType()).alias("n_distinct"))
