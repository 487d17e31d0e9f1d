"""Landed source files: their listing and their rows.

A landing holds the files of one delivery (``users.csv``, ``deposit.csv``, ...). Two kinds:

* :class:`CsvLanding` reads a folder of CSV files, every cell as text, and numbers rows in file
  order (``src_line``).
* :class:`TableLanding` reads a folder where each landed file's rows were already captured as a
  Parquet table of text cells with ``src_line``, next to a ``landed_files`` listing.

Either way :func:`parse_landed` turns the text cells into typed columns by column name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import cells
from ledgerflow.sources.files import landed_entries, list_files
from ledgerflow.sources.records import read_records

# Row tables that hold each landed file's rows in a TableLanding folder.
DEFAULT_ROW_TABLES = {
    "users.csv": "user_rows",
    "deposit.csv": "deposit_rows",
    "withdrawal.csv": "withdrawal_rows",
    "event.csv": "event_rows",
}

ORDER_COLUMN = "src_line"

LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


class TableLanding:
    """Landed files whose rows are stored as Parquet tables of text cells."""

    def __init__(self, spark: SparkSession, folder: str,
                 row_tables: dict[str, str] | None = None,
                 listing_table: str = "landed_files"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.row_tables = dict(DEFAULT_ROW_TABLES if row_tables is None else row_tables)
        self.listing_table = listing_table

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def listing(self) -> DataFrame:
        """One row per landed file: ``file_name, byte_size, landed_at``."""
        return self.table(self.listing_table).select(*LISTING_SCHEMA.fieldNames())

    def has_rows(self, file_name: str) -> bool:
        return file_name in self.row_tables

    def rows(self, file_name: str) -> DataFrame:
        """The file's rows as landed: ``src_line`` plus one text (or id) column per CSV column."""
        if file_name not in self.row_tables:
            raise KeyError(f"no rows are captured for landed file {file_name!r}")
        return self.table(self.row_tables[file_name])


class CsvLanding:
    """A folder of landed CSV files with a header line.

    A large file may land in parts, as Spark writes it: a folder with the file's name, whose parts each have
    the header and follow one another by name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._read: dict[tuple, DataFrame] = {}  # by the files' sizes and times

    def listing(self) -> DataFrame:
        """One row per landed file, empty ones included, without reading their contents."""
        landed = [(f.name, f.size, _dt.datetime.fromtimestamp(f.modified_ms / 1000, _dt.timezone.utc))
                  for f in landed_entries(self.spark, self.folder)]
        return self.spark.createDataFrame(landed, LISTING_SCHEMA)

    def has_rows(self, file_name: str) -> bool:
        return True

    def rows(self, file_name: str) -> DataFrame:
        """Every cell as text; ``src_line`` increases with file order.

        Quoted cells follow RFC 4180: a doubled quote inside quotes is one quote character, and they may
        hold commas and line breaks. A file with line breaks in cells has lines with an odd number
        of quotes; its records are found first. All files are split among tasks.

        The splits of a single file are planned in offset order and ids are taken on
        the scan, before any shuffle, so ``monotonically_increasing_id`` follows file order
        (unique, increasing, not dense).
        """
        path = f"{self.folder}/{file_name}"
        files = tuple(list_files(self.spark, path))
        if (path, files) not in self._read:
            self._read[path, files] = self._rows(path, len(files) > 1)
        return self._read[path, files]

    def _rows(self, path: str, in_parts: bool) -> DataFrame:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        broken = in_parts or not self.spark.read.text(path).where(quotes % 2 == 1).isEmpty()
        options = {"escape": '"', "mode": "PERMISSIVE"}
        df = self.spark.read.options(header=True, inferSchema=False, multiLine=broken, **options).csv(path)
        if not broken:
            return df.select(F.monotonically_increasing_id().alias(ORDER_COLUMN), *df.columns)
        columns = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in df.columns)
        return read_records(self.spark, path).select(
            ORDER_COLUMN, F.from_csv("record", columns, options).alias("cells")).select(ORDER_COLUMN, "cells.*")


def parse_landed(rows: DataFrame, id_columns: tuple[str, ...] = ("id",)) -> DataFrame:
    """Type the text cells by column name.

    ``amount`` becomes DECIMAL(28,8), ``event_timestamp`` a UTC timestamp, id columns BIGINT;
    every other column keeps its exact text. Missing-value tokens become null everywhere.
    """
    out = []
    for field in rows.schema.fields:
        name = field.name
        col = F.col(name)
        if name == ORDER_COLUMN:
            out.append(col.cast(T.LongType()).alias(name))
        elif name == "amount":
            out.append(cells.amount_cell(col).alias(name))
        elif name == "event_timestamp":
            out.append(cells.timestamp_cell(col).alias(name))
        elif name in id_columns:
            if isinstance(field.dataType, T.StringType):
                out.append(cells.text_cell(col).try_cast(T.LongType()).alias(name))
            else:
                out.append(col.cast(T.LongType()).alias(name))
        elif isinstance(field.dataType, T.StringType):
            out.append(cells.text_cell(col).alias(name))
        else:
            out.append(col)
    return rows.select(*out)
