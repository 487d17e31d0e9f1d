"""Records of CSV files whose quoted cells hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it. So the lines are first put together
in chunks, and each chunk tells whether it ends inside a quoted cell, for both ways in which it may begin.
From that little table Spark finds how each chunk really begins, and then every chunk is cut into records
on its own. The few records that go on in the next chunk are put together again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir

CHUNK_BYTES = 400_000
_QUOTED = r'[^"]*+(?:""[^"]*+)*+"[^,\n]*+'  # what follows the quote that opens a cell
_CELLS = rf'(?:,(?:"{_QUOTED}|(?!")[^,\n]*+))*+\n'
_RECORD = re.compile(rf'(?:"{_QUOTED}|(?!")[^,\n]*+){_CELLS}')
_REST = re.compile(_QUOTED + _CELLS)
_RECORDS = re.compile(rf"{_RECORD.pattern}|.+", re.DOTALL)  # a cell that stays open takes all that is left


def cut_records(text: str, inside: bool) -> tuple[list[str], bool]:
    """The text cut at the line breaks that end records, and whether it ends inside a quoted cell.

    ``inside`` tells whether it begins in one.
    """
    text += "\n"
    rest = _REST.match(text) if inside else None
    if inside and not rest:
        return [text[:-1]], True
    found = _RECORDS.findall(text, rest.end() if rest else 0)
    goes_on = bool(found) and not _RECORD.fullmatch(found[-1])
    return [part[:-1] for part in ([rest[0], *found] if rest else found)], goes_on


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, piece = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch.column("place"))
        begin = 0
        for place, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            piece = piece if place == last else 0
            last = place
            size = max(1, (end - begin) * CHUNK_BYTES // max(1, batch.column("value").slice(begin, end - begin).nbytes))
            for start in range(begin, end, size):
                text = "\n".join(batch.column("value").slice(start, min(size, end - start)).to_pylist())
                yield pa.RecordBatch.from_pylist([{
                    "place": place, "piece": piece, "text": text,
                    "after_outside": int(cut_records(text, False)[1]), "after_inside": int(cut_records(text, True)[1])}])
                piece += 1
            begin = end


def _records(text: str, inside: int) -> list[tuple[str, bool, bool]]:
    parts, goes_on = cut_records(text, bool(inside))
    last = len(parts) - 1
    rows = [(part if goes_on and i == last else part.removesuffix("\r"), i > 0 or not inside, i < last or not goes_on)
            for i, part in enumerate(parts)]
    return [row for row in rows if row[0] or not (row[1] and row[2])]  # empty lines are no records


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``src_line`` and ``record`` (its text) for each record after the header, in the order of the file.

    ``path`` may be a folder of parts, each with a header; their names give their order. Lines end
    with a line feed, before which a carriage return may stand.
    """
    # The chunks are written, since Spark may divide a file in another way when it reads it again.
    stored = f"{checkpoint_dir(spark)}/csv-chunks-{uuid.uuid4().hex}"
    place = F.concat("_metadata.file_name", F.lit("\n"), F.lpad(F.col("_metadata.file_block_start").cast("string"), 19, "0"))
    (spark.read.option("lineSep", "\n").text(path).select(place.alias("place"), "value")
     .mapInArrow(_chunks, "place string, piece long, text string, after_outside long, after_inside long")
     .write.parquet(stored))
    chunks = spark.read.parquet(stored)

    # A chunk either swaps inside and outside, keeps them, or ends in one state however it begins.
    order = Window.orderBy("place", "piece")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.when(F.expr("after_outside > after_inside"), 1).otherwise(0)
    known = F.when(F.expr("after_outside = after_inside"), (F.col("after_outside") + F.col("swaps")) % 2)
    begins = (chunks.select("place", "piece", "after_outside", "after_inside", F.row_number().over(order).alias("chunk"))
              .withColumn("swaps", F.sum(swaps).over(order)).withColumn("known", known)
              .select("place", "piece", "chunk", F.expr("piece = 0 AND place LIKE '%\n0000000000000000000'").alias("first"), (
                  (F.coalesce(F.last("known", ignorenulls=True).over(before), F.lit(0))
                   + F.coalesce(F.max("swaps").over(before), F.lit(0))) % 2).alias("inside")))
    records = F.udf(_records, "array<struct<text: string, begins: boolean, ends: boolean>>", useArrow=False)
    parts = (chunks.select("place", "piece", "text").join(F.broadcast(begins), ["place", "piece"])
             .select("chunk", "first", F.posexplode(records("text", "inside")).alias("i", "part"))
             .select((F.col("chunk") * (1 << 31) + F.col("i")).alias("src_line"), "part.*",
                     (F.col("first") & (F.col("i") == 0)).alias("header")))
    whole = parts.where("begins AND ends").select("src_line", "text", "header")
    record = F.last(F.when(F.col("begins"), F.col("src_line")), ignorenulls=True).over(Window.orderBy("src_line"))
    again = parts.where("NOT (begins AND ends)").withColumn("record", record).groupBy("record").agg(
        F.array_sort(F.collect_list(F.struct("src_line", "text"))).alias("parts"), F.bool_or("header").alias("header"))
    again = again.select(F.col("record").alias("src_line"), F.array_join("parts.text", "\n").alias("text"), "header")
    return whole.unionByName(again).where(~F.col("header")).select("src_line", F.col("text").alias("record"))
