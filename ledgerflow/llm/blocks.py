"""Helpers shared by the corpus operators: bounded blocks of texts and model files on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir


def blocks_of(batches: Iterator[pa.RecordBatch], column: str = "text",
              limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds at most ``limit`` bytes of text.

    A single longer text makes a part of its own. Row order is kept and no row is lost.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(docs: DataFrame) -> DataFrame:
    """The two columns the operators read: ``doc_id`` and ``text`` (a null text reads as empty)."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins (one more entry ends the last)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def file_bytes(spark: SparkSession, path: str):
    """A model file of a few megabytes, read once and sent to the executors (a broadcast)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table under the shared checkpoint folder and read it back.

    Cuts the lineage: later stages read files that survive a lost executor.
    """
    import uuid
    path = f"{checkpoint_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
