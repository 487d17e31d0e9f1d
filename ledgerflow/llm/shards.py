"""Deal documents out to shards of nearly equal size by sampled splitters.

Keys are sampled in proportion to the documents' sizes; quantiles of the sample split the key range.
Ranges that turn out too full are split again, then running sizes, range by range, give every
document its shard and its place there. Only keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import stored

SAMPLE = 20_000
ROW_BYTES = 16  # what a record takes besides its text


def assign_shards(docs: DataFrame, shards: int = 40, ranges: int | None = None) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``size`` (UTF-8
    bytes, none for a null text, plus 16), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard). Documents are ordered by the checksum of their text, so equal texts
    lie next to each other and share a shard unless a boundary falls between them; a
    group of equal texts larger than a shard is spread over several. Shards differ by less than
    their largest document. More shards than documents leave some empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"))
                  # Spreads the documents of one text over the key range that their checksum has.
                  .withColumn("key", F.col("text_crc32") * F.lit(1 << 20)
                              + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))), "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    total = total or 0
    if ranges is None:
        ranges = max(8 * shards, count // 500_000)

    # A document is drawn once for every step of the sample that falls into its size.
    step = max(1.0, total / SAMPLE)
    draws = F.floor(F.col("size") / step + F.pmod(F.xxhash64("key", "doc_id"), F.lit(1 << 20)) / float(1 << 20))
    drawn = rows.withColumn("draws", draws.cast("int")).where("draws > 0").groupBy("key").agg(
        F.sum("draws").alias("draws"))
    splitters = drawn.agg(F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("draws"))).first()[0] or []
    splitters = sorted({int(s) for s in splitters})

    ranged = rows.withColumn("range", F.expr("0L") if not splitters else _bisect("key", splitters))
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"),
                                       F.max("key").alias("high"))
    most = max(1.0, 2.0 * total / ranges)
    parts = F.greatest(F.lit(1), F.ceil(F.col("bytes") / most)).cast("long")
    full = full.select("range", "low", parts.alias("parts"),
                       F.greatest(F.lit(1), F.ceil((F.col("high") - F.col("low") + 1) / parts)).alias("width"))
    ranged = ranged.join(F.broadcast(full), "range").withColumn(
        "part", F.when(F.col("parts") > 1, F.expr("(key - low) div width")).otherwise(F.lit(0)).cast("long")
    ).drop("low", "parts", "width")

    sums = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumns({"upto": F.sum("size").over(inside), "nth": F.count("*").over(inside)}).join(
        F.broadcast(starts), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("nth") - 1).alias("nth"),
        # The shard in which the document's middle lies.
        F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
                                           * shards / max(1, total))).cast("int").alias("shard"))
    placed = stored(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def _bisect(column: str, splitters: list[int]):
    """Number of splitters at or below the column, as nested comparisons of logarithmic depth."""
    def within(low: int, high: int) -> str:
        if low == high:
            return f"{low}L"
        middle = (low + high) // 2
        return (f"IF({column} < {splitters[middle]}L, {within(low, middle)}, {within(middle + 1, high)})")
    return F.expr(within(0, len(splitters)))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write the documents as Parquet, a folder ``shard=N`` per shard, several files for a large one."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    (docs.join(placed, "doc_id").repartitionByRange(4 * shards, "shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharding_plan(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The assignment with the law it keeps: shards of nearly equal bytes."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
