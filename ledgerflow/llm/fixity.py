"""Fixity audit of web archives: find the records in which two replicas differ.

Every replica gets a Merkle tree per archive. Its leaves are the records' hashes; above them stand
ranges of byte offsets, each hashed over its parts in order. Roots are compared first, and only
branches that differ are followed down to their records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import stored

RANGE_BYTES = 1 << 20
FANOUT = 16


def warc_record(url: Column, date: Column, payload: Column) -> Column:
    """A WARC 1.0 resource record, as bytes."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nWARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hash(record: Column) -> Column:
    """What stands for a record in the tree; a missing record differs from an empty one."""
    return F.coalesce(F.sha2(record, 256), F.lit("missing"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: one hash per archive and offset. Repeated rows of an offset are hashed together.

    Records are hashed where they are read, so only hashes are shuffled.
    """
    one = F.col("record_hash") if "record_hash" in records.columns else record_hash(F.col("record"))
    return stored(records.where("archive IS NOT NULL AND offset IS NOT NULL").groupBy(
        "archive", F.col("offset").cast("long").alias("offset")).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_set(one)).alias("hashes")).select(
        "archive", "offset", F.sha2(F.concat_ws(",", F.col("n").cast("string"), "hashes"), 256).alias("hash")),
        "leaves")


def merkle_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (``archive``, ``node``, ``hash``) per level, from the ranges up to one root per archive."""
    tree, parts = [], leaves.select("archive", F.col("offset").alias("part"), "hash")
    for level in range(levels):
        width = RANGE_BYTES if level == 0 else FANOUT
        parts = stored(parts.groupBy("archive", F.expr(f"part div {width}").alias("node")).agg(
            F.sort_array(F.collect_list(F.struct("part", "hash"))).alias("parts")).select(
            "archive", "node", F.sha2(F.expr(
                "concat_ws(',', transform(parts, p -> concat(p.part, ':', p.hash)))"), 256).alias("hash")), "tree")
        tree.append(parts)
        parts = parts.withColumnRenamed("node", "part")
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    both = ours.withColumnRenamed("hash", "ours").join(
        theirs.withColumnRenamed("hash", "theirs"), ["archive", key], "full")
    return both.where("NOT (ours <=> theirs)")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas.

    Both have ``archive``, ``offset`` and ``record`` (bytes) or, where it was hashed before,
    ``record_hash`` (see :func:`record_hash`); other columns are ignored. Returns
    ``archive``, ``offset`` and ``status``: ``changed``, ``missing`` (not in the replica) or ``extra`` (only
    there). Rows without archive or offset have no place in a tree and are left out; a null record
    differs from an empty one.
    """
    leaves = [record_hashes(original), record_hashes(replica)]
    last = reduce(max, [side.agg(F.max("offset")).first()[0] or 0 for side in leaves])
    levels, width = 1, RANGE_BYTES
    while last >= width:
        levels, width = levels + 1, width * FANOUT
    trees = [merkle_tree(side, levels) for side in leaves]

    broken = _differing(trees[0][-1], trees[1][-1], "node").select("archive", "node")
    for level in range(levels - 2, -1, -1):
        parents = broken.withColumnRenamed("node", "parent")
        below = [tree[level].withColumn("parent", F.expr(f"node div {FANOUT}"))
                 .join(parents, ["archive", "parent"], "left_semi").drop("parent") for tree in trees]
        broken = stored(_differing(*below, "node").select("archive", "node"), "broken")
    below = [side.withColumn("node", F.expr(f"offset div {RANGE_BYTES}"))
             .join(broken, ["archive", "node"], "left_semi").drop("node") for side in leaves]
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return _differing(*below, "offset").select("archive", "offset", status.alias("status"))
