"""Warehouse tables: Parquet folders that never change, and commits that say which of them count.

A write makes a new folder. Readers see it once a commit names it: a small file under ``_commits`` that
lists the folders of every table. So a write that fails leaves every table as it was, and all writes of
a :meth:`Warehouse.unit` become visible at once. Folders that no commit names any more are kept for
readers that still use them; :meth:`Warehouse.unused` lists them for removal.

Layers: ``raw`` (staged files), ``clean`` (cleaned tables), ``mart`` (dimensions and fact),
``audit`` (run log), ``quarantine`` (rejected rows), ``export`` (CSV exports) and ``work``
(intermediate tables that cut long lineages).
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources import files

# Timestamps in text outputs keep their microseconds.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
COMMITS = "_commits"
SLOT_END = "~"  # between a slot and what makes its folder unique

_publishing = threading.Lock()


def _applied(state: dict, changes: dict) -> dict:
    """The state of all tables and marks after some changes; neither argument is changed."""
    tables = dict(state["tables"])
    for key, change in changes["tables"].items():
        kept = {} if change["replace"] or key not in tables else tables[key]["parts"]
        parts = {slot: folder for slot, folder in {**kept, **change["parts"]}.items() if folder}
        tables[key] = {"schema": change["schema"], "parts": parts}
    return {"tables": tables, "marks": {**state["marks"], **changes["marks"]}}


class Warehouse:
    """Tables under one root folder. One load writes at a time; any number of readers may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._outer: Warehouse | None = None  # for a unit: where its changes go in the end
        self._changes = {"tables": {}, "marks": {}}
        self._lock = threading.Lock()
        self._last: tuple[str, dict] | None = None

    # --- commits ----------------------------------------------------------------------------

    def _committed(self) -> tuple[str, dict]:
        """The last commit's name and the state it gives."""
        names = [n for n in files.names_in(self.spark, f"{self.root}/{COMMITS}") if n.endswith(".json") and n[0] != "."]
        name = names[-1] if names else ""
        if self._last is None or self._last[0] != name:
            text = files.read_text(self.spark, f"{self.root}/{COMMITS}/{name}") if name else '{"tables": {}, "marks": {}}'
            self._last = name, json.loads(text)
        return self._last

    def _state(self) -> dict:
        return _applied(self._outer._state(), self._changes) if self._outer else self._committed()[1]

    def _publish(self, changes: dict) -> None:
        if self._outer:
            with self._lock:
                self._changes = _merged(self._changes, changes)
            return
        with _publishing:
            while True:
                name, state = self._committed()
                after = f"{int(name.split('.')[0] or 0) + 1:012d}.json"
                if files.create_text(self.spark, f"{self.root}/{COMMITS}/{after}", json.dumps(_applied(state, changes))):
                    return

    @contextmanager
    def unit(self) -> Iterator[Warehouse]:
        """A warehouse whose writes become visible together when the block ends.

        Reads through it see its own writes. If the block fails, everyone keeps the tables as they
        were, and the next load needs no repair.
        """
        inner = Warehouse(self.spark, self.root)
        inner._outer = self
        yield inner
        self._publish(inner._changes)

    def mark(self, **marks: str) -> None:
        """Note facts about the stored tables, such as the delivery that they were made from."""
        self._publish({"tables": {}, "marks": marks})

    def marks(self) -> dict[str, str]:
        return self._state()["marks"]

    # --- reading ----------------------------------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._state()["tables"]

    def slots(self, layer: str, name: str) -> dict[str, str]:
        """The table's parts: the folder of each slot."""
        table = self._state()["tables"].get(f"{layer}/{name}", {"parts": {}})
        return {slot: f"{self.path(layer, name)}/part={folder}" for slot, folder in table["parts"].items()}

    def read(self, layer: str, name: str, slot_column: str | None = None) -> DataFrame:
        """The table as last committed, optionally with the slot that each row was written to."""
        table = self._state()["tables"].get(f"{layer}/{name}")
        if table is None:
            raise LookupError(f"no table {layer}/{name} in {self.root}")
        schema = T.StructType.fromJson(table["schema"])
        folders = list(self.slots(layer, name).values())
        if not folders:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(slot_column, F.lit(None).cast("string")) if slot_column else empty
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.StringType())])).option(
            "basePath", self.path(layer, name)).parquet(*folders)
        slot = [F.substring_index("part", SLOT_END, 1).alias(slot_column)] if slot_column else []
        return rows.select(*schema.fieldNames(), *slot)

    def read_or_empty(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(layer, name):
            return self.read(layer, name)
        return self.spark.createDataFrame([], schema)

    def unused(self) -> list[str]:
        """Folders of tables and exports that the last commit doesn't name, in use by no new reader."""
        used = {f"{key}/part={folder}" for key, table in self._committed()[1]["tables"].items()
                for folder in table["parts"].values()}
        found = [f"{key}/{name}" for key in self._committed()[1]["tables"]
                 for name in files.names_in(self.spark, f"{self.root}/{key}") if name.startswith("part=")]
        return [f"{self.root}/{folder}" for folder in found if folder not in used]

    # --- writing ----------------------------------------------------------------------------

    def _write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None, slot: str | None,
               replace: bool) -> str:
        unique = uuid.uuid4().hex
        folder = f"{slot}{SLOT_END}{unique}" if slot else unique
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        path = f"{self.path(layer, name)}/part={folder}"
        writer.option("compression", "zstd").parquet(path)  # hexadecimal ids take half the space
        fields = [T.StructField(f.name, f.dataType) for f in df.schema]  # every stored column may hold nulls
        self._publish({"tables": {f"{layer}/{name}": {
            "schema": T.StructType(fields).jsonValue(), "parts": {slot or unique: folder}, "replace": replace}}, "marks": {}})
        return path

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Replace the whole table. Until the new rows are written in full, the old ones stay."""
        return self._write(df, layer, name, partition_by, None, True)

    def append(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
               slot: str | None = None) -> str:
        """Add rows. Rows written earlier to the same ``slot`` are replaced, so a repeated load of an
        increment under its own slot adds nothing twice."""
        return self._write(df, layer, name, partition_by, slot, False)

    def drop_slots(self, layer: str, name: str, slots: set[str]) -> None:
        """Take the rows of some slots out of the table."""
        if slots:
            table = self._state()["tables"][f"{layer}/{name}"]
            self._publish({"tables": {f"{layer}/{name}": {
                "schema": table["schema"], "parts": dict.fromkeys(slots), "replace": False}}, "marks": {}})

    def export_csv(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a folder of CSV parts with a header, in place of the last export."""
        unique = uuid.uuid4().hex
        path = f"{self.path('export', name)}/part={unique}"
        (df.write.option("header", True)
         # White space belongs to the values, and quotes are doubled as the landing reader expects.
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("escape", '"')
         .option("timestampFormat", TEXT_TIMESTAMP_FORMAT).csv(path))
        self._publish({"tables": {f"export/{name}": {"schema": df.schema.jsonValue(), "parts": {unique: unique},
                                                     "replace": True}}, "marks": {}})
        return path

    def exported(self, name: str) -> str:
        """The folder of the last CSV export of a table."""
        return next(iter(self.slots("export", name).values()))


def _merged(first: dict, then: dict) -> dict:
    """Two sets of changes as one, the later one on top."""
    tables = dict(first["tables"])
    for key, change in then["tables"].items():
        if key in tables and not change["replace"]:
            change = {**change, "parts": {**tables[key]["parts"], **change["parts"]}, "replace": tables[key]["replace"]}
        tables[key] = change
    return {"tables": tables, "marks": {**first["marks"], **then["marks"]}}
