"""Cleaning rules (one metadata row per landed file name) and the file manifest."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RULE_COLUMNS = ("rule_id", "file_name", "table_name", "staging_table_name", "id_column_name",
                "conditions", "filter_columns", "rename_columns", "event_name")


@dataclass(frozen=True)
class CleaningRule:
    """How one landed file is cleaned."""

    rule_id: int
    file_name: str
    table_name: str
    staging_table_name: str
    id_column: str
    conditions: tuple[str, ...] = ()
    filter_column: str | None = None
    renames: dict[str, str] = field(default_factory=dict)
    event_name: str | None = None

    def enabled(self, step: str) -> bool:
        return step in self.conditions

    @property
    def clean_table_name(self) -> str:
        return f"C_{self.table_name}_FINAL"

    @classmethod
    def from_row(cls, row) -> "CleaningRule":
        renames = {}
        for pair in row["rename_columns"] or []:
            if pair["old_name"] is not None and pair["new_name"] is not None:
                renames[pair["old_name"]] = pair["new_name"]
        return cls(
            rule_id=int(row["rule_id"]),
            file_name=row["file_name"],
            table_name=row["table_name"],
            staging_table_name=row["staging_table_name"],
            id_column=row["id_column_name"],
            conditions=tuple(row["conditions"] or ()),
            filter_column=row["filter_columns"],
            renames=renames,
            event_name=row["event_name"],
        )


def first_rules(rules: DataFrame) -> DataFrame:
    """The lowest-``rule_id`` rule per trimmed file name (matching is case-sensitive)."""
    keyed = rules.withColumn("match_name", F.trim("file_name"))
    rank = F.row_number().over(Window.partitionBy("match_name").orderBy("rule_id"))
    return keyed.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def file_manifest(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair every landed file with its first rule; unmatched files keep null rule columns.

    Output: ``file_name, byte_size, rule_id, table_name, staging_table_name, matched``.
    """
    chosen = first_rules(rules).select(
        "match_name", "rule_id", "table_name", "staging_table_name")
    files = listing.withColumn("match_name", F.trim("file_name"))
    joined = files.join(chosen, "match_name", "left")
    return joined.select(
        "file_name", "byte_size", "rule_id", "table_name", "staging_table_name",
        F.col("rule_id").isNotNull().alias("matched"),
    )


def rules_for_files(listing: DataFrame, rules: DataFrame) -> dict[str, CleaningRule]:
    """Rules of the landed files that match one, keyed by landed file name.

    Only matched rules reach the driver: at most one per landed file, which is how the jobs
    choose the transforms to chain.
    """
    chosen = first_rules(rules)
    files = listing.select("file_name", F.trim("file_name").alias("match_name"))
    matched = files.join(chosen.drop("file_name"), "match_name", "inner")
    out = {}
    for row in matched.collect():
        out[row["file_name"]] = CleaningRule.from_row(row.asDict())
    return out


def rule_for(rules: DataFrame, file_name: str) -> CleaningRule | None:
    """The first rule matching ``file_name`` (trimmed, case-sensitive), or None."""
    chosen = first_rules(rules).where(F.col("match_name") == F.lit(file_name.strip()))
    row = chosen.first()
    return None if row is None else CleaningRule.from_row(row.asDict())
