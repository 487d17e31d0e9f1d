"""Metadata-driven cleaning of landed files into the raw and clean layers.

For each landed file the first matching rule picks a fixed chain of steps; the rule's
``conditions`` switch steps on. The order matters: dedup precedes the amount filters (an id whose
first row is bad is lost), the fill precedes the negative filter (a missing amount survives as
0), and logins are renamed to ``login_type`` before the constant event name is stamped.

Per file: stage the typed rows as the raw table (replaced), clean them from the staged copy into
``C_<TABLE>_FINAL`` (replaced), optionally keep each step's output, and log the start and the end or
failure of each step. A file's tables are replaced together, once all of them are written. Empty files
are skipped so the last clean table stays. Unmatched files are reported and never cleaned.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import cleaning as C
from ledgerflow.sources.landing import ORDER_COLUMN, parse_landed
from ledgerflow.sources.rules import CleaningRule, file_manifest, rules_for_files
from ledgerflow.sources.warehouse import Warehouse

# Step chains per table name; steps not listed in a rule's conditions are skipped.
AMOUNT_STEPS = ("dedup", "fill_na", "drop_negatives", "event_name")
LOGIN_STEPS = ("dedup", "login_filter", "column_rename", "event_name")
STEP_CHAINS = {"DEPOSIT": AMOUNT_STEPS, "WITHDRAWAL": AMOUNT_STEPS, "EVENT": LOGIN_STEPS}
DEFAULT_CHAIN = ("dedup",)

# Table-name suffixes of the optional per-step snapshots.
SNAPSHOT_SUFFIX = {
    "dedup": "DEDUP", "fill_na": "FILLNA", "drop_negatives": "FILTER_AMOUNT",
    "login_filter": "PURGE_LOGIN_TYPES", "column_rename": "COLUMN_RENAME",
    "event_name": "EVENT_NAME",
}

# Reasons a landed row is removed, by the step that removes it.
REJECT_DUPLICATE = "duplicate_id"
REJECT_NOT_LOGIN = "not_login"
REJECT_NEGATIVE = "negative_amount"
REJECT_MISSING = "missing_field"

IDS_TO_SEND = 3_000_000  # repeated ids that every task may be sent; more are matched by a shuffle

RUN_LOG = "STEP_LOG"
LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("clean_rows", T.LongType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def executed_steps(rule: CleaningRule) -> list[str]:
    """The rule's steps in execution order."""
    chain = STEP_CHAINS.get(rule.table_name, DEFAULT_CHAIN)
    return [s for s in chain if rule.enabled(s)]


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDER_COLUMN]


def apply_step(df: DataFrame, step: str, rule: CleaningRule,
               drop_incomplete: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """One cleaning step of ``rule`` on ``df``, whose repeated ids may be known."""
    if step == "dedup" and repeated is not None:
        return C.dedup_repeated(df, rule.id_column, repeated, ORDER_COLUMN)
    if step == "dedup":
        return C.dedup_keep_first(df, rule.id_column, ORDER_COLUMN)
    if step == "fill_na":
        return C.fill_null(df, rule.filter_column, 0)
    if step == "drop_negatives":
        return C.drop_negatives(df, rule.filter_column, drop_incomplete,
                                required=_data_columns(df))
    if step == "login_filter":
        return C.allowlist_filter(df, "event_name", C.LOGIN_TYPES)
    if step == "column_rename":
        return C.rename_columns(df, rule.renames)
    if step == "event_name":
        return C.constant_column(df, "event_name", rule.event_name)
    raise ValueError(f"unknown cleaning step {step!r}")


def publish(df: DataFrame) -> DataFrame:
    """Final shape of a clean table: file order column dropped, names upper-cased."""
    return C.uppercase_columns(df.drop(ORDER_COLUMN))


def clean_steps(raw: DataFrame, rule: CleaningRule,
                drop_incomplete: bool = True) -> list[tuple[str, DataFrame]]:
    """Each executed step with its (lazy) output, in order."""
    out, df = [], raw
    for step in executed_steps(rule):
        df = apply_step(df, step, rule, drop_incomplete)
        out.append((step, df))
    return out


def clean_frame(raw: DataFrame, rule: CleaningRule, drop_incomplete: bool = True) -> DataFrame:
    """The clean table of ``raw`` (typed landed rows) under ``rule``."""
    steps = clean_steps(raw, rule, drop_incomplete)
    return publish(steps[-1][1] if steps else raw)


def classify_rows(raw: DataFrame, rule: CleaningRule) -> DataFrame:
    """Every landed row with ``reject_reason``: null when kept, else the first step removing it.

    Skew-safe: first rows per id come from a partially aggregated ``min(src_line)`` and are
    matched back on ``src_line``, which is unique, so no id's rows meet in a single task.
    """
    steps = executed_steps(rule)
    df = raw
    conditions = []
    if "dedup" in steps:
        firsts = (raw.groupBy(rule.id_column).agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN))
                  .select(ORDER_COLUMN, F.lit(True).alias("_is_first")))
        df = df.join(firsts, ORDER_COLUMN, "left")
        conditions.append((F.col("_is_first").isNull(), REJECT_DUPLICATE))
    if "login_filter" in steps:
        conditions.append((~F.coalesce(F.col("event_name").isin(*C.LOGIN_TYPES), F.lit(False)),
                           REJECT_NOT_LOGIN))
    if "drop_negatives" in steps:
        amount = F.col(rule.filter_column)
        if "fill_na" in steps:
            amount = F.coalesce(amount, F.lit(0).cast(raw.schema[rule.filter_column].dataType))
        conditions.append((amount < 0, REJECT_NEGATIVE))
        others = [F.col(c).isNull() for c in _data_columns(raw) if c != rule.filter_column]
        incomplete = amount.isNull()
        for c in others:
            incomplete = incomplete | c
        conditions.append((incomplete, REJECT_MISSING))
    reason = F.lit(None).cast(T.StringType())
    for cond, label in reversed(conditions):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.withColumn("reject_reason", reason).drop("_is_first")


def rejected_rows(raw: DataFrame, rule: CleaningRule, source: str) -> DataFrame:
    """Landed rows that cleaning removes: ``source, src_line, id, reason``."""
    classified = classify_rows(raw, rule)
    return (classified.where(F.col("reject_reason").isNotNull())
            .select(F.lit(source).alias("source"), F.col(ORDER_COLUMN).alias("src_line"),
                    F.col(rule.id_column).cast(T.StringType()).alias("id"),
                    F.col("reject_reason").alias("reason")))


class StepLog:
    """Log rows of one file's steps, appended as the steps begin and end.

    The log is written apart from the tables that it tells about, so it survives their failure.
    """

    def __init__(self, wh: Warehouse | None, run_id: str, table: str):
        self.wh, self.run_id, self.table = wh, run_id, table

    def add(self, status: str, steps: list[tuple[int, str]], message: str | None = None,
            counts: dict[str, int] | None = None) -> None:
        """One row with this status for each (number, name) of a step."""
        if self.wh is None or not steps:
            return
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(self.run_id, now, self.table, number, step, status, message, (counts or {}).get(step))
                for number, step in steps]
        self.wh.append(self.wh.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), "audit", RUN_LOG)


def _observed(df: DataFrame, step: str, seen: dict[str, Observation]) -> DataFrame:
    """``df``, whose rows are counted while the job that writes it runs."""
    seen[step] = Observation(f"{step}-{uuid.uuid4().hex}")
    return df.observe(seen[step], F.count(F.lit(1)).alias("n"))


def _stored_repeats(wh: Warehouse, staged: DataFrame, rule: CleaningRule) -> DataFrame:
    """The ids that repeat in a staged file, written first so that their number is known."""
    seen: dict[str, Observation] = {}
    name = f"{rule.staging_table_name}_REPEATED"
    wh.replace(_observed(C.repeated_keys(staged, rule.id_column), "repeated", seen), "work", name)
    repeated = wh.read("work", name)
    return F.broadcast(repeated) if seen["repeated"].get["n"] <= IDS_TO_SEND else repeated


def _first_failing(steps: list[tuple[str, DataFrame]]) -> int:
    """The index of the first step whose rows can't be made; the last one if all can."""
    for i, (_, df) in enumerate(steps[:-1]):
        try:
            df.write.format("noop").mode("overwrite").save()
        except Exception:  # the failure that is looked for; the caller raises the original one
            return i
    return len(steps) - 1


def clean_file(wh: Warehouse, rows: DataFrame, rule: CleaningRule, keep_steps: bool = False,
               drop_incomplete: bool = True, log: StepLog | None = None) -> list[tuple[str, int]]:
    """Stage, clean and publish one landed file; returns the rows after each step.

    Ids that repeat are looked up in the staged rows. Then all steps after the first run as one Spark job,
    which also counts their rows, so they begin and end together. If it fails, the steps are run one by one to find and log the one at fault.
    """
    log = log or StepLog(None, "", rule.table_name)
    names = list(enumerate(["stage", *executed_steps(rule), "final"], start=1))
    seen: dict[str, Observation] = {}
    with wh.unit() as unit:
        log.add("start", names[:1])
        try:
            unit.replace(_observed(parse_landed(rows), "stage", seen), "raw", rule.staging_table_name)
        except Exception as error:
            log.add("error", names[:1], _message(error))
            raise
        counts = {"stage": seen["stage"].get["n"]}
        log.add("end", names[:1], counts=counts)

        staged = unit.read("raw", rule.staging_table_name)
        plain, df, repeated = [], staged, None
        for number, step in names[1:-1]:
            try:
                if step == "dedup":
                    repeated = _stored_repeats(unit, staged, rule)
                plain.append((step, apply_step(plain[-1][1] if plain else staged, step, rule, drop_incomplete, repeated)))
                df = _observed(apply_step(df, step, rule, drop_incomplete, repeated), step, seen)
            except Exception as error:  # the step doesn't fit the table's columns
                log.add("start", names[1:number])
                if plain:
                    plain[-1][1].write.format("noop").mode("overwrite").save()
                log.add("end", names[1:number - 1])
                log.add("error", [(number, step)], _message(error))
                raise
        log.add("start", names[1:])
        try:
            if keep_steps:
                for step, output in plain:
                    unit.replace(publish(output), "clean", f"C_{rule.table_name}_{SNAPSHOT_SUFFIX[step]}")
            unit.replace(publish(df), "clean", rule.clean_table_name)
        except Exception as error:
            at = _first_failing([*plain, ("final", df)])
            log.add("end", names[1:at + 1])
            log.add("error", [names[at + 1]], _message(error))
            raise
    counts |= {step: seen[step].get["n"] for _, step in names[1:-1]}
    counts["final"] = counts[names[-2][1]]
    log.add("end", names[1:], counts=counts)
    return [(step, counts[step]) for _, step in names]


def _message(error: Exception) -> str:
    return str(error).split("\n")[0][:2000] or type(error).__name__


def run_etl(spark: SparkSession, landing, rules: DataFrame, wh: Warehouse,
            keep_steps: bool = False, run_id: str | None = None,
            parallel_files: int = 4, log_to: Warehouse | None = None) -> DataFrame:
    """Clean every landed file under its rule and report each file's outcome.

    Output: ``file_name, table_name, status, clean_rows`` with status ``cleaned``, ``empty`` or
    ``unmatched``. Up to ``parallel_files`` tables are loaded at once (their Spark jobs run
    concurrently); files of one table load one after another by name, so the last one stays.

    ``audit/STEP_LOG`` gets a ``start`` row as each step begins and an ``end`` row with its rows, or an
    ``error`` row with the message. A failed file keeps its last good tables; the other files
    still load, then the first error is raised. ``log_to`` is where the log goes if ``wh`` is a
    unit, which a failure would undo.
    """
    run_id = run_id or uuid.uuid4().hex
    listing = landing.listing()
    files = listing.select("file_name", "byte_size").orderBy("file_name").collect()
    matched = rules_for_files(listing, rules)

    def status_of(f) -> str:
        name = f["file_name"]
        if name not in matched:
            return "unmatched"
        empty = not f["byte_size"] or not landing.has_rows(name) or landing.rows(name).isEmpty()
        return "empty" if empty else "cleaned"

    def load(names: list[str]) -> list[tuple[str, list | Exception]]:
        done = []
        for name in names:
            rule = matched[name]
            try:
                done.append((name, clean_file(wh, landing.rows(name), rule, keep_steps,
                                              log=StepLog(log_to or wh, run_id, rule.table_name))))
            except Exception as error:  # logged by the step, then raised by the run
                done.append((name, error))
        return done

    with ThreadPoolExecutor(max_workers=max(1, parallel_files)) as pool:
        status = dict(zip([f["file_name"] for f in files], pool.map(status_of, files)))
        by_table: dict[str, list[str]] = {}
        for name in (n for n, s in status.items() if s == "cleaned"):
            by_table.setdefault(matched[name].table_name, []).append(name)
        results = dict(r for done in pool.map(load, by_table.values()) for r in done)

    failed = [r for r in results.values() if isinstance(r, Exception)]
    if failed:
        raise failed[0]
    return spark.createDataFrame(
        [(name, matched[name].table_name if name in matched else None, s,
          results[name][-1][1] if name in results else None) for name, s in status.items()],
        OUTCOME_SCHEMA)


def manifest(landing, rules: DataFrame) -> DataFrame:
    """Landed files paired with their first rule (see :func:`file_manifest`)."""
    return file_manifest(landing.listing(), rules)
