"""Erasure of conversations from stored tables, as privacy law demands.

Of each table, the rows to keep are written aside first: all of a snapshot, but only the touched
days of a table stored by day. They then replace what the table holds. Every finished step is
logged, so a stopped erasure goes on from the rows written aside and loses none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.history import (
    COMPRESSION,
    completed_steps,
    mark_step_done,
    read_history,
    replace_days,
    snapshot_overwrite,
    stored_days,
    table_exists,
)

CODE_COLUMNS = ["session_code", "original_session_code"]
# Up to so many requested codes are sent to every task. The tables' rows then stay where they are read,
# and the files written aside hold as few days as those of the table.
SENT_CODES = 1_000_000


@dataclass(frozen=True)
class StoredTable:
    """A table's folder, and the column that it is stored by if it has one folder per day."""

    path: str
    date_col: str | None = None


def _matched(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with ``_codes``, the requested codes that each row carries; NULL codes match nothing."""
    found = []
    for column in [c for c in CODE_COLUMNS if c in rows.columns]:
        found.append(f"_{column}")
        rows = rows.join(codes.select(F.col("code").alias(found[-1])), F.col(column) == F.col(found[-1]), "left")
    return rows.withColumn("_codes", F.array_compact(F.array(*found))).drop(*found)


def _set_aside(spark: SparkSession, table: StoredTable, codes: DataFrame, folder: str) -> None:
    """Write the rows that replace the table's, and what the erasure takes from it."""
    stored = read_history(spark, table.path)
    marked = _matched(stored, codes)
    hit = F.size("_codes") > 0
    erased = marked.where(hit)
    day = F.col(table.date_col) if table.date_col else F.lit(None).cast("date")
    totals = marked.agg(F.count_if(hit).alias("erased_rows"), F.count_if(~hit).alias("kept_rows"), F.collect_set(F.when(hit, day)).alias("days"))
    sessions = erased.select(F.explode("_codes")).distinct().agg(F.count("*").alias("erased_sessions"))
    totals.crossJoin(sessions).write.mode("overwrite").parquet(f"{folder}/report")  # one row each
    kept = marked.where(~hit).select(*stored.columns)
    if table.date_col:
        kept = kept.where(F.col(table.date_col).isin(spark.read.parquet(f"{folder}/report").first()["days"]))
    kept.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{folder}/kept")


def _erase(spark: SparkSession, table: StoredTable, codes: DataFrame, sent: bool, folder: str) -> DataFrame:
    log = f"{folder}/finished"
    if "set_aside" not in completed_steps(spark, log):
        if not table_exists(spark, table.path) or (table.date_col and not stored_days(spark, table.path, table.date_col)):
            return spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in ("erased_rows", "kept_rows", "erased_sessions")])
        _set_aside(spark, table, codes, folder)
        mark_step_done(spark, log, "set_aside")
    report, kept = spark.read.parquet(f"{folder}/report"), spark.read.parquet(f"{folder}/kept")
    taken = report.first()
    if taken["erased_rows"] and "replaced" not in completed_steps(spark, log):
        if table.date_col:
            replace_days(spark, kept, table.path, table.date_col, taken["days"], rebalance=not sent)
        else:
            snapshot_overwrite(kept, table.path)
        mark_step_done(spark, log, "replaced")
    left = _matched(spark.read.schema(kept.schema).parquet(table.path), codes).where(F.size("_codes") > 0)
    if not left.isEmpty():
        raise RuntimeError(f"{table.path} still holds sessions that were to be erased")
    return report.drop("days")


def erase_sessions(spark: SparkSession, tables: Mapping[str, StoredTable], codes: DataFrame, folder: str) -> DataFrame:
    """Erase the sessions whose codes are the first column of ``codes`` from all ``tables``.

    A row goes if its ``session_code`` or ``original_session_code`` equals a requested code exactly; all others stay
    as they are, those without a code too. One row per table: ``table_name``, ``erased_rows``, ``kept_rows`` and
    ``erased_sessions``, the requested sessions found there. Raises if a table still holds one of them afterwards.

    ``folder`` is this erasure's own, for its log and the rows written aside. Run a stopped erasure again with
    the same folder to complete it, and delete the folder when it is done.
    """
    codes = codes.select(F.col(f"`{codes.columns[0]}`").alias("code")).where("code IS NOT NULL").distinct()
    if "requested" not in completed_steps(spark, f"{folder}/finished"):
        codes.write.mode("overwrite").parquet(f"{folder}/codes")
        mark_step_done(spark, f"{folder}/finished", "requested")
    codes = spark.read.parquet(f"{folder}/codes")
    sent = codes.count() <= SENT_CODES
    codes = F.broadcast(codes) if sent else codes
    reports = [
        _erase(spark, table, codes, sent, f"{folder}/{name}").select(F.lit(name).alias("table_name"), "erased_rows", "kept_rows", "erased_sessions")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)
