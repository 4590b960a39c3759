"""Backfills: rebuild a history by successive range refreshes, resumable after a stop.

Both backfills first stage their input once, partitioned by day, under the job
folder; every window then reads only its own days (partition pruning) instead
of rescanning the source. Each finished window is recorded in a progress log,
and a rerun with the same folder skips finished windows. Replaying a window is
harmless anyway, because each refresh is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.history import (
    batch_days,
    completed_steps,
    date_range_replace,
    mark_step_done,
    read_stored,
)
from parlance.plans import billing


def windows(first: dt.date, last: dt.date, length_days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive windows of ``length_days`` starting at ``first`` until past ``last``."""
    out = []
    start = first
    while start <= last:
        end = start + dt.timedelta(days=length_days - 1)
        out.append((start, end))
        start = end + dt.timedelta(days=1)
    return out


def months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months from the month of ``first`` to the month of ``last``."""
    out = []
    start = first.replace(day=1)
    while start <= last:
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((start, nxt - dt.timedelta(days=1)))
        start = nxt
    return out


def _stage(spark: SparkSession, rows: DataFrame, folder: str, date_col: str) -> DataFrame:
    """Stage rows partitioned by day once per run folder; a resumed run reuses the staged copy."""
    staged = f"{folder}/staged"
    if "staged" not in completed_steps(spark, f"{folder}/_progress"):
        rows.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(staged)
        mark_step_done(spark, f"{folder}/_progress", "staged")
    return read_stored(spark, staged, rows.schema)


def backfill_by_windows(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    length_days: int = 30,
    date_col: str = "record_date",
) -> DataFrame:
    """Rebuild ``folder``/table from ``rows`` by successive ``length_days`` refreshes, in order.

    The result equals ``rows`` written whole: the window length and order do not
    change it, as each day is replaced exactly by its own rows.
    """
    staged = _stage(spark, rows, folder, date_col)
    days = batch_days(staged, date_col)
    table = f"{folder}/table"
    log = f"{folder}/_progress"
    if days:
        done = completed_steps(spark, log)
        for first, last in windows(min(days), max(days), length_days):
            step = f"window-{first.isoformat()}"
            if step in done:
                continue
            batch = staged.where(F.col(date_col).between(F.lit(first), F.lit(last)))
            date_range_replace(spark, batch, table, date_col, stage=False)
            mark_step_done(spark, log, step)
    return read_stored(spark, table, rows.schema)


def billing_backfill_by_month(
    spark: SparkSession, interactions: DataFrame, usage: DataFrame, folder: str
) -> DataFrame:
    """Recompute the billing report one calendar month at a time, resumable.

    Session spans and tokens are taken once over all interactions and usage (the
    staged billed session-days), so a session crossing a month boundary keeps its
    whole duration in both months.
    """
    billed = billing.billed_session_days(interactions, usage).select(
        "record_date", "session_code", "minutes_h", "token_usage", "user_requests"
    )
    staged = _stage(spark, billed, folder, "record_date")
    days = batch_days(staged, "record_date")
    table = f"{folder}/billing_report"
    log = f"{folder}/_progress"
    if days:
        done = completed_steps(spark, log)
        for first, last in months(min(days), max(days)):
            step = f"month-{first.isoformat()}"
            if step in done:
                continue
            month_rows = staged.where(F.col("record_date").between(F.lit(first), F.lit(last)))
            date_range_replace(spark, billing.daily_from_billed(month_rows), table, stage=True)
            mark_step_done(spark, log, step)
    schema = billing.daily_from_billed(billed).schema
    return read_stored(spark, table, schema).select(*billing.REPORT_COLUMNS)
