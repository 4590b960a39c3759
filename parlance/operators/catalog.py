"""Named tables of the session catalog: day-partitioned histories and whole snapshots.

These do for named tables what ``parlance.operators.history`` does for folders, with the catalog's own
means: new columns are added to the table's definition, and all days that a refresh leaves
without rows are dropped in one statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.history import DateRange, batch_days
from parlance.store import job_folder


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """A database whose tables lie in ``folder``, unless it exists."""
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(name)} LOCATION '{location}'")


def replace_snapshot(source: DataFrame, table: str) -> None:
    """Replace the named table whole, rows and schema; ``source`` may not read it."""
    source.write.mode("overwrite").format("parquet").saveAsTable(table)


def _widened(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """The batch in the table's columns, after adding those that the table lacks; its own missing ones are NULL."""
    stored = spark.table(table).schema
    new = [f for f in batch.schema if f.name not in stored.names]
    if new:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD COLUMNS ({columns})")
        stored = spark.table(table).schema
    return batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in stored])


def _overwrite_days(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace only the partitions that ``rows`` has. For named tables, this mode is a setting of the session."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)


def refresh_days(spark: SparkSession, table: str, batch: DataFrame, date_col: str = "record_date") -> DateRange | None:
    """Replace all days of the named table from the batch's first to its last date; other days stay.

    The table is created if it does not exist, also for an empty batch, which changes nothing else. A
    NULL date raises before anything is written. Running the same refresh again leaves the same table.
    """
    staged = job_folder(spark, "staging")
    batch.write.parquet(staged)
    batch = spark.read.schema(batch.schema).parquet(staged)
    days = batch_days(batch, date_col)
    if not spark.catalog.tableExists(table):
        batch.limit(0).write.format("parquet").partitionBy(date_col).saveAsTable(table)
    if not days:
        return None
    rows = _widened(spark, table, batch)
    _overwrite_days(spark, rows.hint("rebalance", date_col), table)
    bounds = DateRange(min(days), max(days))
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quoted(table)}").collect()}
    kept = {day.isoformat() for day in days}
    stale = sorted(d for d in held - kept if bounds.first.isoformat() <= d <= bounds.last.isoformat())
    if stale:
        parts = ", ".join(f"PARTITION (`{date_col}` = DATE'{d}')" for d in stale)
        spark.sql(f"ALTER TABLE {_quoted(table)} DROP IF EXISTS {parts}")
    return bounds
