"""Writes for the analytics store: day-partitioned histories and whole-table snapshots.

History tables are folders of Parquet files partitioned by a date column. A
refresh replaces every day from the batch's first to its last date and keeps the
days outside, as repeated scheduled runs over a sliding window need:

1. The batch is staged once as Parquet under the shared checkpoint directory
   (optional), so its validation and its write read the same rows and the
   source is not recomputed (or refetched) for each action.
2. The whole batch is validated before anything is written, with one action
   over its distinct dates: an empty batch is a no-op; a row with a NULL date
   raises and leaves the table untouched.
3. The batch is written with dynamic partition overwrite: only its own days are
   replaced, each through Spark's commit protocol.
4. Days inside the range that the batch lacks are emptied by a static-partition
   ``INSERT OVERWRITE`` of no rows, so Spark itself removes their files.

New batch columns widen the table: Parquet files carry their own schema and the
table is read with ``mergeSchema``, so older rows read NULL in new columns.
The steps are not one atomic commit, but each is idempotent: rerunning the same
refresh after a stop leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class DateRange:
    """Inclusive first and last date of a batch."""

    first: dt.date
    last: dt.date


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history or snapshot table, merging the schemas of its files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the table at ``path`` with a known schema; no rows if nothing has been written to it."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)  # Spark puts partition columns last


def batch_bounds(batch: DataFrame, date_col: str = "record_date") -> DateRange | None:
    """First and last date of a batch; None when it is empty.

    One small action: the batch's distinct dates (bounded by the number of days,
    not rows). Raises ValueError if any row has a NULL date, since such a row
    belongs to no day.
    """
    days = batch_days(batch, date_col)
    if not days:
        return None
    return DateRange(min(days), max(days))


def batch_days(batch: DataFrame, date_col: str = "record_date") -> set[dt.date]:
    """Distinct dates of a batch; raises ValueError if any row has a NULL date."""
    days = {r[0] for r in batch.select(date_col).distinct().collect()}
    if None in days:
        raise ValueError(f"batch rows have a NULL {date_col}; nothing was written")
    return days


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (one file-system call)."""
    fs, root = _fs(spark, path)
    return fs.exists(root)


def stored_days(
    spark: SparkSession,
    path: str,
    date_col: str = "record_date",
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> set[dt.date]:
    """Days in [first, last] (default: all) that hold data files in the table at ``path``.

    A file-system listing, no Spark job: the partition folders are listed once and
    only those inside the range are opened.
    """
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return set()
    prefix = f"{date_col}="
    days: set[dt.date] = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        day = dt.date.fromisoformat(name[len(prefix):])
        if (first is not None and day < first) or (last is not None and day > last):
            continue
        if any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(status.getPath())):
            days.add(day)
    return days


def _empty_days(spark: SparkSession, path: str, schema: T.StructType, date_col: str, days: list[dt.date]) -> None:
    """Replace each given day partition of the table at ``path`` with no rows."""
    if not days:
        return
    name = f"parlance_refresh_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != date_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    empty = spark.createDataFrame([], T.StructType(data_cols))
    empty.createOrReplaceTempView(f"{name}_rows")
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{date_col}` date) USING parquet "
        f"PARTITIONED BY (`{date_col}`) LOCATION '{location}'"
    )
    try:
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (`{date_col}` = DATE'{day.isoformat()}') "
                f"SELECT {cols} FROM {name}_rows"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_rows")


# Stored tables are read and rewritten often, so they are packed more tightly than Spark does by default.
COMPRESSION = "zstd"


def _write_days(rows: DataFrame, path: str, date_col: str, rebalance: bool = True) -> None:
    # REBALANCE by day lets adaptive execution give a large day several writer
    # tasks and pack small days together, instead of every task writing a small
    # file for every day.
    (
        (rows.hint("rebalance", date_col) if rebalance else rows)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def date_range_replace(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    date_col: str = "record_date",
    stage: bool = True,
) -> DateRange | None:
    """Refresh the day-partitioned table at ``path`` with ``batch``.

    Afterwards the table holds its old rows dated before the batch's first or after
    its last date, plus every batch row. Returns the replaced range, or None for an
    empty batch (which changes nothing).

    With ``stage`` (the default) the batch is first written once to a staging
    folder under the checkpoint directory, so validation and the write see the
    same rows and an expensive or non-repeatable source (an API fetch, a large
    aggregation) runs once. Pass ``stage=False`` for a batch that is a cheap,
    deterministic function of stored files.
    """
    staging = None
    if stage:
        from parlance.store import job_folder

        staging = job_folder(spark, "staging")
        batch.write.parquet(staging)
        batch = spark.read.parquet(staging)
    try:
        days = batch_days(batch, date_col)
        if not days:
            return None
        bounds = DateRange(min(days), max(days))
        stale = sorted(stored_days(spark, path, date_col, bounds.first, bounds.last) - days)
        _write_days(batch, path, date_col)
        if stale:
            _empty_days(spark, path, read_history(spark, path).schema, date_col, stale)
        return bounds
    finally:
        if staging is not None:
            fs, staged = _fs(spark, staging)
            fs.delete(staged, True)


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    date_col: str = "record_date",
    days: Iterable[dt.date] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite the day partitions present in ``rows`` and empty those of ``days`` that it lacks; other days are kept.

    Used by incremental jobs whose recomputed days need not be contiguous. Without ``rebalance`` the rows
    are not shuffled, which suits rows whose files hold few days each.
    """
    _write_days(rows, path, date_col, rebalance)
    if days:
        _empty_days(spark, path, rows.schema, date_col, sorted(set(days) - batch_days(rows, date_col)))


def snapshot_overwrite(source: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole, rows and schema, with ``source``."""
    source.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


# Reference SQL (DuckDB) for the snapshot jobs: a snapshot holds its source unchanged.
TOKEN_USAGE_TABLE_SQL = "SELECT * FROM genai_requests_usage"
TAGS_TABLE_SQL = "SELECT * FROM tag"
TAG_USES_TABLE_SQL = "SELECT * FROM tag_use"


def completed_steps(spark: SparkSession, log_path: str) -> set[str]:
    """Names of the steps a resumable job has already finished (empty for a new run).

    The progress log is a folder of empty marker files, one per finished step, on
    the shared file system; listing it needs no Spark job.
    """
    fs, root = _fs(spark, log_path)
    if not fs.exists(root):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(root) if status.isFile()}


def mark_step_done(spark: SparkSession, log_path: str, step: str) -> None:
    """Record one finished step in a job's progress log (creates its marker file)."""
    if "/" in step:
        raise ValueError(f"step names cannot contain '/': {step}")
    fs, root = _fs(spark, log_path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, step)
    fs.create(marker, True).close()
