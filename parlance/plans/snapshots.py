"""Snapshot refresh of the bot database tables, then the billing report built from the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.history import date_range_replace, read_stored, snapshot_overwrite
from parlance.plans import billing
from parlance.plans.interactions import clean_interactions
from parlance.sources.jdbc import jdbc_scan

# Database tables the analytics store snapshots, by snapshot name.
DATABASE_TABLES = {
    "interactions": "user_interaction",
    "token_usage": "genai_requests_usage",
    "tags": "tag",
    "tag_uses": "tag_use",
}


def jdbc_sources(spark: SparkSession, url: str, properties: dict, partitions: int = 8) -> dict[str, DataFrame]:
    """The four database tables read in parallel key ranges of their ``id`` primary key."""
    return {
        name: jdbc_scan(spark, url, table, "id", partitions, properties) for name, table in DATABASE_TABLES.items()
    }


def refresh_snapshots(spark: SparkSession, sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Replace the four snapshots (interaction text cleaned) and refresh the billing report from them.

    Each snapshot is written once and the report reads the written snapshots, so
    the database is read once per table. Returns the row count of each table written.
    """
    cleaned = dict(sources)
    cleaned["interactions"] = clean_interactions(sources["interactions"])
    summary = []
    for name in DATABASE_TABLES:
        snapshot_overwrite(cleaned[name], f"{folder}/{name}")
        summary.append((name, spark.read.parquet(f"{folder}/{name}").count()))
    interactions = spark.read.parquet(f"{folder}/interactions").select(
        "id", "session_code", "create_date", "user_sent", F.col("text_original").alias("text")
    )
    report = billing.billing_report(interactions, spark.read.parquet(f"{folder}/token_usage"))
    date_range_replace(spark, report, f"{folder}/billing_report")
    summary.append(("billing_report", read_stored(spark, f"{folder}/billing_report", report.schema).count()))
    return spark.createDataFrame(summary, "table string, rows long")
