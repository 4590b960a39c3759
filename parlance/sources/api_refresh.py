"""Refresh the four API history tables from the dashboard API in one run.

1. List conversations and bot messages for the lookback window (day slices,
   fetched in parallel and landed page by page, so a stopped run resumes). Each
   run date has its own landing folder: the whole window is listed anew, and
   records that changed since the last run replace the stored ones.
2. Look up one detail document per listed session, in parallel, and land the
   responses once (each action over an API-backed frame would refetch).
3. Check that every listed session has a landed lookup, usable or not; a lost
   lookup fails the run. Unusable responses are written to a quarantine table
   and listed as missing details, to be fetched again.
4. Build the four history batches (conversations, session tags, answers,
   messages), stage and validate all of them, then refresh each table by range
   replacement. Nothing is written to a history table unless all four batches
   validated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import details as det
from parlance.operators.flatten import answers, session_tags
from parlance.operators.history import batch_days, date_range_replace, snapshot_overwrite
from parlance.plans.conversations import missing_details
from parlance.sources import paged_api

HISTORY_TABLES = ("conversations", "session_tags", "answers", "messages")


def api_history_refresh(
    spark: SparkSession,
    client,
    as_of: dt.date,
    folder: str,
    days: int = 30,
    hours: tuple[int, int] = (0, 23),
    channel: str | None = None,
    policy: paged_api.RetryPolicy = paged_api.RetryPolicy(),
    hours_per_slice: int | None = None,
) -> DataFrame:
    """Run one refresh for the ``days`` before ``as_of``; returns one summary row per history table.

    ``folder`` holds the landing tables, the histories (``<folder>/history/<table>``),
    the quarantine and the missing-detail list. ``hours_per_slice`` cuts each day
    into hour blocks listed by separate tasks (for very busy days).
    """
    landing = f"{folder}/landing/{as_of.isoformat()}"
    slices = paged_api.day_slices(
        spark, as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1), hours, channel, hours_per_slice
    )
    conv_pages = paged_api.paged_scan(spark, client, "conversations", slices, f"{landing}/conversations",
                                      policy=policy)
    msg_pages = paged_api.paged_scan(spark, client, "messages", slices.withColumn("channel", F.lit(None).cast("string")),
                                     f"{landing}/messages", policy=policy)
    listed = paged_api.as_conversation_list(conv_pages)
    messages = paged_api.as_message_list(msg_pages)

    keys = (
        listed.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(F.max("conversation_started_at").alias("conversation_started_at"))
    )
    details_path = f"{landing}/details"
    paged_api.detail_lookup(client, keys, policy=policy).write.mode("overwrite").parquet(details_path)
    details = spark.read.parquet(details_path)
    lost = keys.join(
        details.select(F.col("original_session_code").alias("session_code")).distinct(), "session_code", "left_anti"
    ).count()
    if lost:
        raise RuntimeError(f"{lost} listed sessions have no detail lookup; nothing was refreshed")
    snapshot_overwrite(det.quarantine(details), f"{folder}/payload_quarantine")
    snapshot_overwrite(missing_details(listed, details), f"{folder}/missing_details")

    conversations = det.latest_conversations(details)
    batches = {
        "conversations": conversations,
        "session_tags": session_tags(listed),
        "answers": answers(messages),
        "messages": det.message_rows(conversations),
    }
    staged = {}
    for name, batch in batches.items():
        path = f"{folder}/staged/{name}"
        batch.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.parquet(path)
        batch_days(staged[name])  # validates: raises on an undated row before any table is written
    summary = []
    for name in HISTORY_TABLES:
        bounds = date_range_replace(spark, staged[name], f"{folder}/history/{name}", stage=False)
        summary.append(
            (name, staged[name].count(), bounds.first if bounds else None, bounds.last if bounds else None)
        )
    return spark.createDataFrame(summary, "history_table string, rows long, first_day date, last_day date")
