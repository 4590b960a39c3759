"""Daily billing figures beside real use, to explain and correct invoices.

A session is billed in full on every day it touches, tokens are billed as a mean per session, and a
double submit counts as a request. The audit shows how much of each day's figures that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import hundredths_to_double, utc_date
from parlance.plans.billing import BILLING_REPORT_SQL, BILLING_SESSION_DAYS_SQL, billed_session_days, daily_sums, report_from_sums


def repeated_requests(interactions: DataFrame) -> DataFrame:
    """Per UTC day, the user requests that repeat the session, time and text of one with a smaller id."""
    same = interactions.where("user_sent = 1").groupBy("session_code", "create_date", "text").agg(F.count("*").alias("n"))
    return same.where("n > 1").groupBy(utc_date("create_date").alias("record_date")).agg(F.sum(F.col("n") - 1).alias("repeated_requests"))


def billing_audit(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per UTC day with an interaction or LLM usage.

    ``repeated_minutes`` belong to sessions already billed on an earlier day. ``used_tokens`` is what the
    day's requests really used. Billing figures are NULL on days that have usage alone.
    """
    billed = billed_session_days(interactions, usage)
    again = F.when(F.col("record_date") > utc_date("start_at"), F.col("minutes_h"))
    sums = daily_sums(billed, F.coalesce(F.sum(again), F.lit(0)).alias("repeated_h"))
    days = report_from_sums(sums, hundredths_to_double(F.col("repeated_h")).alias("repeated_minutes"))
    used = usage.groupBy(utc_date("create_date").alias("record_date")).agg(F.sum("used_tokens").alias("used_tokens"))
    days = days.join(repeated_requests(interactions), "record_date", "left").fillna(0, ["repeated_requests"])
    return days.join(used, "record_date", "full").select(
        "record_date",
        F.col("total_duration_minutes").alias("billed_minutes"),
        "repeated_minutes",
        F.col("token_usage").alias("billed_tokens"),
        "used_tokens",
        F.col("text_request").alias("billed_requests"),
        "repeated_requests",
    )


# Reference SQL (DuckDB).
BILLING_AUDIT_SQL = f"""
WITH billed AS ({BILLING_REPORT_SQL}), sessions AS ({BILLING_SESSION_DAYS_SQL}), again AS (
    SELECT record_date, sum(CAST(round(billed_minutes * 100) AS BIGINT)) / 100.0 AS repeated_minutes
    FROM (SELECT *, min(record_date) OVER (PARTITION BY session_code) AS first_date FROM sessions)
    WHERE record_date > first_date GROUP BY record_date
), submits AS (
    SELECT CAST(timezone('UTC', create_date) AS DATE) AS record_date,
           row_number() OVER (PARTITION BY session_code, create_date, text ORDER BY id) > 1 AS repeated
    FROM user_interaction WHERE user_sent = 1
), doubled AS (
    SELECT record_date, count(*) AS repeated_requests FROM submits WHERE repeated GROUP BY record_date
), used AS (
    SELECT CAST(timezone('UTC', create_date) AS DATE) AS record_date, CAST(sum(used_tokens) AS BIGINT) AS used_tokens
    FROM genai_requests_usage GROUP BY ALL
)
SELECT record_date, total_duration_minutes AS billed_minutes,
       CASE WHEN total_duration_minutes IS NOT NULL THEN coalesce(repeated_minutes, 0) END AS repeated_minutes,
       token_usage AS billed_tokens, used_tokens, text_request AS billed_requests,
       CASE WHEN total_duration_minutes IS NOT NULL THEN coalesce(repeated_requests, 0) END AS repeated_requests
FROM billed LEFT JOIN again USING (record_date) LEFT JOIN doubled USING (record_date) FULL JOIN used USING (record_date)
"""
