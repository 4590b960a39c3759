"""Session facts from the interactions and LLM-usage tables.

A session is every row sharing a ``session_code`` that the bot assigned (not a
time gap). Rows with a NULL code form one pseudo-session: it adds minutes and
requests to reports but is never counted as a conversation.

Every step reduces before it shuffles: interactions are first cut down to one row
per (session, day) with partial aggregation on the map side, so a monitoring
session holding a large share of all rows costs one small row per day, and the
session-level window runs over those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import half_up_div, hundredths_to_double, utc_date, whole_seconds


def session_days(interactions: DataFrame) -> DataFrame:
    """One row per (session_code, UTC day) with an interaction.

    Columns: session_code, record_date, first_at, last_at, user_requests (rows with
    user_sent = 1), interactions (all rows).
    """
    return (
        interactions.select(
            "session_code",
            utc_date("create_date").alias("record_date"),
            "create_date",
            "user_sent",
        )
        .groupBy("session_code", "record_date")
        .agg(
            F.min("create_date").alias("first_at"),
            F.max("create_date").alias("last_at"),
            F.count_if(F.col("user_sent") == 1).alias("user_requests"),
            F.count(F.lit(1)).alias("interactions"),
        )
    )


def with_session_span(days: DataFrame) -> DataFrame:
    """Add each session's whole span to its day rows: start_at, end_at, duration_seconds, minutes_h.

    The span covers all the session's days, so a session crossing midnight is billed
    its full duration on each day it touches. ``minutes_h`` is the session's minutes
    in whole hundredths, rounded half-up from whole seconds (endpoints truncated).
    A window (not a self-join) keeps the NULL pseudo-session.
    """
    w = Window.partitionBy("session_code")
    span = (
        days.withColumn("start_at", F.min("first_at").over(w))
        .withColumn("end_at", F.max("last_at").over(w))
        .withColumn("duration_seconds", whole_seconds("end_at") - whole_seconds("start_at"))
    )
    return span.withColumn("minutes_h", half_up_div(F.col("duration_seconds") * 100, F.lit(60)))


def session_token_usage(usage: DataFrame) -> DataFrame:
    """Per session_code of the usage table (NULL codes one row): request_count, total_tokens, token_usage.

    token_usage is the mean of non-NULL used_tokens rounded half-up to a whole
    number, as a double; NULL when the session has no token count.
    """
    agg = usage.groupBy("session_code").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("used_tokens").alias("total_tokens"),
        F.count("used_tokens").alias("_n"),
    )
    return agg.select(
        "session_code",
        "request_count",
        "total_tokens",
        half_up_div(F.col("total_tokens"), F.col("_n")).cast("double").alias("token_usage"),
    )


def session_bounds(interactions: DataFrame) -> DataFrame:
    """Per-session fact table: start_at, end_at, duration_seconds, duration_minutes, interaction_count, day_count."""
    days = session_days(interactions)
    sessions = days.groupBy("session_code").agg(
        F.min("first_at").alias("start_at"),
        F.max("last_at").alias("end_at"),
        F.sum("interactions").alias("interaction_count"),
        F.count(F.lit(1)).alias("day_count"),
    )
    seconds = whole_seconds("end_at") - whole_seconds("start_at")
    return sessions.select(
        "session_code",
        "start_at",
        "end_at",
        seconds.alias("duration_seconds"),
        hundredths_to_double(half_up_div(seconds * 100, F.lit(60))).alias("duration_minutes"),
        "interaction_count",
        "day_count",
    )
