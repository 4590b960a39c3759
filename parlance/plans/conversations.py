"""Reports over conversation details: intents, no-match rate, NLP responses, missing details.

All of them start from the conversations history batch (the latest usable,
dated fetch per requested session) so they count exactly what the stored
conversations table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import half_up_div, hundredths_to_double
from parlance.operators.details import conversation_messages, parse_pinned, usable


def _user_inputs(conversations: DataFrame) -> DataFrame:
    msgs = conversation_messages(conversations)
    return msgs.where(F.lower(F.col("type")) == F.lit("user_input"))


def intent_daily_counts(conversations: DataFrame) -> DataFrame:
    """Per day and exact intent (NULL its own group): user-input messages and sessions."""
    return _user_inputs(conversations).groupBy("record_date", "intent").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("original_session_code").alias("sessions")
    )


def no_match_rate_daily(conversations: DataFrame) -> DataFrame:
    """Per day: user inputs, those flagged not matched (isNe true), and their share in percent."""
    agg = _user_inputs(conversations).groupBy("record_date").agg(
        F.count(F.lit(1)).alias("user_inputs"), F.count_if(F.col("is_ne")).alias("no_match")
    )
    return agg.select(
        "record_date",
        "user_inputs",
        "no_match",
        hundredths_to_double(half_up_div(F.col("no_match") * 10000, F.col("user_inputs"))).alias("no_match_pct"),
    )


def nlp_response_daily_counts(conversations: DataFrame) -> DataFrame:
    """Per day, response type and name: NLP responses and distinct messages carrying them."""
    responses = conversation_messages(conversations).select(
        "record_date", "message_id", F.explode("nlp_responses").alias("r")
    ).where(F.col("r").isNotNull())
    return responses.groupBy(
        "record_date", F.col("r.response_type").alias("response_type"), F.col("r.response_name").alias("response_name")
    ).agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("message_id").alias("messages"))


def missing_details(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Listed session codes with no usable detail response, to be fetched again."""
    parsed = parse_pinned(details.select("original_session_code", "http_status", "payload"))
    fetched = parsed.where(usable()).select(F.col("original_session_code").alias("session_code")).distinct()
    wanted = listed.where(F.col("session_code").isNotNull()).select("session_code").distinct()
    return wanted.join(fetched, "session_code", "left_anti")


def refetch_queue(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Listed sessions without a usable detail response, with what is known about their attempts.

    One row per such session: attempts (landed fetches, 0 if never fetched), the
    last fetch's time, status and failure reason ('not_fetched' when there was
    none), and when the session was first listed, so the oldest can be fetched first.
    """
    from parlance.operators.details import parse_with_reason

    parsed = parse_with_reason(details.select(
        "fetch_id", "original_session_code", "conversation_started_at", "fetched_at", "http_status", "payload"
    ))
    per_code = parsed.groupBy(F.col("original_session_code").alias("session_code")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("fetched_at", "http_status", "reason"), F.struct("fetched_at", "fetch_id")).alias("last"),
    )
    first_listed = (
        listed.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(F.min("fetched_at").alias("first_listed_at"))
    )
    missing = missing_details(listed, details)
    return (
        missing.join(first_listed, "session_code")
        .join(per_code, "session_code", "left")
        .select(
            "session_code",
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            F.col("last.http_status").alias("last_status"),
            F.coalesce(F.col("last.reason"), F.lit("not_fetched")).alias("last_reason"),
            "first_listed_at",
        )
    )


def _refetch_queue_sql() -> str:
    from parlance.operators.details import PAYLOAD_QUARANTINE_SQL, _PARSED

    return f"""
WITH p AS ({_PARSED}),
q AS ({PAYLOAD_QUARANTINE_SQL}),
usable AS (SELECT DISTINCT original_session_code FROM p WHERE http_status = 200 AND obj AND doc.sessionCode IS NOT NULL),
listed AS (SELECT session_code, min(fetched_at) AS first_listed_at FROM conversation_list
           WHERE session_code IS NOT NULL GROUP BY 1),
fetches AS (
    SELECT p.original_session_code, p.fetched_at, p.http_status, q.reason,
           row_number() OVER (PARTITION BY p.original_session_code ORDER BY p.fetched_at DESC, p.fetch_id DESC) AS rk,
           count(*) OVER (PARTITION BY p.original_session_code) AS attempts
    FROM p LEFT JOIN q ON p.fetch_id = q.fetch_id
)
SELECT l.session_code, coalesce(f.attempts, 0) AS attempts, f.fetched_at AS last_fetched_at,
       f.http_status AS last_status, coalesce(f.reason, 'not_fetched') AS last_reason, l.first_listed_at
FROM listed l
LEFT JOIN fetches f ON f.original_session_code = l.session_code AND f.rk = 1
WHERE l.session_code NOT IN (SELECT original_session_code FROM usable)
"""


REFETCH_QUEUE_SQL = _refetch_queue_sql()
