"""Daily billing report: conversation minutes, LLM tokens, conversations and user requests.

Plan (two shuffles of reduced rows, one small join):

    interactions --partial agg--> (session, day) rows --window by session--> span
    usage        --partial agg--> per-session whole-number mean tokens --left join-+
    (session, day) rows + tokens --group by day--> daily figures

A session belongs to every UTC day on which it has an interaction and is billed
its whole duration and tokens on each of them. Session bounds always come from
all interactions, so refreshing only some days never shortens a session at the
edge of the refreshed range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import half_up_div, hundredths_to_double
from parlance.operators.sessions import session_days, session_token_usage, with_session_span

REPORT_COLUMNS = [
    "record_date",
    "total_duration_minutes",
    "token_usage",
    "conversation_count",
    "text_request",
    "duration_average",
    "text_request_average",
]


def billed_session_days(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """(session, day) rows with the session's whole-span minutes (in hundredths) and tokens."""
    span = with_session_span(session_days(interactions))
    tokens = session_token_usage(usage).select("session_code", "token_usage")
    # Per-session tokens are one row per session: a left join that keeps the
    # NULL pseudo-session (its code matches nothing, so its tokens stay NULL).
    return span.join(tokens, "session_code", "left")


def billing_session_days(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Billing drill-down: minutes and tokens billed for each session on each day."""
    rows = billed_session_days(interactions, usage)
    return rows.select(
        "record_date",
        "session_code",
        hundredths_to_double(F.col("minutes_h")).alias("billed_minutes"),
        F.col("token_usage").alias("billed_tokens"),
        F.col("user_requests"),
    )


def daily_from_billed(rows: DataFrame) -> DataFrame:
    """Daily report rows from billed (session, day) rows (``billed_session_days``)."""
    return _daily(rows)


SUM_COLUMNS = ["record_date", "total_h", "token_sum", "token_n", "conversation_count", "requests"]


def daily_sums(rows: DataFrame, *more: Column) -> DataFrame:
    """Additive daily sums of billed (session, day) rows, all exact integers.

    total_h: minutes in hundredths; token_sum and token_n: sum and count of
    non-NULL session tokens; conversation_count: non-NULL sessions; requests:
    user requests. Sums of disjoint sets of sessions add up, which lets
    incremental jobs maintain them by deltas. ``more`` are further aggregates to add.
    """
    return rows.groupBy("record_date").agg(
        F.sum("minutes_h").cast("long").alias("total_h"),
        F.sum(F.col("token_usage").cast("long")).alias("token_sum"),
        F.count("token_usage").alias("token_n"),
        F.count("session_code").alias("conversation_count"),
        F.sum("user_requests").cast("long").alias("requests"),
        *more,
    )


def report_from_sums(sums: DataFrame, *more: Column) -> DataFrame:
    """Daily report rows from ``daily_sums``, and ``more`` columns: NULL tokens and requests when there are none."""
    tokens = F.when(F.col("token_n") > 0, F.col("token_sum"))
    requests = F.when(F.col("requests") > 0, F.col("requests"))
    return sums.select(
        "record_date",
        hundredths_to_double(F.col("total_h")).alias("total_duration_minutes"),
        tokens.cast("double").alias("token_usage"),
        "conversation_count",
        requests.alias("text_request"),
        hundredths_to_double(half_up_div(F.col("total_h"), F.col("conversation_count"))).alias("duration_average"),
        hundredths_to_double(half_up_div(requests * 100, F.col("conversation_count"))).alias("text_request_average"),
        *more,
    )


def _daily(rows: DataFrame) -> DataFrame:
    return report_from_sums(daily_sums(rows))


def billing_report(
    interactions: DataFrame,
    usage: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """One row per UTC day with an interaction; optionally only days in [first_day, last_day].

    The day filter applies after session spans are taken over all interactions.
    """
    rows = billed_session_days(interactions, usage)
    if first_day is not None:
        rows = rows.where(F.col("record_date") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col("record_date") <= F.lit(last_day))
    return _daily(rows)


def monthly_billing_summary(daily: DataFrame) -> DataFrame:
    """Calendar-month totals of the daily billing rows, for invoicing.

    Re-derives exact hundredths from the daily doubles (which hold exactly two
    decimals), so month sums and averages are exact.
    """
    month = daily.select(
        F.trunc("record_date", "month").alias("month_start"),
        F.round(F.col("total_duration_minutes") * 100).cast("long").alias("total_h"),
        "token_usage",
        "conversation_count",
        "text_request",
    )
    agg = month.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_h").alias("total_h"),
        F.sum("token_usage").alias("token_usage"),
        F.sum("conversation_count").alias("session_days"),
        F.sum("text_request").alias("text_request"),
    )
    return agg.select(
        "month_start",
        "days",
        hundredths_to_double(F.col("total_h")).alias("total_duration_minutes"),
        "token_usage",
        "session_days",
        "text_request",
        hundredths_to_double(half_up_div(F.col("total_h"), F.col("session_days"))).alias("duration_average"),
        hundredths_to_double(half_up_div(F.col("text_request") * 100, F.col("session_days"))).alias(
            "text_request_average"
        ),
    )


BILLING_REPORT_SQL = """
WITH days AS (
    SELECT session_code,
           CAST(timezone('UTC', create_date) AS DATE) AS record_date,
           min(create_date) AS first_at, max(create_date) AS last_at,
           count(*) FILTER (WHERE user_sent = 1) AS user_requests
    FROM user_interaction GROUP BY ALL
), span AS (
    SELECT *, (epoch_us(max(last_at) OVER (PARTITION BY session_code)) // 1000000)
            - (epoch_us(min(first_at) OVER (PARTITION BY session_code)) // 1000000) AS secs
    FROM days
), tokens AS (
    SELECT session_code,
           CASE WHEN count(used_tokens) > 0 THEN
               (2 * abs(sum(used_tokens)) + count(used_tokens)) // (2 * count(used_tokens))
               * sign(sum(used_tokens)) END AS tok
    FROM genai_requests_usage GROUP BY session_code
), rows AS (
    SELECT s.*, (2 * abs(secs * 100) + 60) // 120 * sign(secs) AS minutes_h, t.tok
    FROM span s LEFT JOIN tokens t ON s.session_code = t.session_code
), daily AS (
    SELECT record_date, CAST(sum(minutes_h) AS BIGINT) AS total_h, CAST(sum(tok) AS DOUBLE) AS token_usage,
           count(session_code) AS conversation_count,
           CASE WHEN sum(user_requests) > 0 THEN CAST(sum(user_requests) AS BIGINT) END AS text_request
    FROM rows GROUP BY record_date
)
SELECT record_date,
       total_h / 100.0 AS total_duration_minutes,
       token_usage,
       conversation_count,
       text_request,
       CASE WHEN conversation_count > 0 THEN
           ((2 * total_h + conversation_count) // (2 * conversation_count)) / 100.0 END AS duration_average,
       CASE WHEN conversation_count > 0 THEN
           ((2 * text_request * 100 + conversation_count) // (2 * conversation_count)) / 100.0 END
           AS text_request_average
FROM daily
ORDER BY record_date
"""


BILLING_SESSION_DAYS_SQL = """
WITH days AS (
    SELECT session_code, CAST(timezone('UTC', create_date) AS DATE) AS record_date,
           min(create_date) AS first_at, max(create_date) AS last_at,
           count(*) FILTER (WHERE user_sent = 1) AS user_requests
    FROM user_interaction GROUP BY ALL
), span AS (
    SELECT *, (epoch_us(max(last_at) OVER (PARTITION BY session_code)) // 1000000)
            - (epoch_us(min(first_at) OVER (PARTITION BY session_code)) // 1000000) AS secs
    FROM days
), tokens AS (
    SELECT session_code,
           CASE WHEN count(used_tokens) > 0 THEN
               (2 * abs(sum(used_tokens)) + count(used_tokens)) // (2 * count(used_tokens))
               * sign(sum(used_tokens)) END AS tok
    FROM genai_requests_usage GROUP BY session_code
)
SELECT s.record_date, s.session_code, ((2 * secs * 100 + 60) // 120) / 100.0 AS billed_minutes,
       CAST(t.tok AS DOUBLE) AS billed_tokens, s.user_requests
FROM span s LEFT JOIN tokens t ON s.session_code = t.session_code
"""

MONTHLY_BILLING_SUMMARY_SQL = (
    "WITH daily AS (" + BILLING_REPORT_SQL.replace("ORDER BY record_date", "") + """
), m AS (
    SELECT CAST(date_trunc('month', record_date) AS DATE) AS month_start, count(*) AS days,
           CAST(sum(round(total_duration_minutes * 100)) AS BIGINT) AS total_h,
           sum(token_usage) AS token_usage, CAST(sum(conversation_count) AS BIGINT) AS session_days,
           CAST(sum(text_request) AS BIGINT) AS text_request
    FROM daily GROUP BY 1
)
SELECT month_start, days, total_h / 100.0 AS total_duration_minutes, token_usage, session_days, text_request,
       CASE WHEN session_days > 0 THEN ((2 * total_h + session_days) // (2 * session_days)) / 100.0 END
           AS duration_average,
       CASE WHEN session_days > 0 THEN ((2 * text_request * 100 + session_days) // (2 * session_days)) / 100.0 END
           AS text_request_average
FROM m ORDER BY 1
"""
)

SESSION_BOUNDS_SQL = """
SELECT session_code, min(create_date) AS start_at, max(create_date) AS end_at,
       epoch_us(max(create_date)) // 1000000 - epoch_us(min(create_date)) // 1000000 AS duration_seconds,
       ((2 * (epoch_us(max(create_date)) // 1000000 - epoch_us(min(create_date)) // 1000000) * 100 + 60) // 120)
           / 100.0 AS duration_minutes,
       count(*) AS interaction_count,
       count(DISTINCT CAST(timezone('UTC', create_date) AS DATE)) AS day_count
FROM user_interaction GROUP BY session_code
"""

SESSION_TOKEN_USAGE_SQL = """
SELECT session_code, count(*) AS request_count, CAST(sum(used_tokens) AS BIGINT) AS total_tokens,
       CAST(CASE WHEN count(used_tokens) > 0 THEN
           (2 * abs(sum(used_tokens)) + count(used_tokens)) // (2 * count(used_tokens)) * sign(sum(used_tokens))
       END AS DOUBLE) AS token_usage
FROM genai_requests_usage GROUP BY session_code
"""


def session_channels(listed: DataFrame) -> DataFrame:
    """Each listed session's channel uuid, from its latest listing (ties: greatest uuid)."""
    return (
        listed.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(F.max(F.struct("fetched_at", F.coalesce(F.col("channel.uuid"), F.lit("")).alias("uuid"))).alias("k"))
        .select("session_code", F.nullif(F.col("k.uuid"), F.lit("")).alias("channel_uuid"))
    )


def channel_billing_report(interactions: DataFrame, usage: DataFrame, listed: DataFrame) -> DataFrame:
    """Daily billed minutes, tokens, sessions and user requests per bot channel.

    Billing rules as in the daily report; each session is attributed to the channel
    of its latest listing; sessions never listed (and the NULL pseudo-session) fall
    under a NULL channel. Both join sides hold one row per session or per
    (session, day), so no key fans out.
    """
    rows = billed_session_days(interactions, usage).join(session_channels(listed), "session_code", "left")
    agg = rows.groupBy("record_date", "channel_uuid").agg(
        F.sum("minutes_h").alias("total_h"),
        F.sum(F.col("token_usage").cast("long")).alias("token_sum"),
        F.count("token_usage").alias("token_n"),
        F.count("session_code").alias("sessions"),
        F.sum("user_requests").cast("long").alias("user_requests"),
    )
    return agg.select(
        "record_date",
        "channel_uuid",
        "sessions",
        hundredths_to_double(F.col("total_h")).alias("billed_minutes"),
        F.when(F.col("token_n") > 0, F.col("token_sum")).cast("double").alias("token_usage"),
        "user_requests",
    )


def _channel_billing_sql() -> str:
    return f"""
WITH b AS ({BILLING_SESSION_DAYS_SQL}),
ch AS (
    SELECT session_code, nullif(max(struct_pack(f := fetched_at, u := coalesce(channel.uuid, ''))).u, '') AS channel_uuid
    FROM conversation_list WHERE session_code IS NOT NULL GROUP BY 1
)
SELECT b.record_date, ch.channel_uuid, count(b.session_code) AS sessions,
       CAST(sum(round(b.billed_minutes * 100)) AS BIGINT) / 100.0 AS billed_minutes,
       CAST(sum(b.billed_tokens) AS DOUBLE) AS token_usage, CAST(sum(b.user_requests) AS BIGINT) AS user_requests
FROM b LEFT JOIN ch ON b.session_code = ch.session_code
GROUP BY ALL
"""


CHANNEL_BILLING_REPORT_SQL = _channel_billing_sql()
