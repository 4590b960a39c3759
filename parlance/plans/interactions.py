"""Reports over the bot database tables: interactions, LLM usage and tag uses.

The interactions table is the largest input, and one monitoring session holds a
large share of it. Nothing here partitions work by session alone: ordered
per-session logic runs inside (session, hour) buckets and stitches the bucket
edges with a small second pass, and per-session picks use partially-aggregated
``min`` over structs instead of sorting whole sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import normalise_request, strip_markup, trim_white_space, utc_date

INTERACTION_COLUMNS = ["id", "session_code", "create_date", "user_sent", "text_original", "text"]

_MICROS_PER_HOUR = 3_600_000_000


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Every interaction with ``text`` renamed ``text_original`` and a markup-free ``text`` added."""
    return interactions.select(
        "id",
        "session_code",
        "create_date",
        "user_sent",
        F.col("text").alias("text_original"),
        strip_markup("text").alias("text"),
    )


def token_usage_orphans(usage: DataFrame, interactions: DataFrame) -> DataFrame:
    """LLM usage that billing ignores: sessions (NULL included) with no interaction at all."""
    per_session = usage.groupBy("session_code").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("used_tokens").alias("total_tokens"),
        F.min("create_date").alias("first_at"),
        F.max("create_date").alias("last_at"),
    )
    known = interactions.where(F.col("session_code").isNotNull()).select("session_code").distinct()
    # A NULL code never equals a known code, so the anti-join keeps the NULL row.
    return per_session.join(known, "session_code", "left_anti")


def first_user_request(interactions: DataFrame) -> DataFrame:
    """Earliest non-blank user utterance of every session (ties by smallest id)."""
    cleaned = trim_white_space(strip_markup("text"))
    candidates = interactions.where(
        F.col("session_code").isNotNull() & (F.col("user_sent") == 1) & F.col("text").isNotNull()
    ).select("session_code", "create_date", "id", cleaned.alias("request_text"))
    first = (
        candidates.where(F.col("request_text") != "")
        .groupBy("session_code")
        .agg(F.min(F.struct("create_date", "id", "request_text")).alias("f"))
    )
    return first.select("session_code", "f.id", "f.create_date", "f.request_text")


def conversation_transcripts(interactions: DataFrame) -> DataFrame:
    """One ordered transcript per (session, UTC day): cleaned turns plus turn counts and bounds."""
    rows = interactions.where(F.col("session_code").isNotNull()).select(
        "session_code",
        utc_date("create_date").alias("record_date"),
        "create_date",
        "id",
        "user_sent",
        strip_markup("text").alias("text"),
    )
    turn = F.when(F.col("text").isNotNull(), F.struct("create_date", "id", "user_sent", "text"))
    agg = rows.groupBy("session_code", "record_date").agg(
        F.min("create_date").alias("first_at"),
        F.max("create_date").alias("last_at"),
        F.count_if(F.col("user_sent") == 1).alias("user_turns"),
        F.count_if(F.col("user_sent") == 0).alias("bot_turns"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
    )
    return agg.select(
        "session_code",
        "record_date",
        "first_at",
        "last_at",
        "user_turns",
        "bot_turns",
        F.transform(
            "turns", lambda t: F.struct(t["create_date"].alias("create_date"), t["user_sent"].alias("user_sent"), t["text"].alias("text"))
        ).alias("turns"),
    )


def bot_responses(interactions: DataFrame) -> DataFrame:
    """Every user turn answered by the bot's next row: (record_date of the user turn, response micros).

    Rows are ordered by (create_date, id) within a session. The ordering runs in
    (session, hour) buckets; the last row of each bucket is paired with the first
    row of the session's next non-empty bucket in a second, small window over one
    summary row per bucket.
    """
    rows = interactions.where(F.col("session_code").isNotNull()).select(
        "session_code",
        "create_date",
        "id",
        "user_sent",
        F.floor(F.unix_micros("create_date") / F.lit(_MICROS_PER_HOUR)).alias("bucket"),
    )
    w = Window.partitionBy("session_code", "bucket").orderBy("create_date", "id")
    paired = rows.select(
        "create_date",
        "user_sent",
        F.lead("user_sent").over(w).alias("next_sent"),
        F.lead("create_date").over(w).alias("next_at"),
    )
    inner = paired.where((F.col("user_sent") == 1) & (F.col("next_sent") == 0)).select(
        utc_date("create_date").alias("record_date"),
        (F.unix_micros("next_at") - F.unix_micros("create_date")).alias("micros"),
    )
    edges = rows.groupBy("session_code", "bucket").agg(
        F.min(F.struct("create_date", "id", "user_sent")).alias("first"),
        F.max(F.struct("create_date", "id", "user_sent")).alias("last"),
    )
    wb = Window.partitionBy("session_code").orderBy("bucket")
    stitched = edges.select("last", F.lead("first").over(wb).alias("next"))
    across = stitched.where((F.col("last.user_sent") == 1) & (F.col("next.user_sent") == 0)).select(
        utc_date("last.create_date").alias("record_date"),
        (F.unix_micros("next.create_date") - F.unix_micros("last.create_date")).alias("micros"),
    )
    return inner.unionByName(across)


def bot_response_time_daily(interactions: DataFrame) -> DataFrame:
    """Per day: answered user turns, mean and max bot response time in seconds."""
    agg = bot_responses(interactions).groupBy("record_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("micros").alias("total"),
        F.max("micros").alias("longest"),
    )
    return agg.select(
        "record_date",
        "responses",
        (F.col("total").cast("double") / (F.col("responses").cast("double") * F.lit(1e6))).alias(
            "avg_response_seconds"
        ),
        (F.col("longest").cast("double") / F.lit(1e6)).alias("max_response_seconds"),
    )


def user_request_texts(interactions: DataFrame) -> DataFrame:
    """Normalised user requests (record_date, request_text); blank requests have a NULL text.

    Callers drop the NULL texts after grouping: filtering here would make Spark
    evaluate the normalisation twice (once in the pushed-down filter).
    """
    return interactions.where((F.col("user_sent") == 1) & F.col("text").isNotNull()).select(
        utc_date("create_date").alias("record_date"), normalise_request("text").alias("request_text")
    )


def top_user_requests(interactions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent normalised user requests per day (ties by text, code-point order).

    The rank filter lets Spark keep only the top rows per day within each task
    before the shuffle (window group limit), so the shuffle is bounded by
    ``top`` rows per day per task.
    """
    counts = (
        user_request_texts(interactions)
        .groupBy("record_date", "request_text")
        .agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("request_text").isNotNull())
    )
    w = Window.partitionBy("record_date").orderBy(F.col("requests").desc(), F.col("request_text").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("record_date", "rank", "request_text", "requests")


def request_text_counts(interactions: DataFrame) -> DataFrame:
    """Whole-table count of each normalised user request."""
    return (
        user_request_texts(interactions)
        .groupBy("request_text")
        .agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("request_text").isNotNull())
    )


def frequent_user_texts(counts: DataFrame, total: int, share: float = 0.001) -> DataFrame:
    """Requests making up at least ``share`` of all ``total`` user requests, with their counts.

    ``counts`` is ``request_text_counts``; counts are exact, which is within any
    heavy-hitter error bound.
    """
    return counts.where(F.col("requests") >= F.lit(share * total)).select(
        "request_text", F.col("requests").cast("double").alias("estimated_requests")
    )


def tag_use_daily_counts(tag_use: DataFrame, tags: DataFrame) -> DataFrame:
    """Daily uses and distinct sessions per tag id, named from the tag catalog.

    Uses are first reduced to one row per (day, tag_id, session); the catalog join
    happens after the daily reduction, on one row per (day, tag).
    """
    per_day = (
        tag_use.select(utc_date("create_date").alias("record_date"), "tag_id", "session_code")
        .groupBy("record_date", "tag_id")
        .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("session_code").alias("sessions"))
    )
    names = tags.groupBy(F.col("id").alias("tag_id")).agg(F.min("name").alias("tag_name"))
    return per_day.join(names, "tag_id", "left").select("record_date", "tag_id", "tag_name", "uses", "sessions")


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _sql() -> dict[str, str]:
    from parlance.functions.text import normalise_request_sql, strip_markup_sql, trim_white_space_sql

    utc_day = "CAST(timezone('UTC', create_date) AS DATE)"
    out = {}
    out["interactions"] = f"""
SELECT id, session_code, create_date, user_sent, text AS text_original, {strip_markup_sql('text')} AS text
FROM user_interaction
"""
    out["orphans"] = """
SELECT session_code, count(*) AS request_count, CAST(sum(used_tokens) AS BIGINT) AS total_tokens,
       min(create_date) AS first_at, max(create_date) AS last_at
FROM genai_requests_usage u
WHERE session_code IS NULL OR NOT EXISTS (SELECT 1 FROM user_interaction i WHERE i.session_code = u.session_code)
GROUP BY session_code
"""
    out["first"] = f"""
WITH c AS (
    SELECT session_code, id, create_date, {trim_white_space_sql(strip_markup_sql('text'))} AS request_text
    FROM user_interaction WHERE session_code IS NOT NULL AND user_sent = 1 AND text IS NOT NULL
)
SELECT session_code, id, create_date, request_text FROM (
    SELECT *, row_number() OVER (PARTITION BY session_code ORDER BY create_date, id) AS rk
    FROM c WHERE request_text <> '')
WHERE rk = 1
"""
    out["transcripts"] = f"""
SELECT session_code, {utc_day} AS record_date, min(create_date) AS first_at, max(create_date) AS last_at,
       count(*) FILTER (WHERE user_sent = 1) AS user_turns, count(*) FILTER (WHERE user_sent = 0) AS bot_turns,
       coalesce(list(struct_pack(create_date := create_date, user_sent := user_sent,
                                 text := {strip_markup_sql('text')}) ORDER BY create_date, id)
                FILTER (WHERE text IS NOT NULL), []) AS turns
FROM user_interaction WHERE session_code IS NOT NULL GROUP BY ALL
"""
    out["response"] = """
WITH o AS (
    SELECT create_date, user_sent,
           lead(user_sent) OVER (PARTITION BY session_code ORDER BY create_date, id) AS ns,
           lead(create_date) OVER (PARTITION BY session_code ORDER BY create_date, id) AS na
    FROM user_interaction WHERE session_code IS NOT NULL
), r AS (
    SELECT CAST(timezone('UTC', create_date) AS DATE) AS record_date, epoch_us(na) - epoch_us(create_date) AS us
    FROM o WHERE user_sent = 1 AND ns = 0
)
SELECT record_date, count(*) AS responses, CAST(sum(us) AS DOUBLE) / (count(*) * 1e6) AS avg_response_seconds,
       max(us) / 1e6 AS max_response_seconds
FROM r GROUP BY 1
"""
    out["top"] = f"""
WITH t AS (
    SELECT {utc_day} AS record_date, {normalise_request_sql('text')} AS request_text
    FROM user_interaction WHERE user_sent = 1 AND text IS NOT NULL
), c AS (SELECT record_date, request_text, count(*) AS requests FROM t WHERE request_text IS NOT NULL GROUP BY ALL)
SELECT record_date, CAST(rk AS INTEGER) AS rank, request_text, requests FROM (
    SELECT *, row_number() OVER (PARTITION BY record_date ORDER BY requests DESC, request_text) AS rk FROM c)
WHERE rk <= 10
"""
    out["tag_use"] = f"""
WITH d AS (
    SELECT {utc_day} AS record_date, tag_id, count(*) AS uses, count(DISTINCT session_code) AS sessions
    FROM tag_use GROUP BY ALL
)
SELECT d.record_date, d.tag_id, t.name AS tag_name, d.uses, d.sessions
FROM d LEFT JOIN tag t ON t.id = d.tag_id
"""
    return out


_REFERENCE = _sql()
INTERACTIONS_TABLE_SQL = _REFERENCE["interactions"]
TOKEN_USAGE_ORPHANS_SQL = _REFERENCE["orphans"]
FIRST_USER_REQUEST_SQL = _REFERENCE["first"]
CONVERSATION_TRANSCRIPTS_SQL = _REFERENCE["transcripts"]
BOT_RESPONSE_TIME_DAILY_SQL = _REFERENCE["response"]
TOP_USER_REQUESTS_SQL = _REFERENCE["top"]
TAG_USE_DAILY_COUNTS_SQL = _REFERENCE["tag_use"]
