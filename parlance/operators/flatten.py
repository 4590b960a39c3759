"""Flattening of nested API records into the history tables' row grains.

All unnesting is outer: a NULL or empty array yields one row with a NULL
element, so a record is never lost by flattening. Explodes run inside the scan
stage (no shuffle), after undated rows have been dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import iso_record_date

SESSION_TAG_COLUMNS = [
    "bot_uuid",
    "name",
    "uuid",
    "conversation_started_at",
    "duration_in_seconds",
    "flows_travelled",
    "satisfaction",
    "session_code",
    "user_message",
    "tags",
    "user_messages",
    "flows_travelled_name",
    "tag",
    "tag_name",
    "tag_uuid",
    "record_date",
]

ANSWER_COLUMNS = [
    "message_id",
    "session_code",
    "delivered_at",
    "channel_uuid",
    "type",
    "content",
    "fetched_at",
    "answer_name",
    "record_date",
]


def explode_flows(listed: DataFrame) -> DataFrame:
    """One row per flow visited (``flows_travelled_name``); NULL or empty arrays give one NULL row.

    The flow array itself is dropped, as the session tags table does not keep it.
    """
    return listed.withColumn("flows_travelled_name", F.explode_outer("flows_travelled_names")).drop(
        "flows_travelled_names"
    )


def explode_tags(rows: DataFrame) -> DataFrame:
    """One row per tag (``tag``) on top of the given rows, keeping the ``tags`` array; outer."""
    return rows.withColumn("tag", F.explode_outer("tags"))


def explode_answers(messages: DataFrame) -> DataFrame:
    """One row per answer name (``answer_name``) of each message; outer; the array is dropped."""
    return messages.withColumn("answer_name", F.explode_outer("answer_names")).drop("answer_names")


def dated_rows(rows: DataFrame, stamp: str, date_col: str = "record_date") -> DataFrame:
    """Rows with ``date_col`` set to the date written in ``stamp``; undated rows dropped."""
    return rows.withColumn(date_col, iso_record_date(stamp)).where(F.col(date_col).isNotNull())


def session_tags(listed: DataFrame) -> DataFrame:
    """One row per listed conversation x flow visited x tag; undated rows dropped.

    Nothing is deduplicated and tag names are not normalised: a session has
    max(1, flows) x max(1, tags) rows per listing, so consumers count distinct
    sessions rather than rows.
    """
    tagged = explode_tags(explode_flows(dated_rows(listed, "conversation_started_at")))
    return tagged.select(
        F.col("channel.bot_uuid").alias("bot_uuid"),
        F.col("channel.name").alias("name"),
        F.col("channel.uuid").alias("uuid"),
        "conversation_started_at",
        "duration_in_seconds",
        "flows_travelled",
        "satisfaction",
        "session_code",
        "user_message",
        "tags",
        "user_messages",
        "flows_travelled_name",
        "tag",
        F.col("tag.name").alias("tag_name"),
        F.col("tag.uuid").alias("tag_uuid"),
        "record_date",
    )


def answers(messages: DataFrame) -> DataFrame:
    """One row per listed bot message x answer name used; undated rows dropped."""
    return explode_answers(dated_rows(messages, "delivered_at")).select(*ANSWER_COLUMNS)


def _flatten_sql() -> tuple[str, str]:
    from parlance.functions.dates import iso_record_date_sql

    session_tags_sql = f"""
WITH d AS (
    SELECT *, {iso_record_date_sql('conversation_started_at')} AS record_date FROM conversation_list
), f AS (
    SELECT *, unnest(CASE WHEN len(flows_travelled_names) > 0 THEN flows_travelled_names ELSE [NULL] END)
           AS flows_travelled_name
    FROM d WHERE record_date IS NOT NULL
), t AS (
    SELECT *, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag FROM f
)
SELECT channel.bot_uuid AS bot_uuid, channel.name AS name, channel.uuid AS uuid, conversation_started_at,
       duration_in_seconds, flows_travelled, satisfaction, session_code, user_message, tags, user_messages,
       flows_travelled_name, tag, tag.name AS tag_name, tag.uuid AS tag_uuid, record_date
FROM t
"""
    answers_sql = f"""
WITH d AS (
    SELECT *, {iso_record_date_sql('delivered_at')} AS record_date FROM message_list
)
SELECT message_id, session_code, delivered_at, channel_uuid, type, content, fetched_at,
       unnest(CASE WHEN len(answer_names) > 0 THEN answer_names ELSE [NULL] END) AS answer_name, record_date
FROM d WHERE record_date IS NOT NULL
"""
    return session_tags_sql, answers_sql


# Reference SQL (DuckDB) for the two flattened histories.
SESSION_TAGS_TABLE_SQL, ANSWERS_TABLE_SQL = _flatten_sql()
