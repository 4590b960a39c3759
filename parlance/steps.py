"""Building blocks of the jobs, each runnable on its own over the landed tables.

Every function takes ``(spark, data_dir)`` and returns the DataFrame one step of
a larger job produces, so a step can be inspected, tested or reused without
running the whole job. Steps whose work the jobs fold into a single aggregate
(the daily parts of the billing and call-flow reports) return that aggregate's
corresponding columns, so they match what the separate step would compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions import half_up_div, hundredths_to_double, iso_record_date
from parlance.functions import percent_label as percent_text
from parlance.operators import details as det
from parlance.operators import flatten
from parlance.operators.history import batch_bounds
from parlance.operators.sessions import session_bounds, session_days
from parlance.plans import billing, call_flow, interactions, listings
from parlance.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _session_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.session_tags(_t(spark, data_dir, "conversation_list"))


# --------------------------------------------------------------------------- scans and projections


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table read by name with its pinned schema (the interactions table)."""
    return _t(spark, data_dir, "user_interaction")


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session code and list start time of every listed conversation, repeats kept: the detail lookup keys."""
    return _t(spark, data_dir, "conversation_list").select("session_code", "conversation_started_at")


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations with the channel struct lifted to top-level columns."""
    listed = _t(spark, data_dir, "conversation_list")
    return listed.select(
        F.col("channel.bot_uuid").alias("bot_uuid"),
        F.col("channel.name").alias("name"),
        F.col("channel.uuid").alias("uuid"),
        *[c for c in listed.columns if c != "channel"],
    )


def column_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions with ``text`` renamed ``text_original`` and columns in the stored order."""
    return _t(spark, data_dir, "user_interaction").withColumnRenamed("text", "text_original")


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations with a valid start date; undated rows dropped."""
    return flatten.dated_rows(_t(spark, data_dir, "conversation_list"), "conversation_started_at")


def since_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session tag rows dated on or after the go-live day."""
    return call_flow.since_date(_session_tag_rows(spark, data_dir), call_flow.GO_LIVE)


def user_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions the user sent (user_sent = 1)."""
    return _t(spark, data_dir, "user_interaction").where(F.col("user_sent") == 1)


def outcome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session tag rows tagged transferred or resolved (exact, case-sensitive)."""
    return call_flow.outcome_tags(_session_tag_rows(spark, data_dir))


def by_design_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session tag rows with a 0/1 flag for by-design tags."""
    rows = _session_tag_rows(spark, data_dir)
    return rows.select("record_date", "session_code", "tag_name", call_flow.by_design_flag(F.col("tag_name")).alias("by_design_flag"))


# --------------------------------------------------------------------------- unnesting


def explode_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations, one row per flow visited."""
    return flatten.explode_flows(_t(spark, data_dir, "conversation_list"))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations, one row per flow visited and tag (flows x tags)."""
    return flatten.explode_tags(flatten.explode_flows(_t(spark, data_dir, "conversation_list")))


def explode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed bot messages, one row per answer name."""
    return flatten.explode_answers(_t(spark, data_dir, "message_list"))


def explode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept conversations, one row per message."""
    return det.explode_messages(det.latest_conversations(_t(spark, data_dir, "conversation_details")))


def explode_nlp_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept conversations, one row per message and NLP response."""
    return det.explode_nlp_responses(
        det.explode_messages(det.latest_conversations(_t(spark, data_dir, "conversation_details")))
    )


# --------------------------------------------------------------------------- joins


def join_session_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (session, day) interaction facts with the session's whole-number mean tokens attached."""
    return billing.billed_session_days(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))


def join_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billing totals with the day's user requests attached (NULL when there are none)."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return report.select("record_date", "total_duration_minutes", "token_usage", "conversation_count", "text_request")


def join_daily_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call volume with outcome counts and reason counts attached."""
    parts = call_flow.daily_funnel_parts(_t(spark, data_dir, "conversation_list"))
    has_outcome = (F.col("agent") + F.col("contained")) > 0
    return parts.select(
        "record_date",
        "calls_offered",
        hundredths_to_double(F.col("minutes_h")).alias("total_duration_minutes"),
        F.when(has_outcome, F.col("agent")).alias("agent_offered"),
        F.when(has_outcome, F.col("contained")).alias("calls_contained"),
        "caller_requested",
        "by_design",
    )


def join_report_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two halves of the call-flow report merged on day and calls offered: the report itself."""
    return call_flow.call_flow_report(_t(spark, data_dir, "conversation_list"))


# --------------------------------------------------------------------------- aggregations


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of the answers batch, as the range a refresh replaces."""
    bounds = batch_bounds(flatten.answers(_t(spark, data_dir, "message_list")))
    row = [(bounds.first, bounds.last)] if bounds else []
    return spark.createDataFrame(row, "first_day date, last_day date")


def daily_text_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """User requests per UTC day (repeats and NULL texts count); days without any are absent."""
    days = session_days(_t(spark, data_dir, "user_interaction"))
    agg = days.groupBy("record_date").agg(F.sum("user_requests").alias("text_request"))
    return agg.where(F.col("text_request") > 0)


def daily_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: billed minutes, tokens and distinct conversations."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return report.select("record_date", "total_duration_minutes", "token_usage", "conversation_count")


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day: calls offered and the sum of per-session minutes."""
    parts = call_flow.daily_funnel_parts(_t(spark, data_dir, "conversation_list"))
    return parts.select("record_date", "calls_offered", hundredths_to_double(F.col("minutes_h")).alias("total_duration_minutes"))


def daily_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day with an outcome tag: sessions transferred and sessions resolved."""
    parts = call_flow.daily_funnel_parts(_t(spark, data_dir, "conversation_list"))
    return parts.where((F.col("agent") + F.col("contained")) > 0).select(
        "record_date", F.col("agent").alias("agent_offered"), F.col("contained").alias("calls_contained")
    )


def daily_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day: by-design (session, tag) pairs and sessions that asked for an agent."""
    parts = call_flow.daily_funnel_parts(_t(spark, data_dir, "conversation_list"))
    return parts.select("record_date", "by_design", "caller_requested")


def dedup_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (start day, session) of the session tags, longest duration kept."""
    return call_flow.dedup_session_day(_session_tag_rows(spark, data_dir))


def dedup_session_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (start day, session, tag name) of the session tags."""
    return call_flow.dedup_session_tag(_session_tag_rows(spark, data_dir))


def order_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing report sorted by day, ascending (one final sort)."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return report.orderBy("record_date")


# --------------------------------------------------------------------------- scalar functions


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction texts with every one-line markup run removed."""
    return interactions.clean_interactions(_t(spark, data_dir, "user_interaction")).select("id", "text_original", "text")


def split_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept conversations with the bot (TEXT) and user (USER_INPUT) message contents split out."""
    conv = det.latest_conversations(_t(spark, data_dir, "conversation_details"))
    return conv.select("original_session_code", "left_channel", "right_channel")


def record_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start text of each listed conversation with the date written in it (NULL unless valid ISO 8601)."""
    return _t(spark, data_dir, "conversation_list").select(
        "conversation_started_at", iso_record_date("conversation_started_at").alias("record_date")
    )


def date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing days formatted as yyyy-MM-dd labels."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return report.select("record_date", F.date_format("record_date", "yyyy-MM-dd").alias("date_label"))


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's duration in whole seconds, endpoints truncated before subtracting."""
    return session_bounds(_t(spark, data_dir, "user_interaction")).select("session_code", "duration_seconds")


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's duration in minutes, half-up to 2 decimals."""
    return session_bounds(_t(spark, data_dir, "user_interaction")).select("session_code", "duration_minutes")


def per_session_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-conversation averages: minutes and requests (billing), handle time (call flow)."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    funnel = call_flow.call_flow_report(_t(spark, data_dir, "conversation_list")).select(
        "record_date", "avg_handle_minutes"
    )
    return report.select("record_date", "duration_average", "text_request_average").join(
        funnel, "record_date", "full_outer"
    )


def abandoned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls offered minus transferred and contained (negative when a call has both tags)."""
    return call_flow.call_flow_report(_t(spark, data_dir, "conversation_list")).select("record_date", "calls_abandoned")


def percent_of_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily abandoned and contained calls as a percentage of calls offered, half-up to 2 decimals."""
    parts = call_flow.daily_funnel_parts(_t(spark, data_dir, "conversation_list"))
    has = (F.col("agent") + F.col("contained")) > 0
    abandoned = F.when(has, F.col("calls_offered") - F.col("agent") - F.col("contained"))
    contained = F.when(has, F.col("contained"))
    return parts.select(
        "record_date",
        hundredths_to_double(half_up_div(abandoned * 10000, F.col("calls_offered"))).alias("abandoned_percent"),
        hundredths_to_double(half_up_div(contained * 10000, F.col("calls_offered"))).alias("contained_percent"),
    )


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same percentages as text with a percent sign ('33.33%'); NULL stays NULL."""
    pct = percent_of_calls(spark, data_dir)
    return pct.select(
        "record_date",
        percent_text(F.round(F.col("abandoned_percent") * 100).cast("long")).alias("abandoned_pct"),
        percent_text(F.round(F.col("contained_percent") * 100).cast("long")).alias("contained_pct"),
    )


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed records rendered as JSON text."""
    return listings.records_as_json(_t(spark, data_dir, "conversation_list"))



# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _reference_sql() -> dict[str, str]:
    from parlance.functions.dates import iso_record_date_sql
    from parlance.functions.text import strip_markup_sql
    from parlance.operators.details import CONVERSATIONS_TABLE_SQL
    from parlance.operators.flatten import ANSWERS_TABLE_SQL, SESSION_TAGS_TABLE_SQL
    from parlance.plans.billing import BILLING_REPORT_SQL, SESSION_BOUNDS_SQL
    from parlance.functions.dates import half_up_div_sql as hu
    from parlance.plans.call_flow import (
        BY_DESIGN_TAGS,
        CALL_FLOW_REPORT_SQL,
        CONTAINED_TAG,
        GO_LIVE,
        TRANSFER_TAG,
        _funnel_sql,
    )

    billing_sql = BILLING_REPORT_SQL.replace("ORDER BY record_date", "")
    funnel = CALL_FLOW_REPORT_SQL.replace("FROM out ORDER BY 1", "FROM out")
    tags = f"({SESSION_TAGS_TABLE_SQL})"
    listed_dated = (
        f"(SELECT *, {iso_record_date_sql('conversation_started_at')} AS record_date FROM conversation_list)"
    )
    by_design = ", ".join(f"'{t}'" for t in BY_DESIGN_TAGS)
    return {
        "table_scan": "SELECT * FROM user_interaction",
        "session_keys": "SELECT session_code, conversation_started_at FROM conversation_list",
        "struct_flatten": (
            "SELECT channel.bot_uuid AS bot_uuid, channel.name AS name, channel.uuid AS uuid, session_code, "
            "conversation_started_at, duration_in_seconds, flows_travelled, flows_travelled_names, satisfaction, "
            "user_message, user_messages, tags, fetched_at FROM conversation_list"
        ),
        "column_reshape": (
            "SELECT id, session_code, create_date, user_sent, text AS text_original FROM user_interaction"
        ),
        "dated_rows": f"SELECT * FROM {listed_dated} WHERE record_date IS NOT NULL",
        "since_date": f"SELECT * FROM {tags} WHERE record_date >= DATE '{GO_LIVE.isoformat()}'",
        "user_turns": "SELECT * FROM user_interaction WHERE user_sent = 1",
        "outcome_tags": f"SELECT * FROM {tags} WHERE tag_name IN ('{TRANSFER_TAG}', '{CONTAINED_TAG}')",
        "by_design_flag": (
            f"SELECT record_date, session_code, tag_name, CASE WHEN tag_name IN ({by_design}) THEN 1 ELSE 0 END "
            f"AS by_design_flag FROM {tags}"
        ),
        "explode_answers": (
            "SELECT message_id, session_code, delivered_at, channel_uuid, type, content, fetched_at, "
            "unnest(CASE WHEN len(answer_names) > 0 THEN answer_names ELSE [NULL] END) AS answer_name "
            "FROM message_list"
        ),
        "explode_flows": (
            "SELECT session_code, conversation_started_at, channel, duration_in_seconds, flows_travelled, "
            "satisfaction, user_message, user_messages, tags, fetched_at, "
            "unnest(CASE WHEN len(flows_travelled_names) > 0 THEN flows_travelled_names ELSE [NULL] END) "
            "AS flows_travelled_name FROM conversation_list"
        ),
        "dedup_session_day": (
            f"SELECT record_date, session_code, max(duration_in_seconds) AS duration_in_seconds FROM {tags} "
            "GROUP BY ALL"
        ),
        "dedup_session_tag": f"SELECT DISTINCT record_date, session_code, tag_name FROM {tags}",
        "daily_text_requests": (
            "SELECT CAST(timezone('UTC', create_date) AS DATE) AS record_date, count(*) AS text_request "
            "FROM user_interaction WHERE user_sent = 1 GROUP BY 1"
        ),
        "daily_usage_totals": (
            f"SELECT record_date, total_duration_minutes, token_usage, conversation_count FROM ({billing_sql})"
        ),
        "join_daily_requests": (
            "SELECT record_date, total_duration_minutes, token_usage, conversation_count, text_request "
            f"FROM ({billing_sql})"
        ),
        "order_by_day": BILLING_REPORT_SQL,
        "date_label": f"SELECT record_date, strftime(record_date, '%Y-%m-%d') AS date_label FROM ({billing_sql})",
        "join_report_parts": CALL_FLOW_REPORT_SQL,
        "abandoned_calls": f"SELECT record_date, calls_abandoned FROM ({funnel})",
        "daily_outcome_counts": (
            f"SELECT record_date, agent_offered, calls_contained FROM ({funnel}) WHERE agent_offered IS NOT NULL"
        ),
        "daily_reason_counts": f"SELECT record_date, by_design, caller_requested FROM ({funnel})",
        "percent_label": f"SELECT record_date, abandoned_pct, contained_pct FROM ({funnel})",
        "duration_seconds": f"SELECT session_code, duration_seconds FROM ({SESSION_BOUNDS_SQL})",
        "duration_minutes": f"SELECT session_code, duration_minutes FROM ({SESSION_BOUNDS_SQL})",
        "strip_markup": f"SELECT id, text AS text_original, {strip_markup_sql('text')} AS text FROM user_interaction",
        "record_date": (
            f"SELECT conversation_started_at, {iso_record_date_sql('conversation_started_at')} AS record_date "
            "FROM conversation_list"
        ),
        "split_channels": (
            f"SELECT original_session_code, left_channel, right_channel FROM ({CONVERSATIONS_TABLE_SQL})"
        ),
        "date_bounds": f"SELECT min(record_date) AS first_day, max(record_date) AS last_day FROM ({ANSWERS_TABLE_SQL})",
        "explode_tags": (
            "SELECT *, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag FROM ("
            "SELECT session_code, conversation_started_at, channel, duration_in_seconds, flows_travelled, "
            "satisfaction, user_message, user_messages, tags, fetched_at, "
            "unnest(CASE WHEN len(flows_travelled_names) > 0 THEN flows_travelled_names ELSE [NULL] END) "
            "AS flows_travelled_name FROM conversation_list)"
        ),
        "daily_call_volume": _funnel_sql(
            "record_date", "record_date",
            "SELECT k AS record_date, offered AS calls_offered, mh / 100.0 AS total_duration_minutes FROM out",
        ),
        "join_daily_tag_counts": _funnel_sql(
            "record_date", "record_date",
            "SELECT k AS record_date, offered AS calls_offered, mh / 100.0 AS total_duration_minutes, "
            "agent AS agent_offered, contained AS calls_contained, rr AS caller_requested, bb AS by_design FROM out",
        ),
        "percent_of_calls": _funnel_sql(
            "record_date", "record_date",
            f"SELECT k AS record_date, {hu('(offered - agent - contained) * 10000', 'offered')} / 100.0 "
            f"AS abandoned_percent, {hu('contained * 10000', 'offered')} / 100.0 AS contained_percent FROM out",
        ),
        "per_session_average": (
            f"SELECT coalesce(b.record_date, f.record_date) AS record_date, b.duration_average, "
            f"b.text_request_average, f.avg_handle_minutes FROM ({billing_sql}) b "
            f"FULL OUTER JOIN ({funnel}) f ON b.record_date = f.record_date"
        ),
    }


STEP_SQL = _reference_sql()
