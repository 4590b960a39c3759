"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the landed tables (``<name>.parquet``). Jobs
that maintain a stored table write it under the session's shared checkpoint
directory (see ``parlance.store``) and return the stored table as read back,
so the returned rows are exactly what later runs and readers see. Backfills and streams
that were stopped continue where they were when they are run again over the same folder.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions import iso_record_date
from parlance.operators import details as det
from parlance.operators.flatten import ANSWER_COLUMNS, SESSION_TAG_COLUMNS, answers, session_tags
from parlance.operators.history import completed_steps, date_range_replace, mark_step_done, read_history, snapshot_overwrite
from parlance.operators.sessions import session_bounds as _session_bounds
from parlance.operators.sessions import session_token_usage as _session_token_usage
from parlance.plans import answer_loops, billing, call_flow, capacity, conversations, interactions, listings, llm_costs
from parlance.plans import source_checks, suggestions, trends
from parlance.plans.billing_audit import billing_audit as _billing_audit
from parlance.plans.conversation_facts import conversation_facts as _conversation_facts
from parlance.sources.tables import read_table
from parlance.store import job_folder

# Run date of the API refresh window in the business time zone.
REFRESH_AS_OF = dt.date(2024, 3, 15)
# Landings from this day on are treated as the newer batch when replaying history.
REPLAY_CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _source_key(data_dir: str) -> str:
    """A short name for a source folder."""
    return f"{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


@contextmanager
def _resumable(spark: SparkSession, job: str, data_dir: str) -> Iterator[str]:
    """The folder of the job's unfinished run over ``data_dir``, or of a new run if the last one finished."""
    runs = job_folder(spark, job, _source_key(data_dir))
    finished = len(completed_steps(spark, f"{runs}/finished"))
    yield f"{runs}/{finished}"
    mark_step_done(spark, f"{runs}/finished", str(finished))


def _refresh(spark: SparkSession, job: str, batch: DataFrame, columns: list[str], stage: bool = True) -> DataFrame:
    return _refresh_at(spark, f"{job_folder(spark, job)}/{job}", batch, columns, stage)


def _refresh_at(spark: SparkSession, path: str, batch: DataFrame, columns: list[str], stage: bool) -> DataFrame:
    """The new table at ``path`` after its first batch; an empty one writes nothing and gives no rows."""
    if date_range_replace(spark, batch, path, stage=stage) is None:
        return batch.select(*columns).limit(0)
    return read_history(spark, path).select(*columns)


def _snapshot(spark: SparkSession, job: str, source: DataFrame) -> DataFrame:
    path = f"{job_folder(spark, job)}/{job}"
    snapshot_overwrite(source, path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- billing


def billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billing figures, written to a day-partitioned report table by range replacement."""
    report = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return _refresh(spark, "billing_report", report, billing.REPORT_COLUMNS)


def billing_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and tokens billed per session per day: the rows the daily totals add up."""
    return billing.billing_session_days(
        _t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage")
    )


def monthly_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billing totals rolled up from the daily billing figures."""
    daily = billing.billing_report(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))
    return billing.monthly_billing_summary(daily)


def channel_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billed minutes, tokens, sessions and user requests per bot channel."""
    return billing.channel_billing_report(
        _t(spark, data_dir, "user_interaction"),
        _t(spark, data_dir, "genai_requests_usage"),
        _t(spark, data_dir, "conversation_list"),
    )


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session first and last time, duration, interaction count and days touched."""
    return _session_bounds(_t(spark, data_dir, "user_interaction"))


def session_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session LLM request count, total tokens and billed whole-number mean."""
    return _session_token_usage(_t(spark, data_dir, "genai_requests_usage"))


def token_usage_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """LLM usage whose session has no interaction, which billing ignores."""
    return interactions.token_usage_orphans(
        _t(spark, data_dir, "genai_requests_usage"), _t(spark, data_dir, "user_interaction")
    )


def billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's billing figures beside real use: minutes billed again, tokens used, requests submitted twice."""
    return _billing_audit(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"))


# --------------------------------------------------------------------------- call flow


def call_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily IVR funnel from the go-live day, written to a day-partitioned report table."""
    report = call_flow.call_flow_report(_t(spark, data_dir, "conversation_list"))
    return _refresh(spark, "call_flow_report", report, call_flow.REPORT_COLUMNS)


def weekly_call_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly roll-up of the IVR funnel."""
    return call_flow.weekly_call_flow_report(_t(spark, data_dir, "conversation_list"))


def abandoned_call_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned calls per start day by the last flow visited, to see where callers give up."""
    return call_flow.abandoned_call_flows(_t(spark, data_dir, "conversation_list"))


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and start day, the outcome flags behind the funnel."""
    return call_flow.session_outcomes(_t(spark, data_dir, "conversation_list"))


def weekly_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly IVR funnel split by bot channel."""
    return call_flow.weekly_channel_funnel(_t(spark, data_dir, "conversation_list"))


def call_flow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily IVR funnel as it stood after every day on which further listings landed."""
    return call_flow.call_flow_revisions(_t(spark, data_dir, "conversation_list"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most conversations that ran at once, per start day and bot channel."""
    return capacity.peak_concurrent_sessions(_t(spark, data_dir, "conversation_list"))


def trending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that turn up in more conversations than the week before lets expect, per day."""
    return trends.trending_requests(_t(spark, data_dir, "user_interaction"))


# --------------------------------------------------------------------------- across sources


def bot_answer_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the bot repeated the same reply, how often, and whether an agent took over."""
    return answer_loops.bot_answer_loops(_t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "conversation_list"))


def llm_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily LLM cost per model in US dollars, at the price valid when each request was made."""
    return llm_costs.llm_cost_report(
        _t(spark, data_dir, "genai_requests_usage"),
        _t(spark, data_dir, "genai_request_model"),
        _t(spark, data_dir, "genai_model_price"),
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed conversation listing has all its pages and sessions."""
    return source_checks.listing_completeness(
        _t(spark, data_dir, "conversation_list_request"), _t(spark, data_dir, "conversation_list")
    )


def tag_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, the sessions that carry it by the API, by the database and by both."""
    return source_checks.tag_source_reconciliation(
        _t(spark, data_dir, "conversation_list"), _t(spark, data_dir, "tag_use"), _t(spark, data_dir, "tag")
    )


def conversation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per conversation from the API's and the database's view of it."""
    return _conversation_facts(
        _t(spark, data_dir, "conversation_list"),
        det.latest_conversations(_t(spark, data_dir, "conversation_details")),
        _t(spark, data_dir, "user_interaction"),
        _t(spark, data_dir, "genai_requests_usage"),
    )


def unmatched_request_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intents to suggest for requests that the bot did not match."""
    return suggestions.unmatched_request_suggestions(det.latest_conversations(_t(spark, data_dir, "conversation_details")))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the eight stored tables and two reports as named tables; a further run finds the same ones again.

    The database is named after ``data_dir``, so that every source folder has tables of its own.
    """
    from parlance.operators.catalog import create_database
    from parlance.plans.catalog_tables import catalog_refresh as refresh

    database = f"parlance_{_source_key(data_dir)}"
    create_database(spark, database, job_folder(spark, "catalog_refresh"))
    names = ["conversation_list", "conversation_details", "message_list", "user_interaction", "genai_requests_usage", "tag", "tag_use"]
    return refresh(spark, {name: _t(spark, data_dir, name) for name in names}, database)


# --------------------------------------------------------------------------- API histories


def session_tags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations flattened per flow and tag, refreshed into the session tags history."""
    return _refresh(spark, "session_tags_table", session_tags(_t(spark, data_dir, "conversation_list")), SESSION_TAG_COLUMNS, stage=False)


def answers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed bot messages flattened per answer name, refreshed into the answers history."""
    return _refresh(spark, "answers_table", answers(_t(spark, data_dir, "message_list")), ANSWER_COLUMNS, stage=False)


def conversations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable dated detail per session, refreshed into the conversations history.

    Fetches that cannot become conversations are written to a quarantine table
    beside it in the same run.
    """
    raw = _t(spark, data_dir, "conversation_details")
    folder = job_folder(spark, "conversations_table")
    # Parse every body once; the quarantine and the batch both read the staged parse.
    det.parse_with_reason(raw).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    quarantined = parsed.where(F.col("reason").isNotNull()).select(*det.QUARANTINE_COLUMNS)
    snapshot_overwrite(quarantined, f"{folder}/payload_quarantine")
    batch = det.latest_from_parsed(parsed)
    return _refresh_at(spark, f"{folder}/conversations", batch, det.CONVERSATION_COLUMNS, stage=False)


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept conversations flattened per message and NLP response, refreshed into the messages history."""
    batch = det.message_rows(det.latest_conversations(_t(spark, data_dir, "conversation_details")))
    return _refresh(spark, "messages_table", batch, det.MESSAGE_ROW_COLUMNS)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail responses that cannot become conversations, with the reason, in their own table."""
    return _snapshot(spark, "payload_quarantine", det.quarantine(_t(spark, data_dir, "conversation_details")))


def json_parse_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail response parsed with the pinned conversations schema, raw body kept."""
    parsed = det.parse_pinned(_t(spark, data_dir, "conversation_details"))
    return parsed.select("fetch_id", "session_code", "channel", "messages", "raw_api_response")


def payload_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in usable detail bodies that the pinned schema does not hold."""
    return det.extra_payload_fields(_t(spark, data_dir, "conversation_details"))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sessions without a usable detail response."""
    return conversations.missing_details(_t(spark, data_dir, "conversation_list"), _t(spark, data_dir, "conversation_details"))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sessions still lacking a usable detail response, with their attempts and last failure."""
    return conversations.refetch_queue(_t(spark, data_dir, "conversation_list"), _t(spark, data_dir, "conversation_details"))


def intent_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily user-input messages and sessions per recognised intent."""
    return conversations.intent_daily_counts(det.latest_conversations(_t(spark, data_dir, "conversation_details")))


def no_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of user inputs flagged as not matched."""
    return conversations.no_match_rate_daily(det.latest_conversations(_t(spark, data_dir, "conversation_details")))


def nlp_response_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NLP responses by type and name."""
    return conversations.nlp_response_daily_counts(det.latest_conversations(_t(spark, data_dir, "conversation_details")))


# --------------------------------------------------------------------------- listed conversations


def answer_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily uses, messages and sessions per bot answer from the message list."""
    return listings.answer_daily_counts(_t(spark, data_dir, "message_list"))


def answer_containment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bot answer, the share of sessions using it that the bot contained."""
    return listings.answer_containment_rate(_t(spark, data_dir, "message_list"), _t(spark, data_dir, "conversation_list"))


def tag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per tag per start day, every tag."""
    return listings.tag_daily_counts(_t(spark, data_dir, "conversation_list"))


def flow_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions through each flow per start day."""
    return listings.flow_daily_visits(_t(spark, data_dir, "conversation_list"))


def flow_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and rows per ordered flow path."""
    return listings.flow_path_counts(_t(spark, data_dir, "conversation_list"))


def satisfaction_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily survey satisfaction of listed conversations."""
    return listings.satisfaction_daily(_t(spark, data_dir, "conversation_list"))


def channel_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and mean handle time per channel per day."""
    return listings.channel_daily_volume(_t(spark, data_dir, "conversation_list"))


def hourly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation starts by local day and hour in the business time zone."""
    return listings.hourly_call_volume(_t(spark, data_dir, "conversation_list"))


def late_listing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late listings land, per start day."""
    return listings.late_listing_lag(_t(spark, data_dir, "conversation_list"))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions listed more than once and how the copies differ."""
    return listings.duplicate_listings(_t(spark, data_dir, "conversation_list"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs set in the same session."""
    return listings.tag_cooccurrence(_t(spark, data_dir, "conversation_list"))


def transfer_rate_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions through each flow that were transferred to an agent."""
    return listings.transfer_rate_by_flow(_t(spark, data_dir, "conversation_list"))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per start day."""
    return listings.approx_daily_sessions(_t(spark, data_dir, "conversation_list"))


def handle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50, p90 and p99 handle time."""
    return listings.handle_time_quantiles(_t(spark, data_dir, "conversation_list"))


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversations inside the 30-day refresh window before the run date."""
    return listings.lookback_window(_t(spark, data_dir, "conversation_list"), REFRESH_AS_OF, 30)


def list_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed conversation records rendered as JSON text."""
    return listings.records_as_json(_t(spark, data_dir, "conversation_list"))


def api_db_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions seen by the API list and by the interactions table, with durations."""
    return listings.api_db_session_reconciliation(
        _t(spark, data_dir, "conversation_list"), _t(spark, data_dir, "user_interaction")
    )


# --------------------------------------------------------------------------- database tables


def interactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the interactions table with the original text and a markup-free copy."""
    return _snapshot(spark, "interactions_table", interactions.clean_interactions(_t(spark, data_dir, "user_interaction")))


def token_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the LLM usage table, unchanged."""
    return _snapshot(spark, "token_usage_table", _t(spark, data_dir, "genai_requests_usage"))


def tags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the tag catalog, unchanged."""
    return _snapshot(spark, "tags_table", _t(spark, data_dir, "tag"))


def tag_uses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the tag-use table, unchanged."""
    return _snapshot(spark, "tag_uses_table", _t(spark, data_dir, "tag_use"))


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored table's rows and schema with the freshly read tag-use table."""
    return _snapshot(spark, "snapshot_overwrite", _t(spark, data_dir, "tag_use"))


def first_user_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest non-blank user utterance of every session."""
    return interactions.first_user_request(_t(spark, data_dir, "user_interaction"))


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, cleaned transcript per session per day."""
    return interactions.conversation_transcripts(_t(spark, data_dir, "user_interaction"))


def bot_response_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bot response time to user turns."""
    return interactions.bot_response_time_daily(_t(spark, data_dir, "user_interaction"))


def top_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent user requests per day."""
    return interactions.top_user_requests(_t(spark, data_dir, "user_interaction"))


def frequent_user_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User requests making up at least 0.1% of all user turns."""
    counts = interactions.request_text_counts(_t(spark, data_dir, "user_interaction")).checkpoint(eager=True)
    total = counts.agg(F.sum("requests")).first()[0] or 0
    return interactions.frequent_user_texts(counts, total)


def tag_use_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag uses from the database joined to the tag catalog."""
    return interactions.tag_use_daily_counts(_t(spark, data_dir, "tag_use"), _t(spark, data_dir, "tag"))


# --------------------------------------------------------------------------- history maintenance


def replay_answers_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay message-list landings as two refreshes: rows landed before the cutoff, then after.

    The second refresh replaces every stored day from its first to its last date,
    so the result shows range replacement on real landings.
    """
    rows = _t(spark, data_dir, "message_list").select(
        "message_id", "session_code", "delivered_at", "fetched_at", iso_record_date("delivered_at").alias("record_date")
    ).where(F.col("record_date").isNotNull())
    path = f"{job_folder(spark, 'date_range_replace')}/answers_replay"
    cutoff = F.lit(REPLAY_CUTOFF).cast("timestamp")
    landings = (rows.where(F.col("fetched_at") < cutoff), rows.where(F.col("fetched_at") >= cutoff))
    if [date_range_replace(spark, batch, path, stage=False) for batch in landings] == [None, None]:
        return rows.limit(0)
    return read_history(spark, path).select("message_id", "session_code", "delivered_at", "fetched_at", "record_date")


def adopt_language_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen a detail-fetch history with the languageCode field that newer bodies carry.

    Fetches landed before the cutoff are stored without the field; later fetches
    are refreshed in with it, adding the column; older rows read NULL.
    """
    rows = _t(spark, data_dir, "conversation_details").select(
        "fetch_id",
        "original_session_code",
        "fetched_at",
        "payload",
        iso_record_date("conversation_started_at").alias("record_date"),
    ).where(F.col("record_date").isNotNull())
    path = f"{job_folder(spark, 'schema_merge')}/detail_fetches"
    cutoff = F.lit(REPLAY_CUTOFF).cast("timestamp")
    old = rows.where(F.col("fetched_at") < cutoff).select("fetch_id", "original_session_code", "record_date")
    language = F.when(det.is_json_object(F.col("payload")), F.get_json_object("payload", "$.languageCode"))
    new = rows.where(F.col("fetched_at") >= cutoff).select(
        "fetch_id", "original_session_code", "record_date", language.alias("language_code")
    )
    written = [date_range_replace(spark, batch, path, stage=False) for batch in (old, new)]
    if written == [None, None]:
        return new.limit(0)
    stored = read_history(spark, path)
    if "language_code" not in stored.columns:  # nothing has landed since the field appeared
        stored = stored.withColumn("language_code", F.lit(None).cast("string"))
    return stored.select("fetch_id", "original_session_code", "record_date", "language_code")


def _replay_sql() -> tuple[str, str]:
    from parlance.functions.dates import iso_record_date_sql

    cutoff = REPLAY_CUTOFF.strftime("%Y-%m-%d %H:%M:%S+00")
    answers_sql = f"""
WITH r AS (
    SELECT message_id, session_code, delivered_at, fetched_at, {iso_record_date_sql('delivered_at')} AS record_date
    FROM message_list
), d AS (SELECT * FROM r WHERE record_date IS NOT NULL),
b AS (SELECT * FROM d WHERE fetched_at >= TIMESTAMPTZ '{cutoff}'),
s AS (SELECT * FROM d WHERE fetched_at < TIMESTAMPTZ '{cutoff}')
SELECT * FROM s WHERE record_date < (SELECT min(record_date) FROM b) OR record_date > (SELECT max(record_date) FROM b)
   OR (SELECT count(*) FROM b) = 0
UNION ALL SELECT * FROM b
"""
    language = (
        "CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) "
        "THEN json_extract_string(payload, '$.languageCode') END"
    )
    merge_sql = f"""
WITH d AS (
    SELECT fetch_id, original_session_code, fetched_at, {iso_record_date_sql('conversation_started_at')} AS record_date,
           {language} AS language_code
    FROM conversation_details
), k AS (SELECT * FROM d WHERE record_date IS NOT NULL),
b AS (SELECT * FROM k WHERE fetched_at >= TIMESTAMPTZ '{cutoff}'),
s AS (SELECT * FROM k WHERE fetched_at < TIMESTAMPTZ '{cutoff}')
SELECT fetch_id, original_session_code, record_date, NULL::VARCHAR AS language_code FROM s
WHERE record_date < (SELECT min(record_date) FROM b) OR record_date > (SELECT max(record_date) FROM b)
   OR (SELECT count(*) FROM b) = 0
UNION ALL SELECT fetch_id, original_session_code, record_date, language_code FROM b
"""
    return answers_sql, merge_sql


# Reference SQL (DuckDB) for the two replay jobs.
REPLAY_ANSWERS_SQL, ADOPT_LANGUAGE_CODE_SQL = _replay_sql()


# --------------------------------------------------------------------------- backfills


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the answers history by successive 30-day refreshes from the first answer day."""
    from parlance.plans.backfill import backfill_by_windows

    rows = answers(_t(spark, data_dir, "message_list"))
    with _resumable(spark, "history_backfill", data_dir) as folder:
        return backfill_by_windows(spark, rows, folder, length_days=30).select(*ANSWER_COLUMNS)


def billing_backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the billing report history one calendar month at a time."""
    from parlance.plans.backfill import billing_backfill_by_month as backfill

    interactions, usage = _t(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage")
    with _resumable(spark, "billing_backfill_by_month", data_dir) as folder:
        return backfill(spark, interactions, usage, folder)


# --------------------------------------------------------------------------- streaming


def _stream_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from parlance.sources.tables import table_path
    from parlance.streaming.jobs import read_landing

    return read_landing(spark, table_path(data_dir, name), name)


def stream_session_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session tags history kept current from the landed list records, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_session_tags", data_dir) as folder:
        return streaming.stream_session_tags(spark, _stream_source(spark, data_dir, "conversation_list"), folder)


def stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers history kept current from the landed message list, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_answers", data_dir) as folder:
        return streaming.stream_answers(spark, _stream_source(spark, data_dir, "message_list"), folder)


def stream_interactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned interactions kept current from the landed interactions, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_interactions_clean", data_dir) as folder:
        return streaming.stream_interactions_clean(spark, _stream_source(spark, data_dir, "user_interaction"), folder)


def stream_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload quarantine kept current from landed detail responses, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_payload_quarantine", data_dir) as folder:
        return streaming.stream_payload_quarantine(spark, _stream_source(spark, data_dir, "conversation_details"), folder)


def stream_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing report kept current from landed interactions, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_billing_report", data_dir) as folder:
        return streaming.stream_billing_report(
            spark, _stream_source(spark, data_dir, "user_interaction"), _t(spark, data_dir, "genai_requests_usage"), folder
        )


def stream_daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call volume kept current from landed list records, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_daily_call_volume", data_dir) as folder:
        return streaming.stream_daily_call_volume(spark, _stream_source(spark, data_dir, "conversation_list"), folder)


def stream_tag_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag-use counts kept current from landed tag uses, as a stream."""
    from parlance.streaming import jobs as streaming

    with _resumable(spark, "stream_tag_use_counts", data_dir) as folder:
        return streaming.stream_tag_use_counts(
            spark, _stream_source(spark, data_dir, "tag_use"), _t(spark, data_dir, "tag"), folder
        )


# --------------------------------------------------------------------------- learned jobs


def intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn user intents from message text before March 2024 and label later messages."""
    from parlance.plans import models

    conv = det.latest_conversations(_t(spark, data_dir, "conversation_details"))
    return models.intent_classifier(conv, f"{job_folder(spark, 'intent_classifier')}/model")


def containment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which conversations the bot resolves alone and score later conversations."""
    from parlance.plans import models

    return models.containment_model(
        _t(spark, data_dir, "conversation_list"), f"{job_folder(spark, 'containment_model')}/model"
    )


def request_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user requests into topics and show which topics lack a recorded intent."""
    from parlance.plans import models

    conv = det.latest_conversations(_t(spark, data_dir, "conversation_details"))
    return models.request_topic_clusters(
        _t(spark, data_dir, "user_interaction"), conv, f"{job_folder(spark, 'request_topic_clusters')}/model"
    )


# --------------------------------------------------------------------------- sources


def json_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed detail bodies, error bodies included, read with a schema inferred from the bodies themselves."""
    from parlance.sources.json_records import json_infer as infer

    details = _t(spark, data_dir, "conversation_details")
    return infer(spark, details, f"{job_folder(spark, 'json_infer')}/records")


def database_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the four bot database tables (cleaning interaction text), then refresh the billing report.

    With a database, pass ``plans.snapshots.jdbc_sources(...)`` to ``refresh_snapshots``;
    here the sources are the landed copies of the same tables.
    """
    from parlance.plans.snapshots import DATABASE_TABLES, refresh_snapshots

    sources = {name: _t(spark, data_dir, table) for name, table in DATABASE_TABLES.items()}
    return refresh_snapshots(spark, sources, job_folder(spark, "database_snapshot_refresh"))
