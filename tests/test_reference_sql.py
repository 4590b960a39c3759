"""Every job that SQL can state exactly is compared with its DuckDB reference query.

The same rows must come out of Spark and DuckDB, on the regular tables and on the
odd copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from parlance import jobs, steps
from parlance.operators import details, flatten, history
from parlance.plans import answer_loops, billing, billing_audit, call_flow, capacity, conversations, interactions, listings
from parlance.plans import llm_costs, source_checks, trends
from tests.conftest import duck
from tests.helpers import assert_same_rows

PAIRS = [
    ("billing_audit", jobs.billing_audit, billing_audit.BILLING_AUDIT_SQL),
    ("peak_concurrent_sessions", jobs.peak_concurrent_sessions, capacity.PEAK_CONCURRENT_SESSIONS_SQL),
    ("trending_requests", jobs.trending_requests, trends.TRENDING_REQUESTS_SQL),
    ("bot_answer_loops", jobs.bot_answer_loops, answer_loops.BOT_ANSWER_LOOPS_SQL),
    ("llm_cost_report", jobs.llm_cost_report, llm_costs.LLM_COST_REPORT_SQL),
    ("listing_completeness", jobs.listing_completeness, source_checks.LISTING_COMPLETENESS_SQL),
    ("tag_source_reconciliation", jobs.tag_source_reconciliation, source_checks.TAG_SOURCE_RECONCILIATION_SQL),
    ("billing_report", jobs.billing_report, billing.BILLING_REPORT_SQL),
    ("billing_session_days", jobs.billing_session_days, billing.BILLING_SESSION_DAYS_SQL),
    ("monthly_billing_summary", jobs.monthly_billing_summary, billing.MONTHLY_BILLING_SUMMARY_SQL),
    ("channel_billing_report", jobs.channel_billing_report, billing.CHANNEL_BILLING_REPORT_SQL),
    ("session_bounds", jobs.session_bounds, billing.SESSION_BOUNDS_SQL),
    ("session_token_usage", jobs.session_token_usage, billing.SESSION_TOKEN_USAGE_SQL),
    ("token_usage_orphans", jobs.token_usage_orphans, interactions.TOKEN_USAGE_ORPHANS_SQL),
    ("call_flow_report", jobs.call_flow_report, call_flow.CALL_FLOW_REPORT_SQL),
    ("weekly_call_flow_report", jobs.weekly_call_flow_report, call_flow.WEEKLY_CALL_FLOW_REPORT_SQL),
    ("session_outcomes", jobs.session_outcomes, call_flow.SESSION_OUTCOMES_SQL),
    ("abandoned_call_flows", jobs.abandoned_call_flows, call_flow.ABANDONED_CALL_FLOWS_SQL),
    ("session_tags_table", jobs.session_tags_table, flatten.SESSION_TAGS_TABLE_SQL),
    ("answers_table", jobs.answers_table, flatten.ANSWERS_TABLE_SQL),
    ("conversations_table", jobs.conversations_table, details.CONVERSATIONS_TABLE_SQL),
    ("messages_table", jobs.messages_table, details.MESSAGES_TABLE_SQL),
    ("payload_quarantine", jobs.payload_quarantine, details.PAYLOAD_QUARANTINE_SQL),
    ("json_parse_pinned", jobs.json_parse_pinned, details.JSON_PARSE_PINNED_SQL),
    ("payload_extra_fields", jobs.payload_extra_fields, details.PAYLOAD_EXTRA_FIELDS_SQL),
    ("missing_details", jobs.missing_details, details.MISSING_DETAILS_SQL),
    ("refetch_queue", jobs.refetch_queue, conversations.REFETCH_QUEUE_SQL),
    ("intent_daily_counts", jobs.intent_daily_counts, details.INTENT_DAILY_COUNTS_SQL),
    ("no_match_rate_daily", jobs.no_match_rate_daily, details.NO_MATCH_RATE_DAILY_SQL),
    ("nlp_response_daily_counts", jobs.nlp_response_daily_counts, details.NLP_RESPONSE_DAILY_COUNTS_SQL),
    ("answer_daily_counts", jobs.answer_daily_counts, listings.ANSWER_DAILY_COUNTS_SQL),
    ("answer_containment_rate", jobs.answer_containment_rate, listings.ANSWER_CONTAINMENT_RATE_SQL),
    ("tag_daily_counts", jobs.tag_daily_counts, listings.TAG_DAILY_COUNTS_SQL),
    ("flow_daily_visits", jobs.flow_daily_visits, listings.FLOW_DAILY_VISITS_SQL),
    ("flow_path_counts", jobs.flow_path_counts, listings.FLOW_PATH_COUNTS_SQL),
    ("satisfaction_daily", jobs.satisfaction_daily, listings.SATISFACTION_DAILY_SQL),
    ("channel_daily_volume", jobs.channel_daily_volume, listings.CHANNEL_DAILY_VOLUME_SQL),
    ("hourly_call_volume", jobs.hourly_call_volume, listings.HOURLY_CALL_VOLUME_SQL),
    ("late_listing_lag", jobs.late_listing_lag, listings.LATE_LISTING_LAG_SQL),
    ("duplicate_listings", jobs.duplicate_listings, listings.DUPLICATE_LISTINGS_SQL),
    ("tag_cooccurrence", jobs.tag_cooccurrence, listings.TAG_COOCCURRENCE_SQL),
    ("transfer_rate_by_flow", jobs.transfer_rate_by_flow, listings.TRANSFER_RATE_BY_FLOW_SQL),
    ("lookback_window", jobs.lookback_window, listings.LOOKBACK_WINDOW_SQL),
    ("api_db_session_reconciliation", jobs.api_db_session_reconciliation, listings.API_DB_SESSION_RECONCILIATION_SQL),
    ("interactions_table", jobs.interactions_table, interactions.INTERACTIONS_TABLE_SQL),
    ("token_usage_table", jobs.token_usage_table, history.TOKEN_USAGE_TABLE_SQL),
    ("tags_table", jobs.tags_table, history.TAGS_TABLE_SQL),
    ("tag_uses_table", jobs.tag_uses_table, history.TAG_USES_TABLE_SQL),
    ("snapshot_overwrite", jobs.snapshot_refresh, history.TAG_USES_TABLE_SQL),
    ("first_user_request", jobs.first_user_request, interactions.FIRST_USER_REQUEST_SQL),
    ("conversation_transcripts", jobs.conversation_transcripts, interactions.CONVERSATION_TRANSCRIPTS_SQL),
    ("bot_response_time_daily", jobs.bot_response_time_daily, interactions.BOT_RESPONSE_TIME_DAILY_SQL),
    ("top_user_requests", jobs.top_user_requests, interactions.TOP_USER_REQUESTS_SQL),
    ("tag_use_daily_counts", jobs.tag_use_daily_counts, interactions.TAG_USE_DAILY_COUNTS_SQL),
    ("date_range_replace", jobs.replay_answers_by_landing, jobs.REPLAY_ANSWERS_SQL),
    ("schema_merge", jobs.adopt_language_code, jobs.ADOPT_LANGUAGE_CODE_SQL),
    ("history_backfill", jobs.history_backfill, flatten.ANSWERS_TABLE_SQL),
    ("billing_backfill_by_month", jobs.billing_backfill_by_month, billing.BILLING_REPORT_SQL),
    ("stream_session_tags", jobs.stream_session_tags, flatten.SESSION_TAGS_TABLE_SQL),
    ("stream_answers", jobs.stream_answers, flatten.ANSWERS_TABLE_SQL),
    ("stream_interactions_clean", jobs.stream_interactions_clean, interactions.INTERACTIONS_TABLE_SQL),
    ("stream_payload_quarantine", jobs.stream_payload_quarantine, details.PAYLOAD_QUARANTINE_SQL),
    ("stream_billing_report", jobs.stream_billing_report, billing.BILLING_REPORT_SQL),
    ("stream_daily_call_volume", jobs.stream_daily_call_volume, listings.DAILY_CALL_VOLUME_SQL),
    ("stream_tag_use_counts", jobs.stream_tag_use_counts, interactions.TAG_USE_DAILY_COUNTS_SQL),
    ("table_scan", steps.table_scan, steps.STEP_SQL["table_scan"]),
    ("session_keys", steps.session_keys, steps.STEP_SQL["session_keys"]),
    ("struct_flatten", steps.struct_flatten, steps.STEP_SQL["struct_flatten"]),
    ("column_reshape", steps.column_reshape, steps.STEP_SQL["column_reshape"]),
    ("dated_rows", steps.dated_rows, steps.STEP_SQL["dated_rows"]),
    ("since_date", steps.since_date, steps.STEP_SQL["since_date"]),
    ("user_turns", steps.user_turns, steps.STEP_SQL["user_turns"]),
    ("outcome_tags", steps.outcome_tags, steps.STEP_SQL["outcome_tags"]),
    ("by_design_flag", steps.by_design_flag, steps.STEP_SQL["by_design_flag"]),
    ("explode_answers", steps.explode_answers, steps.STEP_SQL["explode_answers"]),
    ("explode_flows", steps.explode_flows, steps.STEP_SQL["explode_flows"]),
    ("dedup_session_day", steps.dedup_session_day, steps.STEP_SQL["dedup_session_day"]),
    ("dedup_session_tag", steps.dedup_session_tag, steps.STEP_SQL["dedup_session_tag"]),
    ("daily_text_requests", steps.daily_text_requests, steps.STEP_SQL["daily_text_requests"]),
    ("daily_usage_totals", steps.daily_usage_totals, steps.STEP_SQL["daily_usage_totals"]),
    ("join_daily_requests", steps.join_daily_requests, steps.STEP_SQL["join_daily_requests"]),
    ("order_by_day", steps.order_by_day, steps.STEP_SQL["order_by_day"]),
    ("date_label", steps.date_label, steps.STEP_SQL["date_label"]),
    ("join_report_parts", steps.join_report_parts, steps.STEP_SQL["join_report_parts"]),
    ("abandoned_calls", steps.abandoned_calls, steps.STEP_SQL["abandoned_calls"]),
    ("daily_outcome_counts", steps.daily_outcome_counts, steps.STEP_SQL["daily_outcome_counts"]),
    ("daily_reason_counts", steps.daily_reason_counts, steps.STEP_SQL["daily_reason_counts"]),
    ("percent_label", steps.percent_label, steps.STEP_SQL["percent_label"]),
    ("duration_seconds", steps.duration_seconds, steps.STEP_SQL["duration_seconds"]),
    ("duration_minutes", steps.duration_minutes, steps.STEP_SQL["duration_minutes"]),
    ("strip_markup", steps.strip_markup, steps.STEP_SQL["strip_markup"]),
    ("record_date", steps.record_date, steps.STEP_SQL["record_date"]),
    ("split_channels", steps.split_channels, steps.STEP_SQL["split_channels"]),
    ("date_bounds", steps.date_bounds, steps.STEP_SQL["date_bounds"]),
    ("explode_tags", steps.explode_tags, steps.STEP_SQL["explode_tags"]),
    ("daily_call_volume", steps.daily_call_volume, steps.STEP_SQL["daily_call_volume"]),
    ("join_daily_tag_counts", steps.join_daily_tag_counts, steps.STEP_SQL["join_daily_tag_counts"]),
    ("percent_of_calls", steps.percent_of_calls, steps.STEP_SQL["percent_of_calls"]),
    ("per_session_average", steps.per_session_average, steps.STEP_SQL["per_session_average"]),
]

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    want = duck(data_dir).sql(sql)
    assert got.columns == list(want.columns), (got.columns, want.columns)
    assert_same_rows(got.collect(), want.fetchall())
