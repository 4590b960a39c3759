"""Each building block agrees with the report it feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from parlance import steps
from parlance.plans import billing, call_flow
from parlance.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_funnel_parts_agree_with_report(spark, data_root):
    data_dir = f"{data_root}/odd"
    report = call_flow.call_flow_report(read_table(spark, data_dir, "conversation_list"))
    assert_same_rows(
        steps.percent_label(spark, data_dir).collect(),
        report.select("record_date", "abandoned_pct", "contained_pct").collect(),
    )
    assert_same_rows(
        steps.daily_outcome_counts(spark, data_dir).collect(),
        report.where("agent_offered IS NOT NULL").select("record_date", "agent_offered", "calls_contained").collect(),
    )
    assert_same_rows(
        steps.daily_reason_counts(spark, data_dir).collect(),
        report.select("record_date", "by_design", "caller_requested").collect(),
    )


def test_billing_parts_agree_with_report(spark, data_root):
    data_dir = f"{data_root}/odd"
    report = billing.billing_report(
        read_table(spark, data_dir, "user_interaction"), read_table(spark, data_dir, "genai_requests_usage")
    )
    assert_same_rows(
        steps.daily_text_requests(spark, data_dir).collect(),
        report.where("text_request IS NOT NULL").select("record_date", "text_request").collect(),
    )
    tokens = steps.join_session_tokens(spark, data_dir)
    minutes = tokens.groupBy("record_date").agg((F.sum("minutes_h") / 100.0).alias("m"))
    assert_same_rows(minutes.collect(), report.select("record_date", "total_duration_minutes").collect())


def test_dedup_steps_undo_fan_out(spark, data_root):
    data_dir = f"{data_root}/odd"
    tags = steps.dedup_session_tag(spark, data_dir)
    assert tags.count() == tags.distinct().count()
    days = steps.dedup_session_day(spark, data_dir)
    assert days.count() == days.select("record_date", "session_code").distinct().count()
