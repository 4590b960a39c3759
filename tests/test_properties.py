"""Properties: range refresh never touches days outside its range; reports ignore row order and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from parlance.operators.history import date_range_replace, read_history
from parlance.plans import billing, call_flow
from parlance.sources.tables import read_table
from parlance.store import job_folder
from tests.helpers import assert_same_rows

BASE = dt.date(2024, 1, 1)


@settings(max_examples=6, deadline=None)
@given(
    stored=st.lists(st.integers(0, 9), min_size=1, max_size=12),
    batch=st.lists(st.integers(0, 9), min_size=1, max_size=8),
)
def test_refresh_keeps_days_outside_range(spark, stored, batch):
    path = f"{job_folder(spark, 'property')}/t"
    def rows(days, tag):
        return [(tag, i, BASE + dt.timedelta(days=d)) for i, d in enumerate(days)]

    schema = "src string, i int, record_date date"
    date_range_replace(spark, spark.createDataFrame(rows(stored, "old"), schema), path)
    for _ in range(2):  # applying the same batch twice gives the same table
        date_range_replace(spark, spark.createDataFrame(rows(batch, "new"), schema), path)
    lo, hi = BASE + dt.timedelta(days=min(batch)), BASE + dt.timedelta(days=max(batch))
    expected = [r for r in rows(stored, "old") if not lo <= r[2] <= hi] + rows(batch, "new")
    assert_same_rows(read_history(spark, path).select("src", "i", "record_date").collect(), expected)


def test_reports_ignore_order_and_partitioning(spark, sf001):
    ui = read_table(spark, sf001, "user_interaction")
    usage = read_table(spark, sf001, "genai_requests_usage")
    listed = read_table(spark, sf001, "conversation_list")
    shuffled_ui = ui.repartition(13).orderBy("text")
    shuffled_list = listed.repartition(5).sortWithinPartitions("fetched_at")
    assert_same_rows(
        billing.billing_report(shuffled_ui, usage.repartition(3)).collect(), billing.billing_report(ui, usage).collect()
    )
    assert_same_rows(call_flow.call_flow_report(shuffled_list).collect(), call_flow.call_flow_report(listed).collect())
