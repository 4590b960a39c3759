"""Backfills: windows are applied in order, finished windows are skipped on a rerun."""

from __future__ import annotations

import datetime as dt

from parlance.operators.flatten import answers
from parlance.operators.history import completed_steps, mark_step_done
from parlance.plans import billing
from parlance.plans.backfill import backfill_by_windows, billing_backfill_by_month, months, windows
from parlance.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_window_and_month_edges():
    d = dt.date
    assert windows(d(2024, 1, 8), d(2024, 3, 31), 30) == [
        (d(2024, 1, 8), d(2024, 2, 6)), (d(2024, 2, 7), d(2024, 3, 7)), (d(2024, 3, 8), d(2024, 4, 6))]
    assert months(d(2024, 1, 8), d(2024, 3, 1)) == [
        (d(2024, 1, 1), d(2024, 1, 31)), (d(2024, 2, 1), d(2024, 2, 29)), (d(2024, 3, 1), d(2024, 3, 31))]


def test_backfill_equals_whole_refresh_and_resumes(spark, sf001, scratch):
    rows = answers(read_table(spark, sf001, "message_list"))
    out = backfill_by_windows(spark, rows, scratch, length_days=30)
    assert_same_rows(out.select(*rows.columns).collect(), rows.collect())
    done = completed_steps(spark, f"{scratch}/_progress")
    assert "staged" in done and sum(s.startswith("window-") for s in done) == 3
    again = backfill_by_windows(spark, rows, scratch, length_days=30)  # every window finished: nothing to do
    assert again.count() == out.count()


def test_backfill_skips_windows_marked_done(spark, sf001, scratch):
    rows = answers(read_table(spark, sf001, "message_list"))
    first_day = rows.agg({"record_date": "min"}).first()[0]
    mark_step_done(spark, f"{scratch}/_progress", f"window-{first_day.isoformat()}")
    out = backfill_by_windows(spark, rows, scratch, length_days=30)
    assert out.where(f"record_date < DATE'{first_day + dt.timedelta(days=30)}'").count() == 0
    assert out.count() == rows.where(f"record_date >= DATE'{first_day + dt.timedelta(days=30)}'").count()


def test_monthly_billing_backfill_keeps_whole_sessions(spark, sf001, scratch):
    ui = read_table(spark, sf001, "user_interaction")
    usage = read_table(spark, sf001, "genai_requests_usage")
    out = billing_backfill_by_month(spark, ui, usage, scratch)
    assert_same_rows(out.collect(), billing.billing_report(ui, usage).collect())
