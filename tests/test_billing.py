"""Billing report: hand-built sessions pin each rule; DuckDB SQL checks the landed data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parlance.plans import billing
from tests.conftest import duck
from tests.helpers import assert_same_rows

D = dt.date


def _interactions(spark):
    # Made-up chat turns for the test.
    rows = [
        ("s1", "2024-02-06 10:00:00", 1, "hi"),
        ("s1", "2024-02-06 10:00:30", 0, "<b>Hello</b>"),
        ("s1", "2024-02-06 10:01:40", 1, "hi"),
        ("s2", "2024-02-06 23:59:00", 1, "help"),
        ("s2", "2024-02-07 00:02:00", 0, "Bye"),
        ("s3", "2024-02-07 09:00:00", 0, "Welcome"),
        ("s4", "2024-02-09 08:00:00.9", 1, None),
        ("s4", "2024-02-09 08:00:01.1", 0, "ok"),
        (None, "2024-02-09 12:00:00", 1, "x"),
        (None, "2024-02-09 12:01:00", 1, "y"),
    ]
    df = spark.createDataFrame(rows, "session_code string, ts string, user_sent int, text string")
    return df.select(
        F.monotonically_increasing_id().alias("id"),
        "session_code",
        F.to_timestamp("ts").alias("create_date"),
        "user_sent",
        "text",
    )


def _usage(spark):
    rows = [("s1", 10), ("s1", 11), ("s2", 100), ("s2", None), ("s9", 5)]
    return spark.createDataFrame(rows, "session_code string, used_tokens bigint")


def test_billing_rules(spark):
    out = billing.billing_report(_interactions(spark), _usage(spark)).collect()
    assert_same_rows(
        out,
        [
            (D(2024, 2, 6), 4.67, 111.0, 2, 3, 2.34, 1.5),
            (D(2024, 2, 7), 3.0, 100.0, 2, None, 1.5, None),
            (D(2024, 2, 9), 1.02, None, 1, 3, 1.02, 3.0),
        ],
    )


def test_billing_day_filter_keeps_whole_sessions(spark):
    out = billing.billing_report(_interactions(spark), _usage(spark), first_day=D(2024, 2, 7)).collect()
    assert sorted(r["record_date"] for r in out) == [D(2024, 2, 7), D(2024, 2, 9)]
    by_day = {r["record_date"]: r for r in out}
    assert by_day[D(2024, 2, 7)]["total_duration_minutes"] == 3.0


def test_billing_session_days_add_up(spark):
    rows = billing.billing_session_days(_interactions(spark), _usage(spark))
    s2 = {r["record_date"]: r for r in rows.where("session_code = 's2'").collect()}
    assert s2[D(2024, 2, 6)]["billed_minutes"] == 3.0 and s2[D(2024, 2, 7)]["billed_minutes"] == 3.0
    assert rows.count() == 6


def test_billing_matches_sql(spark, sf001):
    from parlance.sources.tables import read_table

    got = billing.billing_report(read_table(spark, sf001, "user_interaction"), read_table(spark, sf001, "genai_requests_usage"))
    want = duck(sf001).sql(billing.BILLING_REPORT_SQL).fetchall()
    assert_same_rows(got.select(*billing.REPORT_COLUMNS).collect(), want)


def test_monthly_summary(spark, sf001):
    from parlance.sources.tables import read_table

    daily = billing.billing_report(read_table(spark, sf001, "user_interaction"), read_table(spark, sf001, "genai_requests_usage"))
    monthly = billing.monthly_billing_summary(daily).collect()
    d = daily.collect()
    assert sum(r["days"] for r in monthly) == len(d)
    assert sum(r["session_days"] for r in monthly) == sum(r["conversation_count"] for r in d)


def test_partial_refresh_equals_full_rebuild(spark, sf001, scratch):
    import datetime as dt

    from parlance.operators.history import date_range_replace, read_history
    from parlance.sources.tables import read_table

    ui = read_table(spark, sf001, "user_interaction")
    usage = read_table(spark, sf001, "genai_requests_usage")
    full = billing.billing_report(ui, usage)
    path = f"{scratch}/billing"
    date_range_replace(spark, full, path)
    last = full.agg({"record_date": "max"}).first()[0]
    # A scheduled run refreshes only the last ten days; spans still come from all history.
    recent = billing.billing_report(ui, usage, first_day=last - dt.timedelta(days=9), last_day=last)
    assert recent.count() == 10
    date_range_replace(spark, recent, path)
    assert_same_rows(read_history(spark, path).select(*billing.REPORT_COLUMNS).collect(), full.collect())
