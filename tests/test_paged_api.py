"""The paged API source against made-up in-memory clients (no network): paging, retries, resume, lookups."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from parlance.operators.history import stored_days
from parlance.plans.conversations import missing_details
from parlance.sources.paged_api import RetryPolicy, as_conversation_list, day_slices, detail_lookup, paged_scan

DAY = dt.date(2024, 2, 6)
FAST = RetryPolicy(attempts=2, multiplier=0.0, max_wait=0.0)


def make_client(records_per_day, fail_pages=(), unauthorised_once=False, failing_details=()):
    """A made-up API that serves invented records from memory; classes are local so they pickle by value."""

    class Client:
        def __init__(self):
            self.logins = 0
            self.seen_401 = False

        def login(self):
            self.logins += 1
            return f"token-{self.logins}"

        def list_page(self, endpoint, day, hour_from, hour_to, channel, page, size, token):
            if unauthorised_once and not self.seen_401:
                self.seen_401 = True
                return 401, '{"error": "expired"}'
            if (day, page) in fail_pages:
                return 503, '{"error": "unavailable"}'
            recs = records_per_day.get(day, [])
            content = recs[page * size:(page + 1) * size]
            return 200, json.dumps({"content": content, "last": (page + 1) * size >= len(recs)})

        def get_detail(self, session_code, token):
            if session_code in failing_details:
                return 500, '{"status": 500, "error": "Internal Server Error"}'
            return 200, json.dumps({"sessionCode": session_code, "messages": []})

    return Client()


def _records(n, day=DAY):
    # Invented list records.
    return [
        {"sessionCode": f"s{i}", "conversationStartedAt": f"{day.isoformat()}T10:00:{i % 60:02d}Z",
         "durationInSeconds": i, "tags": [{"name": "#issue_resolved", "uuid": "u"}]}
        for i in range(n)
    ]


def test_pages_until_last(spark, scratch):
    client = make_client({DAY: _records(45)})
    pages = paged_scan(spark, client, "conversations", day_slices(spark, DAY, DAY), f"{scratch}/landing", policy=FAST)
    assert sorted(r["page"] for r in pages.collect()) == [0, 1, 2]
    rows = as_conversation_list(pages)
    assert rows.count() == 45 and rows.select("session_code").distinct().count() == 45
    assert rows.where(F.col("duration_in_seconds") == 44).count() == 1


def test_empty_first_page(spark, scratch):
    pages = paged_scan(spark, make_client({}), "conversations", day_slices(spark, DAY, DAY), f"{scratch}/l", policy=FAST)
    rows = as_conversation_list(pages)
    assert rows.count() == 0 and "session_code" in rows.columns


def test_token_renewed_once_without_duplicates(spark, scratch):
    client = make_client({DAY: _records(25)}, unauthorised_once=True)
    pages = paged_scan(spark, client, "conversations", day_slices(spark, DAY, DAY), f"{scratch}/l", policy=FAST)
    assert as_conversation_list(pages).count() == 25


def test_failing_page_fails_the_job(spark, scratch):
    client = make_client({DAY: _records(45)}, fail_pages={(DAY, 1)})
    with pytest.raises(Exception):
        paged_scan(spark, client, "conversations", day_slices(spark, DAY, DAY), f"{scratch}/l", policy=FAST,
                   pages_per_round=5)


def test_resume_continues_from_last_landed_page(spark, scratch):
    days = {DAY: _records(45), DAY + dt.timedelta(days=1): _records(30, DAY + dt.timedelta(days=1))}
    slices = day_slices(spark, DAY, DAY + dt.timedelta(days=1))
    landing = f"{scratch}/landing"
    broken = make_client(days, fail_pages={(DAY, 2)})
    with pytest.raises(Exception):
        paged_scan(spark, broken, "conversations", slices, landing, policy=FAST, pages_per_round=1)
    assert stored_days(spark, landing, "slice_day")  # the rounds before the failure stay landed
    landed_before = spark.read.parquet(landing).count()
    assert 0 < landed_before < 5
    pages = paged_scan(spark, make_client(days), "conversations", slices, landing, policy=FAST, pages_per_round=1)
    assert pages.count() == 5  # 3 pages + 2 pages, none fetched twice
    assert as_conversation_list(pages).count() == 75


def test_detail_lookup_reports_failures(spark):
    keys = spark.createDataFrame(
        [("a", "2024-02-06T10:00:00Z"), ("b", "2024-02-06T11:00:00Z"), ("c", "2024-02-06T12:00:00Z")],
        "session_code string, conversation_started_at string",
    )
    details = detail_lookup(make_client({}, failing_details={"c"}), keys, max_tasks=2, policy=FAST).cache()
    assert details.count() == 3
    assert {r["original_session_code"]: r["http_status"] for r in details.collect()} == {"a": 200, "b": 200, "c": 500}
    listed = keys.select("session_code")
    assert [r[0] for r in missing_details(listed, details).collect()] == ["c"]


def test_hour_blocks_split_a_busy_day(spark, scratch):
    records = _records(60)  # invented: minutes 10:00:00 to 10:00:59 of one day
    client = make_client({DAY: records})
    slices = day_slices(spark, DAY, DAY, hours_per_slice=6)
    assert [(r["hour_from"], r["hour_to"]) for r in slices.orderBy("hour_from").collect()] == [
        (0, 5), (6, 11), (12, 17), (18, 23)]
    pages = paged_scan(spark, client, "conversations", slices, f"{scratch}/l", policy=FAST)
    assert pages.select("hour_from").distinct().count() == 4


def test_api_refresh_builds_four_histories(spark, scratch):
    from parlance.sources.api_refresh import api_history_refresh

    client = make_client({DAY: _records(25)}, failing_details={"s3"})
    summary = api_history_refresh(spark, client, as_of=DAY + dt.timedelta(days=1), folder=scratch, days=1, policy=FAST)
    got = {r["history_table"]: r["rows"] for r in summary.collect()}
    assert got["session_tags"] == 25 and got["conversations"] == 24  # one lookup failed
    missing = spark.read.parquet(f"{scratch}/missing_details").collect()
    assert [r[0] for r in missing] == ["s3"]
    quarantined = spark.read.parquet(f"{scratch}/payload_quarantine").collect()
    assert [(r["original_session_code"], r["reason"]) for r in quarantined] == [("s3", "http_error")]


def test_resume_after_first_round_failed(spark, scratch):
    slices = day_slices(spark, DAY, DAY)
    landing = f"{scratch}/landing"
    with pytest.raises(Exception):
        paged_scan(spark, make_client({DAY: _records(5)}, fail_pages={(DAY, 0)}), "conversations", slices, landing,
                   policy=FAST)
    pages = paged_scan(spark, make_client({DAY: _records(5)}), "conversations", slices, landing, policy=FAST)
    assert as_conversation_list(pages).count() == 5
