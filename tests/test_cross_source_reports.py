"""Reports across sources against plain versions of them, on the odd tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parlance import jobs
from parlance.functions import utc_date
from parlance.operators import details as det
from parlance.operators.asof import with_latest
from parlance.operators.catalog import create_database, refresh_days, replace_snapshot
from parlance.plans import call_flow, source_checks
from parlance.plans.suggestions import unmatched_request_suggestions
from parlance.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("none")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


NEW_JOBS = [
    "weekly_channel_funnel", "call_flow_revisions", "llm_cost_report", "listing_completeness",
    "tag_source_reconciliation", "conversation_facts", "unmatched_request_suggestions",
]


@pytest.mark.parametrize("job", NEW_JOBS)
def test_no_rows_in_no_rows_out(spark, no_rows, job):
    assert getattr(jobs, job)(spark, no_rows).count() == 0


# -------------------------------------------------------------------- as-of join


def test_latest_change_of_each_row(spark):
    at = lambda minutes: dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    changes = [(1, "a", at(30)), (3, "a", at(60)), (2, "a", at(60)), (4, "a", at(500)), (5, "b", at(0)), (6, None, at(0)), (7, "a", None)]
    rows = [(i, k, at(m)) for i, (k, m) in enumerate([("a", 0), ("a", 30), ("a", 59), ("a", 60), ("a", 61), ("a", 400), ("a", 480), ("a", 9999), ("b", 0), ("c", 5), (None, 5)])]
    rows += [(99, "a", None), (1, "a", at(30))]
    frame = spark.createDataFrame(rows, "i int, model string, at timestamp")
    prices = spark.createDataFrame(changes, "price int, model string, since timestamp")
    found = with_latest(frame, prices, "model", "at", "since", "price").select("i", "latest.price").collect()
    plain = lambda k, t: max(((s, p) for p, m, s in changes if k and t and s and m == k and s <= t), default=(None, None))[1]
    assert Counter(map(tuple, found)) == Counter((i, plain(k, t)) for i, k, t in rows)


def test_every_request_is_in_the_cost_report(spark, odd):
    report = jobs.llm_cost_report(spark, odd).agg(F.sum("requests")).first()[0]
    assert report == read_table(spark, odd, "genai_requests_usage").count()


# ------------------------------------------------------------- call-flow revisions


def test_revisions_equal_replayed_reports(spark, odd):
    listed = read_table(spark, odd, "conversation_list").cache()
    found = defaultdict(list)
    for r in call_flow.call_flow_revisions(listed).collect():
        found[r.as_of_date].append(r)
    days = sorted(found)
    for day in days[:: max(1, len(days) // 5)] + days[-1:]:
        known = call_flow.call_flow_report(listed.where(utc_date("fetched_at") <= F.lit(day))).collect()
        report = {r.record_date: tuple(r)[1:] for r in known}
        assert all(tuple(r)[2:] == report[r.record_date] for r in found[day])
    last = {}
    for r in sorted((r for rows in found.values() for r in rows), key=lambda r: r.as_of_date):
        assert r.record_date not in last or last[r.record_date][0] <= r.calls_offered
        last[r.record_date] = tuple(r)[2:]
    assert_same_rows([(d, *v) for d, v in last.items()], call_flow.call_flow_report(listed).collect())


def test_channel_funnel_adds_up_to_the_weekly_funnel(spark, odd):
    listed = read_table(spark, odd, "conversation_list").where("session_code IS NOT NULL")
    one = listed.withColumn("channel", F.struct(F.lit("b").alias("bot_uuid"), F.lit("n").alias("name"), F.lit("u").alias("uuid")))
    found = call_flow.weekly_channel_funnel(one).drop("channel_uuid", "channel_name")
    assert_same_rows(found.collect(), call_flow.weekly_call_flow_report(listed).collect())


# ------------------------------------------------------------------------ listings


def test_pages_repeated_failed_and_missing(spark):
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    page = lambda listing, n, last, codes, status=200: (0, listing, start, start, n, status, last, codes, start)
    requests = [
        page(1, 0, None, None, 500), page(1, 0, False, ["a", None]), page(1, 0, False, ["a"]), page(1, 1, True, []),
        page(2, 0, False, ["a"]), page(2, 3, True, ["gone", "gone", "b"]), page(2, 5, True, ["b"]),
        page(3, 0, None, None, None), page(4, 1, False, ["b"]), page(5, 0, True, ["B"], 401),
    ]
    frame = spark.createDataFrame(requests, SCHEMAS["conversation_list_request"])
    listed = spark.createDataFrame([("a",), ("b",), (None,)], "session_code string")
    rows = source_checks.listing_completeness(frame, listed).collect()
    assert {r.listing_id: tuple(r)[3:] for r in rows} == {
        1: (1, 0, 0, True), 2: (3, 2, 1, False), 3: (None, 0, 0, False), 4: (None, 1, 0, False), 5: (None, 0, 0, False)
    }


def test_tag_counts_add_up(spark, odd):
    for r in jobs.tag_source_reconciliation(spark, odd).collect():
        assert r.api_sessions == r.both_sessions + r.api_only and r.db_sessions == r.both_sessions + r.db_only


# ------------------------------------------------------------- facts and suggestions


def test_facts_agree_with_each_source(spark, odd):
    facts = {r.session_code: r for r in jobs.conversation_facts(spark, odd).collect()}
    listed, said = read_table(spark, odd, "conversation_list"), read_table(spark, odd, "user_interaction")
    codes = {r[0] for t in (listed, said) for r in t.select("session_code").distinct().collect()} - {None}
    assert set(facts) == codes
    first = {r.session_code: r.request_text for r in jobs.first_user_request(spark, odd).collect()}
    usage = {r.session_code: r for r in jobs.session_token_usage(spark, odd).collect()}
    turns = Counter((r.session_code, r.user_sent) for r in said.collect())
    in_list = {r.session_code for r in listed.collect()}
    kept = {r.original_session_code: r.messages for r in det.latest_conversations(read_table(spark, odd, "conversation_details")).collect()}
    for code, r in facts.items():
        assert r.first_request == first.get(code)
        assert (r.user_turns, r.bot_turns) == (turns[code, 1], turns[code, 0])
        assert r.llm_requests == (usage[code].request_count if code in usage else 0)
        assert (r.transferred is None) == (code not in in_list)
        missed = sum(bool(m and m.is_ne and (m.type or "").lower() == "user_input") for m in kept.get(code) or [])
        assert r.unmatched_inputs == (missed if code in kept else None)


def test_suggestions_equal_an_all_pairs_version(spark, sf0001):
    conversations = det.latest_conversations(read_table(spark, sf0001, "conversation_details"))
    asked, known = Counter(), defaultdict(Counter)
    for r in det.conversation_messages(conversations).collect():
        words = frozenset(re.findall(r"[^\W_]+", (r.content or "").lower())) if (r.type or "").lower() == "user_input" else ()
        if words and r.is_ne:
            asked[words] += 1
        elif words and r.intent is not None:
            known[words][r.intent] += 1
    expected = []
    for words, n in asked.items():
        near = {other: len(words & other) / len(words | other) for other in known}
        top = max(near.values(), default=0)
        votes = sum((known[other] for other, s in near.items() if s == top), Counter()) if top >= 0.5 else {}
        best = min(votes, key=lambda i: (-votes[i], i)) if votes else None
        expected.append((" ".join(sorted(words)), n, top if votes else None, best))
    assert expected
    assert_same_rows(unmatched_request_suggestions(conversations).collect(), expected)


def test_suggestions_for_very_long_messages(spark):
    """The messages are made up for the test; repeated for each of their words, they would fill the memory."""
    text = "array_join(transform(sequence({}, {}), i -> concat('w', i)), ' ')"
    said = [(text.format(1, 30_000), True, "NULL"), (text.format(2, 30_001), False, "'billing'"), (text.format(20_000, 50_000), False, "'other'")]
    messages = ", ".join(f"struct('USER_INPUT' AS type, {content} AS content, {missed} AS is_ne, {intent} AS intent)" for content, missed, intent in said)
    conversations = spark.sql(f"SELECT 'a' AS original_session_code, DATE'2024-03-04' AS record_date, array({messages}) AS messages")
    (found,) = unmatched_request_suggestions(conversations).collect()
    assert (found.messages, found.similarity, found.suggested_intent) == (1, 29_999 / 30_001, "billing")


# -------------------------------------------------------------------- named tables


def test_named_tables_are_refreshed(spark, sf0001):
    first = jobs.catalog_refresh(spark, sf0001).collect()
    assert len(first) == 10
    for r in first:
        job = getattr(jobs, r.table_name)(spark, sf0001)
        assert r.row_count == job.count(), r.table_name
        assert (r.first_date is None) == ("record_date" not in job.columns)
    assert_same_rows(jobs.catalog_refresh(spark, sf0001).collect(), first)


def test_empty_tables_are_stored_too(spark, no_rows):
    assert {tuple(r)[1:] for r in jobs.catalog_refresh(spark, no_rows).collect()} == {(0, None, None)}


def test_a_refresh_replaces_its_days_and_widens_the_table(spark, scratch):
    create_database(spark, "refresh_test", scratch)
    days = lambda *rows: spark.createDataFrame([(dt.date(2024, 2, d), x) for d, x in rows], "record_date date, x int")
    try:
        refresh_days(spark, "refresh_test.t", days((1, 1), (2, 2), (3, 3), (4, 4), (5, 5)))
        refresh_days(spark, "refresh_test.t", days((2, 20), (4, 40)).withColumn("y", F.lit("new")))
        refresh_days(spark, "refresh_test.t", days())
        refresh_days(spark, "refresh_test.t", days((5, 50)))
        rows = spark.sql("SELECT day(record_date), x, y FROM refresh_test.t").collect()
        assert sorted(map(tuple, rows)) == [(1, 1, None), (2, 20, "new"), (4, 40, "new"), (5, 50, None)]
        with pytest.raises(ValueError, match="NULL record_date"):
            refresh_days(spark, "refresh_test.t", days((6, 6)).withColumn("record_date", F.lit(None).cast("date")))
        replace_snapshot(days((1, 1)), "refresh_test.s")
        replace_snapshot(spark.range(3), "refresh_test.s")
        assert spark.table("refresh_test.s").columns == ["id"] and spark.table("refresh_test.s").count() == 3
    finally:
        spark.sql("DROP DATABASE refresh_test CASCADE")
