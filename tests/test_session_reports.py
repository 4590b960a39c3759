"""Reports on running sessions, repeated replies, phrases and billing, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from parlance.plans.answer_loops import bot_answer_loops
from parlance.plans.billing_audit import billing_audit
from parlance.plans.capacity import peak_concurrent_sessions
from parlance.plans.trends import trending_requests
from parlance.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}+00:00")


def _rows(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _turns(spark, turns: list[tuple]):
    names = ["id", "session_code", "create_date", "user_sent", "text"]
    return _rows(spark, "user_interaction", [dict(zip(names, turn, strict=True)) for turn in turns])



def _listed(spark, calls: list[tuple]):
    rows = [
        {"session_code": code, "conversation_started_at": start, "duration_in_seconds": seconds, "channel": (None, None, channel)}
        for code, start, seconds, channel in calls
    ]
    return _rows(spark, "conversation_list", rows)


def test_peak_counts_sessions_begun_before_and_excludes_the_end(spark):
    calls = [
        ("a", "2024-03-04T23:00:00Z", 7200, "x"),  # runs past midnight
        ("b", "2024-03-04T23:30:00.5Z", 3600, "x"),
        ("b", "2024-03-04T23:30:00.5Z", 3600, "x"),
        ("c", "2024-03-05T01:00:00Z", 60, "x"),  # starts as a ends
        ("d", "2024-03-05T09:00:00+02:00", 60, None),
        ("e", "no time", 60, "x"),
        ("f", "2024-03-07T00:00:00Z", 0, "x"),
    ]
    found = {(r.record_date.day, r.channel_uuid): r for r in peak_concurrent_sessions(_listed(spark, calls)).collect()}
    assert {k: (r.sessions_started, r.peak_sessions) for k, r in found.items()} == {
        (4, "x"): (2, 2),
        (5, "x"): (1, 2),
        (5, None): (1, 1),
    }
    in_utc = peak_concurrent_sessions(_listed(spark, calls)).selectExpr("record_date", "channel_uuid", "unix_micros(peak_at) AS at")
    moments = {(r.record_date.day, r.channel_uuid): r["at"] for r in in_utc.collect()}
    start = int(DAY.timestamp()) * 1_000_000
    hour = 3_600_000_000
    assert moments == {(4, "x"): start + 23 * hour + hour // 2 + 500_000, (5, "x"): start + 24 * hour, (5, None): start + 31 * hour}


def test_loops_go_on_across_hours_and_end_at_empty_replies(spark):
    turns = [
        (1, "s", _at("04T10:58:00"), 0, "<b>Sorry?</b>"),
        (2, "s", _at("04T10:59:00"), 1, "help"),
        (3, "s", _at("04T10:59:30"), 0, " Sorry? "),
        (4, "s", _at("04T11:30:00"), 1, "help"),
        (5, "s", _at("04T12:10:00"), 0, "Sorry?"),
        (6, "s", _at("04T12:10:00"), 0, "Sorry?"),  # stored twice
        (7, "s", _at("04T12:11:00"), 1, None),
        (8, "s", _at("04T12:12:00"), 0, None),
        (9, "s", _at("04T12:13:00"), 0, "Sorry?"),
        (10, "s", _at("04T12:14:00"), 0, "Bye"),
        (11, "s", _at("04T12:15:00"), 0, "Sorry?"),
        (12, "s", _at("04T13:00:00"), 0, "sorry?"),
        (13, "t", _at("04T10:00:00"), 0, "Hi"),
        (14, "t", _at("04T10:00:00"), 1, "Hi"),
        (15, "t", _at("04T10:01:00"), 0, "Hi"),
        (16, None, _at("04T10:00:00"), 0, "Hi"),
        (17, None, _at("04T10:01:00"), 0, "Hi"),
    ]
    listed = _rows(spark, "conversation_list", [{"session_code": "t", "tags": [(None, None), ("#connect_to_agent", None)]}, {"session_code": "s"}])
    found = sorted(tuple(r) for r in bot_answer_loops(_turns(spark, turns), listed).drop("started_at", "ended_at").collect())
    assert found == [(1, "s", "Sorry?", 3, 2, False), (13, "t", "Hi", 2, 1, True)]


def test_phrases_are_compared_with_the_week_before(spark):
    turns = [(i, f"s{i}", _at(f"0{1 + i % 2}T08:00:00"), 1, "my bill") for i in range(4)]
    turns += [
        (10, "a", _at("04T08:00:00"), 1, "Internet DOWN, my bill"),
        (11, "a", _at("04T09:00:00"), 1, "internet <i>down</i>"),
        (12, "b", _at("04T09:00:00"), 1, "internet down"),
        (13, "c", _at("04T09:00:00"), 1, ""),
        (14, "z", _at("20T09:00:00"), 1, "nothing before"),
    ]
    found = trending_requests(_turns(spark, turns), top=2).where("record_date = DATE'2024-03-04'").orderBy("rank").collect()
    assert [(r["rank"], r.phrase, r.sessions, r.expected_sessions) for r in found] == [(1, "internet down", 2, 0.0), (2, "down my", 1, 0.0)]
    assert trending_requests(_turns(spark, turns)).where("record_date > DATE'2024-03-10'").isEmpty()


def test_audit_adds_up_to_each_session_once(spark):
    turns = [
        (1, "a", _at("04T23:50:00"), 1, "hello"),
        (2, "a", _at("04T23:50:00"), 1, "hello"),  # submitted twice
        (3, "a", _at("05T00:10:00"), 0, "hi"),
        (4, None, _at("05T08:00:00"), 1, None),
    ]
    usage = [
        {"id": 1, "session_code": "a", "create_date": _at("04T23:55:00"), "used_tokens": 30},
        {"id": 2, "session_code": "a", "create_date": _at("05T00:05:00"), "used_tokens": 10},
        {"id": 3, "session_code": "q", "create_date": _at("09T00:05:00"), "used_tokens": None},
    ]
    audit = billing_audit(_turns(spark, turns), _rows(spark, "genai_requests_usage", usage)).orderBy("record_date").collect()
    assert [tuple(r)[1:] for r in audit] == [
        (20.0, 0.0, 20.0, 30, 2, 1),
        (20.0, 20.0, 20.0, 10, 1, 0),
        (None, None, None, None, None, None),
    ]


def test_no_rows_give_no_rows(spark):
    turns, listed = _turns(spark, []), _rows(spark, "conversation_list", [])
    assert bot_answer_loops(turns, listed).isEmpty() and trending_requests(turns).isEmpty()
    assert peak_concurrent_sessions(listed).isEmpty()
    assert billing_audit(turns, _rows(spark, "genai_requests_usage", [])).isEmpty()
