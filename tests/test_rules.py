"""Hand-built inputs that pin the behaviour of the funnel, channel split, scalars and history writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parlance.functions import half_up_div, iso_record_date, normalise_request, percent_label, strip_markup
from parlance.operators.details import latest_conversations, parse_pinned, quarantine
from parlance.operators.flatten import session_tags
from parlance.operators.history import date_range_replace, read_history, snapshot_overwrite
from parlance.plans.call_flow import FunnelTags, call_flow_report, weekly_call_flow_report
from parlance.sources.tables import CONVERSATION_DETAILS, CONVERSATION_LIST
from tests.helpers import assert_same_rows

D = dt.date


def _listing(code, start, secs, flows, tags):
    tag_structs = None if tags is None else [{"name": t, "uuid": f"u{t}"} for t in tags]
    return (code, start, {"bot_uuid": "b", "name": "Voice", "uuid": "ch"}, secs, None, flows, None, None, None,
            tag_structs, dt.datetime(2024, 3, 1))


@pytest.fixture()
def listed(spark):
    # Made-up listings for the test.
    rows = [
        _listing("c0", "2024-02-05T10:00:00Z", 60, ["a"], ["#issue_resolved"]),
        _listing("c1", "2024-02-06T10:00:00.000-05:00", 100, ["a", "b"], ["#connect_to_agent", "#connect_to_agent_requested"]),
        _listing("c2", "2024-02-06T11:00:00Z", 200, ["a"], ["#issue_resolved", "#app_cant_open", "#update_install_software"]),
        _listing("c3", "2024-02-06T12:00:00Z", 30, [], []),
        _listing("c4", "2024-02-07T09:00:00Z", 90, ["a"], ["#connect_to_agent", "#issue_resolved"]),
        _listing("c5", "2024-02-08T09:00:00Z", None, None, ["#other"]),
        _listing("c6", "N/A", 10, ["a"], ["#issue_resolved"]),
    ]
    return spark.createDataFrame(rows, CONVERSATION_LIST)


def test_call_flow_funnel(listed):
    tags = FunnelTags(by_design=("#app_cant_open", "#update_install_software"))
    out = call_flow_report(listed, tags).collect()
    assert_same_rows(
        out,
        [
            (D(2024, 2, 6), 3, 1, "33.33%", 1, 1, "33.33%", 1.83, 1, 2),
            (D(2024, 2, 7), 1, -1, "-100.0%", 1, 1, "100.0%", 1.5, 0, 0),
            (D(2024, 2, 8), 1, None, None, None, None, None, None, 0, 0),
        ],
    )


def test_call_flow_repeated_listing_is_idempotent(spark, listed):
    twice = listed.unionByName(listed).unionByName(listed.where("session_code = 'c1'"))
    assert_same_rows(call_flow_report(twice).collect(), call_flow_report(listed).collect())


def test_weekly_rolls_up_days(listed):
    tags = FunnelTags(by_design=("#app_cant_open", "#update_install_software"))
    (week,) = weekly_call_flow_report(listed, tags).collect()
    assert week["week_start"] == D(2024, 2, 5)
    assert week["calls_offered"] == 5 and week["agent_offered"] == 2 and week["calls_contained"] == 2
    assert week["calls_abandoned"] == 1 and week["abandoned_pct"] == "20.0%"


def test_session_tags_fan_out(listed):
    counts = {r["session_code"]: r["count"] for r in session_tags(listed).groupBy("session_code").count().collect()}
    assert counts == {"c0": 1, "c1": 4, "c2": 3, "c3": 1, "c4": 2, "c5": 1}


def test_channel_split(spark):
    msgs = [
        ("TEXT", "Hello", []),
        ("user_input", "agent", [{"responseType": "x", "responseName": "y"}] * 2),
        ("IMAGE", "x.png", None),
        ("Text", None, None),
    ]
    import json

    payloads = [
        json.dumps({"sessionCode": "s1", "messages": [
            {"type": t, "content": c, "nlpResponses": n} for t, c, n in msgs]}),
        json.dumps({"sessionCode": "s2", "messages": []}),
        json.dumps({"sessionCode": "s3"}),
    ]
    rows = [(i, f"s{i + 1}", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 7), 200, p) for i, p in enumerate(payloads)]
    conv = latest_conversations(spark.createDataFrame(rows, CONVERSATION_DETAILS)).orderBy("original_session_code")
    got = [(r["left_channel"], r["right_channel"]) for r in conv.collect()]
    assert got == [(["Hello", None], ["agent"]), ([], []), (None, None)]


def test_latest_usable_fetch_wins(spark):
    # Made-up responses, including deliberately truncated and error bodies.
    rows = [
        (1, "s1", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 7), 200, '{"sessionCode": "old"}'),
        (2, "s1", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 8), 200, '{"sessionCode": "new"}'),
        (3, "s1", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 9), 500, '{"error": "x"}'),
        (4, "s1", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 9), 200, '{"sessionCode": "trunc'),
        (5, "s2", "2024-13-45T99:00:00Z", dt.datetime(2024, 2, 9), 200, '{"sessionCode": "s2"}'),
        (6, "s3", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 9), None, None),
        (7, "s4", "2024-02-06T10:00:00Z", dt.datetime(2024, 2, 9), 200, '{"error": "rate limit"}'),
    ]
    details = spark.createDataFrame(rows, CONVERSATION_DETAILS)
    kept = latest_conversations(details).collect()
    assert [(r["original_session_code"], r["session_code"]) for r in kept] == [("s1", "new")]
    reasons = {r["fetch_id"]: r["reason"] for r in quarantine(details).collect()}
    assert reasons == {3: "http_error", 4: "malformed", 5: "no_date", 6: "timeout", 7: "error_body"}


def test_pinned_parse_keeps_payload(spark):
    # Made-up bodies, two of them deliberately malformed.
    rows = [(1, "a", None, None, 200, '{"sessionCode": "a", "later": 2}'), (2, "b", None, None, 200, '{"SessionCode": "b"}'),
            (3, "c", None, None, 200, "null"), (4, "d", None, None, 200, "{bad")]
    parsed = parse_pinned(spark.createDataFrame(rows, CONVERSATION_DETAILS)).orderBy("fetch_id").collect()
    assert [r["session_code"] for r in parsed] == ["a", None, None, None]
    assert parsed[0]["raw_api_response"] == '{"sessionCode": "a", "later": 2}'
    assert parsed[3]["raw_api_response"] == "{bad"


def test_scalars(spark):
    df = spark.createDataFrame(
        [("<b>Hi</b> &amp; bye",), ("a < b and c > d",), ("<a\nb> kept",), (None,), ("<x <y> z",)], "s string"
    )
    assert [r[0] for r in df.select(strip_markup("s")).collect()] == ["Hi &amp; bye", "a  d", "<a\nb> kept", None, " z"]
    dates = spark.createDataFrame(
        [("2024-02-06T23:30:00.000-05:00",), ("junk",), ("2024-02-30T10:00:00Z",), ("2024-02-06",), ("",)], "s string"
    )
    assert [r[0] for r in dates.select(iso_record_date("s")).collect()] == [D(2024, 2, 6), None, None, None, None]
    nums = spark.createDataFrame([(1, 3), (-1, 2), (5, 2), (7, 0), (None, 2)], "a long, b long")
    assert [r[0] for r in nums.select(half_up_div(F.col("a"), F.col("b"))).collect()] == [0, -1, 3, None, None]
    pct = spark.createDataFrame([(5000,), (3333,), (-10000,), (0,)], "h long")
    assert [r[0] for r in pct.select(percent_label(F.col("h"))).collect()] == ["50.0%", "33.33%", "-100.0%", "0.0%"]
    text = spark.createDataFrame([("  <b>Reset</b>\tMY  password ",), ("<p> </p>",)], "s string")
    assert [r[0] for r in text.select(normalise_request("s")).collect()] == ["reset my password", None]


def _history_rows(spark, pairs, extra=None):
    schema = "v int, record_date date" + (", extra string" if extra else "")
    rows = [(v, d) + ((extra,) if extra else ()) for v, d in pairs]
    return spark.createDataFrame(rows, schema)


def _days(n):
    return D(2024, 1, n)


def test_range_replace(spark, scratch):
    path = f"{scratch}/t"
    date_range_replace(spark, _history_rows(spark, [(1, _days(1)), (2, _days(2)), (3, _days(3)), (4, _days(4))]), path)
    batch = _history_rows(spark, [(10, _days(1)), (30, _days(3))])
    for _ in range(2):
        date_range_replace(spark, batch, path)
        assert sorted(r["v"] for r in read_history(spark, path).collect()) == [4, 10, 30]
    wider = _history_rows(spark, [(10, _days(1)), (30, _days(3))], extra="x")
    date_range_replace(spark, wider, path)
    got = {r["v"]: r["extra"] for r in read_history(spark, path).collect()}
    assert got == {10: "x", 30: "x", 4: None}
    assert date_range_replace(spark, _history_rows(spark, [])[["v", "record_date"]], path) is None
    with pytest.raises(ValueError):
        date_range_replace(spark, _history_rows(spark, [(99, _days(2)), (98, None)]), path)
    assert sorted(r["v"] for r in read_history(spark, path).collect()) == [4, 10, 30]


def test_snapshot_replaces_schema(spark, scratch):
    path = f"{scratch}/snap"
    snapshot_overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    snapshot_overwrite(spark.createDataFrame([(5,), (6,)], "z long"), path)
    out = spark.read.parquet(path)
    assert out.columns == ["z"] and sorted(r["z"] for r in out.collect()) == [5, 6]


def test_funnel_from_stored_session_tags_prunes_days(spark, sf001, scratch):
    from parlance.plans.call_flow import call_flow_from_session_tags
    from parlance.sources.tables import read_table

    listed = read_table(spark, sf001, "conversation_list")
    path = f"{scratch}/session_tags"
    date_range_replace(spark, session_tags(listed), path, stage=False)
    stored = read_history(spark, path)
    report = call_flow_from_session_tags(stored)
    assert_same_rows(report.collect(), call_flow_report(listed).collect())
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(record_date" in plan and "2024-02-06" in plan
