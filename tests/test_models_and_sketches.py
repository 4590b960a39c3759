"""Quality checks for the learned and approximate jobs, against exact brute-force answers."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from parlance import jobs
from parlance.operators.details import latest_conversations
from parlance.plans import interactions, listings
from parlance.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_approx_daily_sessions_within_bound(spark, sf001):
    listed = read_table(spark, sf001, "conversation_list")
    approx = {r[0]: r[1] for r in listings.approx_daily_sessions(listed).collect()}
    exact = {
        r[0]: r[1]
        for r in listings.dated(listed).groupBy("record_date").agg(F.count_distinct("session_code")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_handle_time_quantiles_rank_error(spark, sf001):
    listed = read_table(spark, sf001, "conversation_list")
    got = {r["record_date"]: r for r in listings.handle_time_quantiles(listed).collect()}
    groups = (
        listings.dated(listed)
        .where(F.col("session_code").isNotNull())
        .groupBy("record_date", "session_code")
        .agg(F.max("duration_in_seconds").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("record_date")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    for row in groups:
        vs, n = row["vs"], len(row["vs"])
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = max(1, math.ceil(q * n))
            value = got[row["record_date"]][col]
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_user_texts_bounds(spark, sf001):
    ui = read_table(spark, sf001, "user_interaction")
    got = {r[0]: r[1] for r in jobs.frequent_user_texts(spark, sf001).collect()}
    counts = {r[0]: r[1] for r in interactions.request_text_counts(ui).collect()}
    n = sum(counts.values())
    for text, c in counts.items():
        if c >= 0.001 * n:
            assert text in got and abs(got[text] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert text not in got


def test_list_records_json_round_trip(spark, data_root):
    listed = read_table(spark, f"{data_root}/odd", "conversation_list")
    rows = listings.records_as_json(listed).collect()
    original = listed.collect()
    assert len(rows) == len(original)
    parsed = sorted(json.dumps(json.loads(r["payload"]), sort_keys=True, ensure_ascii=False) for r in rows)

    def as_json(row):
        d = {}
        for k, v in row.asDict(recursive=True).items():
            if v is None:
                continue
            if k == "fetched_at":
                v = v.isoformat(timespec="microseconds") + "Z"
            d[k] = v
        return json.dumps(d, sort_keys=True, ensure_ascii=False)

    def norm(text):
        d = json.loads(text)
        if "fetched_at" in d:
            d["fetched_at"] = d["fetched_at"].replace("+00:00", "Z")
        d = {k: v for k, v in d.items() if v is not None}
        if isinstance(d.get("channel"), dict):
            d["channel"] = {k: v for k, v in d["channel"].items() if v is not None}
        if isinstance(d.get("tags"), list):
            d["tags"] = [None if t is None else {k: v for k, v in t.items() if v is not None} for t in d["tags"]]
        return json.dumps(d, sort_keys=True, ensure_ascii=False)

    assert sorted(norm(p) for p in parsed) == sorted(norm(as_json(r)) for r in original)


def test_json_infer_agrees_with_pinned_parse(spark, sf001, scratch):
    from parlance.operators.details import parse_pinned
    from parlance.sources.json_records import json_infer

    details = read_table(spark, sf001, "conversation_details").where("http_status = 200")
    inferred = json_infer(spark, details, f"{scratch}/records")
    assert "sessionCode" in inferred.columns and "messages" in inferred.columns
    assert inferred.count() == details.where("payload IS NOT NULL").count()
    pinned = parse_pinned(details).where("session_code IS NOT NULL").select("session_code")
    got = inferred.where("_corrupt_record IS NULL AND sessionCode IS NOT NULL").select("sessionCode")
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in pinned.collect())
    both = inferred.select("_corrupt_record", "sessionCode").collect()
    assert any(r[0] is not None for r in both)  # truncated bodies are kept aside
