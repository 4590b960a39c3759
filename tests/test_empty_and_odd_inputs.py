"""Table jobs on empty batches, and texts that only look like timestamps or JSON lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parlance import jobs
from parlance.functions import iso_record_date
from parlance.sources.json_records import json_infer

TABLE_JOBS = [
    "answers_table",
    "billing_report",
    "call_flow_report",
    "conversations_table",
    "messages_table",
    "session_tags_table",
    "adopt_language_code",
]


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("conversation_list", "conversation_details", "message_list", "user_interaction", "genai_requests_usage"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_empty_first_batch_gives_no_rows(spark, empty_tables, sf0001, job):
    out = getattr(jobs, job)(spark, empty_tables)
    assert out.count() == 0
    assert out.columns == getattr(jobs, job)(spark, sf0001).columns


def test_only_whole_valid_timestamps_have_a_date(spark):
    texts = ["2024-01-08T10:00:00Z", "2024-01-08T10:00:00Z\n", "2024-01-08T10:00:00+99:99", "2024-01-08T10:00:00-05:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_record_date("t").isNotNull().alias("ok"))
    assert [r["ok"] for r in rows.collect()] == [True, False, False, True]


def test_records_over_several_lines_stay_whole(spark, scratch):
    bodies = spark.createDataFrame([('{\n  "a": 1,\n  "b": "x"\n}',), ('{"a": 2}',)], "payload string")
    rows = json_infer(spark, bodies, f"{scratch}/records").orderBy("a").select("a", F.coalesce("b", F.lit("-"))).collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (2, "-")]
