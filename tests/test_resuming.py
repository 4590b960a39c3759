"""Stopped backfills and streams continue, and every job accepts tables without rows."""

from __future__ import annotations

import pytest

from parlance import jobs
from parlance.plans import backfill
from parlance.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


class Stopped(Exception):
    pass


def stopping(function, after: int):
    """``function`` until it has run ``after`` times, then a stop; ``calls`` counts the runs."""

    def wrapped(*args, **kwargs):
        if wrapped.calls == after:
            raise Stopped
        wrapped.calls += 1
        return function(*args, **kwargs)

    wrapped.calls = 0
    return wrapped


@pytest.mark.parametrize("job", ["history_backfill", "billing_backfill_by_month"])
def test_a_stopped_backfill_continues(spark, sf0001, monkeypatch, job):
    replace = backfill.date_range_replace
    monkeypatch.setattr(backfill, "date_range_replace", stopping(replace, 1))
    with pytest.raises(Stopped):
        getattr(jobs, job)(spark, sf0001)
    rest = stopping(replace, 99)
    monkeypatch.setattr(backfill, "date_range_replace", rest)
    resumed = getattr(jobs, job)(spark, sf0001).collect()
    assert rest.calls == 2  # of three windows or months, the first was done
    assert_same_rows(getattr(jobs, job)(spark, sf0001).collect(), resumed)
    assert rest.calls == 5  # a finished run is followed by a whole new one


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("none")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "history_backfill", "billing_backfill_by_month", "intent_classifier", "containment_model", "request_topic_clusters",
        "stream_session_tags", "stream_answers", "stream_interactions_clean", "stream_payload_quarantine",
        "stream_billing_report", "stream_daily_call_volume", "stream_tag_use_counts", "json_infer", "frequent_user_texts",
    ],
)
def test_no_rows_in_no_rows_out(spark, no_rows, sf0001, job):
    assert getattr(jobs, job)(spark, no_rows).count() == 0


def test_snapshots_of_empty_tables(spark, no_rows):
    assert {r.rows for r in jobs.database_snapshot_refresh(spark, no_rows).collect()} == {0}
