"""Erasure from stored tables, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from parlance.operators import erasure
from parlance.operators.erasure import StoredTable, erase_sessions
from parlance.operators.history import date_range_replace, read_history, snapshot_overwrite

CODED = "session_code string, original_session_code string, record_date date"


@pytest.fixture()
def tables(spark, scratch):
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    rows = [("a", "x", first), ("a", "x", first), ("b", "a", second), ("b", None, first), (None, None, first), ("A", "a ", first)]
    date_range_replace(spark, spark.createDataFrame(rows, CODED), f"{scratch}/dated")
    snapshot_overwrite(spark.createDataFrame([(1, "a"), (2, "q"), (3, None)], "id int, session_code string"), f"{scratch}/snapshot")
    stored = {"dated": StoredTable(f"{scratch}/dated", "record_date"), "snapshot": StoredTable(f"{scratch}/snapshot")}
    return stored | {"missing": StoredTable(f"{scratch}/missing", "record_date")}


def _codes(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "code string")


def _held(spark, tables):
    dated = read_history(spark, tables["dated"].path).select("session_code", "original_session_code").collect()
    return sorted(map(str, map(tuple, dated))), sorted(r.id for r in read_history(spark, tables["snapshot"].path).collect())


KEPT = (sorted(map(str, [("b", None), (None, None), ("A", "a ")])), [2, 3])


def test_requested_sessions_leave_every_table_and_erasing_again_changes_nothing(spark, scratch, tables):
    lost = erase_sessions(spark, tables, _codes(spark, "a", "x", None, "nobody"), f"{scratch}/first").collect()
    assert [tuple(r) for r in lost] == [("dated", 3, 3, 2), ("snapshot", 1, 2, 1), ("missing", 0, 0, 0)]
    assert _held(spark, tables) == KEPT
    again = erase_sessions(spark, tables, _codes(spark, "a", "x"), f"{scratch}/second").collect()
    assert [tuple(r) for r in again] == [("dated", 0, 3, 0), ("snapshot", 0, 2, 0), ("missing", 0, 0, 0)]
    everyone = erase_sessions(spark, tables, _codes(spark, "b", "A", "q"), f"{scratch}/third").collect()
    assert [tuple(r) for r in everyone] == [("dated", 2, 1, 2), ("snapshot", 1, 1, 1), ("missing", 0, 0, 0)]


def test_a_stopped_erasure_is_completed(spark, scratch, tables, monkeypatch):
    def stopped(rows, path):
        rows.limit(0).write.mode("overwrite").parquet(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "snapshot_overwrite", stopped)
        erase_sessions(spark, tables, _codes(spark, "a", "x"), f"{scratch}/run")
    lost = erase_sessions(spark, tables, _codes(spark, "a", "x"), f"{scratch}/run").collect()
    assert [tuple(r) for r in lost] == [("dated", 3, 3, 2), ("snapshot", 1, 2, 1), ("missing", 0, 0, 0)]
    assert _held(spark, tables) == KEPT


@pytest.mark.parametrize("most_sent", [1_000_000, 0])
def test_rows_are_shuffled_only_for_very_many_requests(spark, scratch, tables, monkeypatch, most_sent):
    shuffled, replace_days = [], erasure.replace_days

    def watched(spark, rows, *args, rebalance=True):
        shuffled.append(rebalance)
        replace_days(spark, rows, *args, rebalance=rebalance)

    monkeypatch.setattr(erasure, "SENT_CODES", most_sent)
    monkeypatch.setattr(erasure, "replace_days", watched)
    lost = erase_sessions(spark, tables, _codes(spark, "a", "x"), f"{scratch}/run").collect()
    assert [tuple(r) for r in lost] == [("dated", 3, 3, 2), ("snapshot", 1, 2, 1), ("missing", 0, 0, 0)]
    assert _held(spark, tables) == KEPT
    assert shuffled == [most_sent == 0]
