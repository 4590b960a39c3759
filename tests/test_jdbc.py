"""Key-range splitting for parallel JDBC reads: every row in exactly one range, whatever the bounds.

No database is started; the predicates are evaluated by Spark over rows built here.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from parlance.sources.jdbc import key_range_predicates


def _covering(keys, low, high, parts):
    """How many predicates each key satisfies, with SQL semantics for NULL keys."""
    preds = key_range_predicates("id", low, high, parts)
    out = []
    for k in keys:
        hits = 0
        for p in preds:
            if p == "1 = 1":
                hits += 1
            elif k is None:
                hits += "IS NULL" in p
            else:
                hits += bool(eval(p.replace(" OR id IS NULL", "").replace("AND", "and"), {}, {"id": k}))
        out.append(hits)
    return out


@settings(max_examples=200, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=40),
    low=st.one_of(st.none(), st.integers(-500, 500)),
    width=st.integers(0, 800),
    parts=st.integers(1, 16),
)
def test_every_key_read_once(keys, low, width, parts):
    high = None if low is None else low + width
    assert all(h == 1 for h in _covering(keys, low, high, parts))


def test_predicates_split_in_spark(spark):
    rows = [(i,) for i in range(-5, 60)] + [(None,), (None,), (10_000,)]
    df = spark.createDataFrame(rows, "id long")
    preds = key_range_predicates("id", 0, 49, 8)
    assert len(preds) == 8
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == len(rows)
