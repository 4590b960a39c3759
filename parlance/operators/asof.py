"""As-of join: for every row the latest change of its key at or before the row's time.

Rows and changes of a key are merged in time order, and the last change is carried forward.
A busy key would make one long sorted run, so time is cut into buckets: each bucket starts with
the change that was valid when it began, found by the same merge over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / (BUCKET_SECONDS * 1_000_000))


def with_latest(rows: DataFrame, changes: DataFrame, key: str, at: str, since: str, rank: str) -> DataFrame:
    """``rows`` with a struct ``latest``: the row of ``changes`` with an equal ``key`` and the greatest ``since`` up to ``at``.

    Ties take the greater ``rank``. ``latest`` is NULL where there is no such change, the key is NULL or
    the row has no time. Every row is kept once.
    """
    change = F.struct(*[F.col(c) for c in changes.columns])
    marks = changes.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.col(rank).alias("_rank"), change.alias("latest")
    )
    keyed = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at"))
    keyed = keyed.withColumn("_bucket", _bucket(F.col("_at")))
    latest = F.last("latest", ignorenulls=True)

    # Changes come before rows of the same time, the greatest rank last.
    order = ["_at", F.col("_row").isNotNull(), "_rank"]
    starts = keyed.where("_key IS NOT NULL AND _at IS NOT NULL").select("_key", "_bucket").distinct()
    start = F.timestamp_micros((F.col("_bucket") * BUCKET_SECONDS * 1_000_000).cast("long"))
    starts = starts.select("_key", start.alias("_at"), F.struct("_bucket").alias("_row"), "_bucket")
    by_key = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = starts.unionByName(marks, allowMissingColumns=True).withColumn("latest", latest.over(by_key))
    carried = carried.where("_row IS NOT NULL AND latest IS NOT NULL").select("_key", "_at", "_bucket", "latest")

    inside = marks.withColumn("_bucket", _bucket(F.col("_at")))
    merged = keyed.unionByName(carried, allowMissingColumns=True).unionByName(inside, allowMissingColumns=True)
    # A carried change has no rank, so a change at the very start of its bucket follows it.
    by_bucket = Window.partitionBy("_key", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("latest", latest.over(by_bucket)).where("_row IS NOT NULL")
    known = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return found.select("_row.*", F.when(known, F.col("latest")).alias("latest"))
