"""The chatbot dashboard's paged REST API as a distributed, resumable Spark source.

The API lists conversations (and bot messages) for a date and hour range, page
by page, until a page says it is the last; it also serves one detail document
per session. Instead of walking pages on the driver, the listing is split into
day slices, and Spark tasks walk the pages of their slices in parallel.

Listing runs in rounds. Each round is one Spark job that, for every slice not
yet finished, fetches up to ``pages_per_round`` further pages and appends them
to a landing table (one row per page: the slice, the page number, its ``last``
flag and its records as JSON text). A round commits atomically, so a stopped
listing resumes from the last landed page of each slice; a slice whose last
page has landed is never fetched again.

The caller supplies the client: any picklable object with

* ``login() -> str``: a fresh access token;
* ``list_page(endpoint, day, hour_from, hour_to, channel, page, size, token) -> (status, body)``:
  one page, body being JSON text ``{"content": [...], "last": bool}``;
* ``get_detail(session_code, token) -> (status, body)``: one detail document.

Tasks retry a failed call with jittered exponential back-off and renew the token
once when a call answers 401. A page that still fails makes the job fail, and
nothing downstream is written.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.sources.tables import CONVERSATION_LIST, MESSAGE_LIST, TAG_STRUCT


class ApiError(RuntimeError):
    """A call that failed on every attempt."""


@dataclass(frozen=True)
class RetryPolicy:
    """Attempts per call and the jittered exponential back-off between them (seconds)."""

    attempts: int = 2
    multiplier: float = 2.0
    max_wait: float = 120.0

    def wait(self, attempt: int) -> float:
        return random.uniform(0, min(self.max_wait, self.multiplier * (2**attempt)))


class _Session:
    """Token state of one task: logs in lazily and renews once per call on 401."""

    def __init__(self, client, policy: RetryPolicy):
        self.client = client
        self.policy = policy
        self.token: str | None = None

    def call(self, fn, what: str, raise_on_failure: bool = True) -> tuple[int | None, str | None]:
        """Run ``fn(token)`` until it answers 200; renew the token once on 401.

        On failure after all attempts, raise ``ApiError`` or, with
        ``raise_on_failure=False``, return the last answer (status NULL on timeout).
        """
        renewed = False
        last: tuple[int | None, str | None] = (None, None)
        last_error = None
        attempt = 0
        while attempt < self.policy.attempts:
            if self.token is None:
                self.token = self.client.login()
            try:
                status, body = fn(self.token)
            except Exception as exc:  # network errors and timeouts are retried
                status, body, last_error = None, None, exc
            if status == 401 and not renewed:
                self.token, renewed = self.client.login(), True
                continue
            if status == 200:
                return status, body
            last = (status, body)
            last_error = last_error or f"HTTP {status}"
            attempt += 1
            if attempt < self.policy.attempts:
                time.sleep(self.policy.wait(attempt))
        if raise_on_failure:
            raise ApiError(f"{what} failed after {self.policy.attempts} attempts: {last_error}")
        return last


SLICE_SCHEMA = T.StructType(
    [
        T.StructField("slice_day", T.DateType()),
        T.StructField("hour_from", T.IntegerType()),
        T.StructField("hour_to", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        *SLICE_SCHEMA.fields,
        T.StructField("page", T.IntegerType()),
        T.StructField("last", T.BooleanType()),
        T.StructField("records", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def day_slices(
    spark: SparkSession,
    first: dt.date,
    last: dt.date,
    hours: tuple[int, int] = (0, 23),
    channel: str | None = None,
    hours_per_slice: int | None = None,
) -> DataFrame:
    """Slices of the listing: each day in [first, last], for the given hours and channel (None: all).

    With ``hours_per_slice`` each day is cut further into blocks of that many
    hours, so a very busy day is paged by several tasks instead of one.
    """
    width = hours_per_slice or (hours[1] - hours[0] + 1)
    starts = list(range(hours[0], hours[1] + 1, width))
    blocks = F.explode(
        F.array(*[F.struct(F.lit(h).alias("hour_from"), F.lit(min(h + width - 1, hours[1])).alias("hour_to"))
                  for h in starts])
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("slice_day"), blocks.alias("b")
    )
    return days.select(
        "slice_day",
        F.col("b.hour_from").cast("int").alias("hour_from"),
        F.col("b.hour_to").cast("int").alias("hour_to"),
        F.lit(channel).cast("string").alias("channel"),
    )


def _page_fetcher(client, endpoint: str, page_size: int, pages_per_round: int, policy: RetryPolicy):
    def run(batches):
        import pandas as pd

        session = _Session(client, policy)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                page = int(row.next_page)
                for _ in range(pages_per_round):

                    def call(token, _row=row, _page=page):
                        return client.list_page(
                            endpoint, _row.slice_day, int(_row.hour_from), int(_row.hour_to),
                            _row.channel, _page, page_size, token,
                        )

                    _, body = session.call(call, f"{endpoint} {row.slice_day} page {page}")
                    doc = json.loads(body)
                    records = [json.dumps(r, ensure_ascii=False) for r in (doc.get("content") or [])]
                    if not isinstance(doc.get("last"), bool):
                        raise ApiError(f"{endpoint} {row.slice_day} page {page}: no flag for the last page")
                    is_last = doc["last"]
                    out.append(
                        {
                            "slice_day": row.slice_day,
                            "hour_from": int(row.hour_from),
                            "hour_to": int(row.hour_to),
                            "channel": row.channel,
                            "page": page,
                            "last": is_last,
                            "records": records,
                            "fetched_at": pd.Timestamp.now(tz="UTC"),
                        }
                    )
                    if is_last:
                        break
                    page += 1
            yield pd.DataFrame(out, columns=[f.name for f in PAGE_SCHEMA.fields])

    return run


def pending_slices(spark: SparkSession, slices: DataFrame, landing: str) -> DataFrame:
    """Slices not finished in the landing table, with the next page to fetch."""
    from parlance.operators.history import table_exists

    keys = ["slice_day", "hour_from", "hour_to", "channel"]
    progress = None
    if table_exists(spark, landing):
        landed = spark.read.schema(PAGE_SCHEMA).parquet(landing)
        progress = landed.groupBy(*keys).agg(
            F.max("page").alias("max_page"), F.max(F.col("last").cast("int")).alias("done")
        )
    if progress is None:
        return slices.withColumn("next_page", F.lit(0))
    cond = [slices[k].eqNullSafe(progress[k]) for k in keys]
    joined = slices.join(progress, cond, "left").select(
        *[slices[k] for k in keys], progress["max_page"], progress["done"]
    )
    return joined.where(F.coalesce(F.col("done"), F.lit(0)) == 0).select(
        *keys, (F.coalesce(F.col("max_page"), F.lit(-1)) + 1).alias("next_page")
    )


def paged_scan(
    spark: SparkSession,
    client,
    endpoint: str,
    slices: DataFrame,
    landing: str,
    page_size: int = 20,
    pages_per_round: int = 50,
    max_tasks: int = 64,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """List every slice to its last page into ``landing`` (resuming what is there); return the pages.

    ``max_tasks`` caps how many slices are fetched concurrently, which is how
    load on the API is bounded.
    """
    fetch = _page_fetcher(client, endpoint, page_size, pages_per_round, policy)
    while True:
        todo = pending_slices(spark, slices, landing).cache()
        n = todo.count()
        if n == 0:
            todo.unpersist()
            break
        pages = todo.repartition(min(n, max_tasks)).mapInPandas(fetch, PAGE_SCHEMA)
        pages.write.mode("append").partitionBy("slice_day").parquet(landing)
        todo.unpersist()
    return spark.read.schema(PAGE_SCHEMA).parquet(landing)


def landed_records(pages: DataFrame) -> DataFrame:
    """One row per listed record (JSON text) with its landing time, in page order."""
    return pages.select(
        "slice_day", "page", "fetched_at", F.posexplode("records").alias("position", "record")
    )


# The list records as the API writes them (camelCase), pinned.
API_CONVERSATION_RECORD = T.StructType(
    [
        T.StructField("sessionCode", T.StringType()),
        T.StructField("conversationStartedAt", T.StringType()),
        T.StructField(
            "channel",
            T.StructType(
                [T.StructField("botUuid", T.StringType()), T.StructField("name", T.StringType()),
                 T.StructField("uuid", T.StringType())]
            ),
        ),
        T.StructField("durationInSeconds", T.LongType()),
        T.StructField("flowsTravelled", T.LongType()),
        T.StructField("flowsTravelledNames", T.ArrayType(T.StringType())),
        T.StructField("satisfaction", T.DoubleType()),
        T.StructField("userMessage", T.StringType()),
        T.StructField("userMessages", T.LongType()),
        T.StructField("tags", T.ArrayType(TAG_STRUCT)),
    ]
)

API_MESSAGE_RECORD = T.StructType(
    [
        T.StructField("messageId", T.StringType()),
        T.StructField("sessionCode", T.StringType()),
        T.StructField("deliveredAt", T.StringType()),
        T.StructField("channelUuid", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("answerNames", T.ArrayType(T.StringType())),
    ]
)


def as_conversation_list(pages: DataFrame) -> DataFrame:
    """Landed list pages as rows of the conversation list table (pinned schema, snake_case)."""
    recs = landed_records(pages).select(F.from_json("record", API_CONVERSATION_RECORD).alias("r"), "fetched_at")
    snake = [f.name for f in CONVERSATION_LIST.fields if f.name != "fetched_at"]
    cols = [F.col(f"r.{api.name}").alias(name) for api, name in zip(API_CONVERSATION_RECORD.fields, snake)]
    out = recs.select(*cols, "fetched_at")
    return out.withColumn("channel", F.col("channel").cast(CONVERSATION_LIST["channel"].dataType))


def as_message_list(pages: DataFrame) -> DataFrame:
    """Landed message pages as rows of the message list table."""
    recs = landed_records(pages).select(F.from_json("record", API_MESSAGE_RECORD).alias("r"), "fetched_at")
    snake = [f.name for f in MESSAGE_LIST.fields if f.name != "fetched_at"]
    cols = [F.col(f"r.{api.name}").alias(name) for api, name in zip(API_MESSAGE_RECORD.fields, snake)]
    return recs.select(*cols, "fetched_at")


DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("original_session_code", T.StringType()),
        T.StructField("conversation_started_at", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _detail_fetcher(client, policy: RetryPolicy):
    def run(batches):
        import pandas as pd

        session = _Session(client, policy)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = session.call(
                    lambda token, _c=row.session_code: client.get_detail(_c, token), "lookup", raise_on_failure=False
                )
                out.append(
                    {
                        "original_session_code": row.session_code,
                        "conversation_started_at": row.conversation_started_at,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "http_status": status,
                        "payload": body,
                    }
                )
            yield pd.DataFrame(out, columns=[f.name for f in DETAIL_SCHEMA.fields])

    return run


def detail_lookup(
    client, keys: DataFrame, max_tasks: int = 64, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Fetch one detail document per (session_code, conversation_started_at) key, in parallel.

    Every key yields one row stamped with the requested code, the list's start
    time and the HTTP status (NULL on timeout); a failed lookup keeps its error
    body, so ``missing_details`` can find it and it can be fetched again.
    Materialise the result (write it) before using it twice: each action refetches.
    """
    rows = keys.select("session_code", "conversation_started_at").repartition(max_tasks, "session_code")
    fetched = rows.mapInPandas(_detail_fetcher(client, policy), DETAIL_SCHEMA)
    return fetched.select(F.monotonically_increasing_id().alias("fetch_id"), *DETAIL_SCHEMA.fieldNames())
