"""Explicit schemas of the landed tables and a reader for them.

Schemas are pinned rather than inferred so that a batch in which, say, every
``tags`` array is empty still reads as ``array<struct<name, uuid>>`` and the
flattening code never sees a different type from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

TAG_STRUCT = T.StructType([T.StructField("name", _S), T.StructField("uuid", _S)])

CONVERSATION_LIST = T.StructType(
    [
        T.StructField("session_code", _S),
        T.StructField("conversation_started_at", _S),
        T.StructField(
            "channel",
            T.StructType([T.StructField("bot_uuid", _S), T.StructField("name", _S), T.StructField("uuid", _S)]),
        ),
        T.StructField("duration_in_seconds", T.LongType()),
        T.StructField("flows_travelled", T.LongType()),
        T.StructField("flows_travelled_names", T.ArrayType(_S)),
        T.StructField("satisfaction", T.DoubleType()),
        T.StructField("user_message", _S),
        T.StructField("user_messages", T.LongType()),
        T.StructField("tags", T.ArrayType(TAG_STRUCT)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CONVERSATION_DETAILS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("original_session_code", _S),
        T.StructField("conversation_started_at", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", _S),
    ]
)

MESSAGE_LIST = T.StructType(
    [
        T.StructField("message_id", _S),
        T.StructField("session_code", _S),
        T.StructField("delivered_at", _S),
        T.StructField("channel_uuid", _S),
        T.StructField("type", _S),
        T.StructField("content", _S),
        T.StructField("answer_names", T.ArrayType(_S)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

USER_INTERACTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("session_code", _S),
        T.StructField("create_date", T.TimestampType()),
        T.StructField("user_sent", T.IntegerType()),
        T.StructField("text", _S),
    ]
)

GENAI_REQUESTS_USAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("session_code", _S),
        T.StructField("create_date", T.TimestampType()),
        T.StructField("used_tokens", T.LongType()),
    ]
)

TAG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", _S),
        T.StructField("uuid", _S),
        T.StructField("description", _S),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TAG_USE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("session_code", _S),
        T.StructField("create_date", T.TimestampType()),
    ]
)

CONVERSATION_LIST_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("page", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("is_last", T.BooleanType()),
        T.StructField("session_codes", T.ArrayType(_S)),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

GENAI_REQUEST_MODEL = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", _S),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
    ]
)

GENAI_MODEL_PRICE = T.StructType(
    [
        T.StructField("price_id", T.LongType()),
        T.StructField("model_name", _S),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("prompt_usd_per_million", T.DoubleType()),
        T.StructField("completion_usd_per_million", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "conversation_list": CONVERSATION_LIST,
    "conversation_details": CONVERSATION_DETAILS,
    "message_list": MESSAGE_LIST,
    "user_interaction": USER_INTERACTION,
    "genai_requests_usage": GENAI_REQUESTS_USAGE,
    "tag": TAG,
    "tag_use": TAG_USE,
    "conversation_list_request": CONVERSATION_LIST_REQUEST,
    "genai_request_model": GENAI_REQUEST_MODEL,
    "genai_model_price": GENAI_MODEL_PRICE,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its pinned schema; Spark prunes columns and pushes filters to the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
