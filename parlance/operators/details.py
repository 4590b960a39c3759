"""Conversation detail responses: pinned parsing, validation, deduplication and quarantine.

Detail responses land as raw bodies (``payload``) with their HTTP status. The
body is parsed with a pinned schema rather than an inferred one, so fields added
by later API versions never change the table's types; the raw body is always kept
next to the parsed fields so those later fields are not lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.functions import iso_record_date

_S = T.StringType()

# The detail document with the snake_case names the stored tables use.
NLP_RESPONSE = T.StructType([T.StructField("response_type", _S), T.StructField("response_name", _S)])
MESSAGE = T.StructType(
    [
        T.StructField("message_id", _S),
        T.StructField("type", _S),
        T.StructField("content", _S),
        T.StructField("intent", _S),
        T.StructField("is_ne", T.BooleanType()),
        T.StructField("nlp_responses", T.ArrayType(NLP_RESPONSE)),
    ]
)
# Keys the pinned schema holds, at the top level and inside each message object.
KNOWN_TOP_LEVEL_KEYS = ("sessionCode", "channel", "messages")
KNOWN_MESSAGE_KEYS = ("messageId", "type", "content", "intent", "isNe", "nlpResponses")

CONVERSATION_COLUMNS = [
    "original_session_code",
    "session_code",
    "conversation_started_at",
    "channel",
    "messages",
    "raw_api_response",
    "left_channel",
    "right_channel",
    "record_date",
]

QUARANTINE_COLUMNS = ["fetch_id", "original_session_code", "http_status", "reason", "payload"]


def is_json_object(payload: Column) -> Column:
    """True when the text is one complete, valid JSON object and nothing else."""
    # A parser stops at the end of a value, so what follows is checked by adding an element of our own.
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",7]"))) == 2
    return F.coalesce(F.json_object_keys(payload).isNotNull() & alone, F.lit(False))


def _object(value: Column) -> Column:
    """The fields of a JSON object; NULL for a value of any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _typed(value: Column, name: str, kind: str) -> Column:
    """A JSON value of exactly the type ``name``; others are not converted but NULL."""
    return F.when(F.schema_of_variant(value) == name, F.try_variant_get(value, "$", kind))


def _text(value: Column) -> Column:
    return _typed(value, "STRING", "string")


def _objects(value: Column, fields: Callable[[Column], Column]) -> Column:
    """Each object of a JSON array as ``fields`` of it; elements of other types are NULL."""
    items = F.transform(F.try_variant_get(value, "$", "array<variant>"), _object)
    return F.transform(items, lambda item: F.when(item.isNotNull(), fields(item)))


def _nlp_response(item: Column) -> Column:
    return F.struct(_text(item["responseType"]).alias("response_type"), _text(item["responseName"]).alias("response_name"))


def _message(item: Column) -> Column:
    return F.struct(
        _text(item["messageId"]).alias("message_id"),
        _text(item["type"]).alias("type"),
        _text(item["content"]).alias("content"),
        _text(item["intent"]).alias("intent"),
        _typed(item["isNe"], "BOOLEAN", "boolean").alias("is_ne"),
        _objects(item["nlpResponses"], _nlp_response).alias("nlp_responses"),
    )


def parse_pinned(details: DataFrame) -> DataFrame:
    """Parse each body with the pinned schema; one row per input row, errors included.

    Adds session_code, channel, messages (snake_case structs) and raw_api_response
    (the body unchanged). Fields absent from the body, of another JSON type, or in a
    body that is NULL, not valid JSON or not an object, are NULL. A mistyped field or
    array element leaves its neighbours as they are. Keys match case-sensitively.
    """
    body = F.when(is_json_object(F.col("payload")), F.try_parse_json("payload"))
    parsed = details.withColumn("_doc", _object(body)).withColumn("_channel", _object(F.col("_doc")["channel"]))
    channel = F.struct(
        _text(F.col("_channel")["botUuid"]).alias("bot_uuid"),
        _text(F.col("_channel")["name"]).alias("name"),
        _text(F.col("_channel")["description"]).alias("description"),
    )
    return parsed.select(
        *details.columns,
        _text(F.col("_doc")["sessionCode"]).alias("session_code"),
        F.when(F.col("_channel").isNotNull(), channel).alias("channel"),
        _objects(F.col("_doc")["messages"], _message).cast(T.ArrayType(MESSAGE)).alias("messages"),
        F.col("payload").alias("raw_api_response"),
    )


def failure_reason(parsed: DataFrame) -> Column:
    """First reason a parsed fetch cannot become a conversation, or NULL if it can."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("payload").isNull() | ~is_json_object(F.col("payload")), F.lit("malformed"))
        .when(F.col("session_code").isNull(), F.lit("error_body"))
        .when(iso_record_date("conversation_started_at").isNull(), F.lit("no_date"))
    )


def usable() -> Column:
    """HTTP 200 with a JSON object body that names a session (over parsed columns)."""
    return (F.col("http_status") == 200) & is_json_object(F.col("payload")) & F.col("session_code").isNotNull()


def quarantine(details: DataFrame) -> DataFrame:
    """Fetches that cannot become conversations, with the first failing reason."""
    parsed = parse_pinned(details.select(*QUARANTINE_COLUMNS[:3], "payload", "conversation_started_at"))
    return (
        parsed.withColumn("reason", failure_reason(parsed))
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def channel_contents(messages: Column, message_type: str) -> Column:
    """Contents of the messages of one type (case-insensitive), in order, NULL contents kept.

    A NULL message array gives NULL; no matching message gives [].
    """
    wanted = message_type.lower()
    matching = F.filter(messages, lambda m: F.lower(m["type"]) == F.lit(wanted))
    return F.transform(matching, lambda m: m["content"])


def parse_with_reason(details: DataFrame) -> DataFrame:
    """Every fetch parsed once, with ``usable`` and the first failure ``reason`` (NULL if none).

    Parsing is the expensive step on large bodies; staging this frame lets the
    quarantine and the conversations batch share one parse.
    """
    parsed = parse_pinned(details)
    return parsed.withColumn("usable", usable()).withColumn("reason", failure_reason(parsed))


def latest_conversations(details: DataFrame) -> DataFrame:
    """The conversations history batch: per requested session the latest usable fetch, if dated.

    Latest means greatest fetched_at, then greatest fetch_id. Columns: see
    ``CONVERSATION_COLUMNS``; ``left_channel`` holds the bot's TEXT messages and
    ``right_channel`` the user's USER_INPUT messages.
    """
    return latest_from_parsed(parse_pinned(details).withColumn("usable", usable()))


def latest_from_parsed(parsed: DataFrame) -> DataFrame:
    """``latest_conversations`` over fetches already parsed (with a ``usable`` column)."""
    ok = parsed.where(F.col("usable"))
    # max_by with partial aggregation keeps one candidate per code per task before
    # the shuffle, so a session fetched very often costs no more than any other.
    keep = ["original_session_code", "session_code", "conversation_started_at", "channel", "messages", "raw_api_response"]
    latest = (
        ok.groupBy("original_session_code")
        .agg(F.max_by(F.struct(*keep), F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("f.*")
    )
    dated = latest.withColumn("record_date", iso_record_date("conversation_started_at")).where(
        F.col("record_date").isNotNull()
    )
    return dated.select(
        "original_session_code",
        "session_code",
        "conversation_started_at",
        "channel",
        "messages",
        "raw_api_response",
        channel_contents(F.col("messages"), "TEXT").alias("left_channel"),
        channel_contents(F.col("messages"), "USER_INPUT").alias("right_channel"),
        "record_date",
    )


MESSAGE_ROW_COLUMNS = [
    "bot_uuid",
    "name",
    "description",
    "original_session_code",
    "message",
    "session_code",
    "content",
    "intent",
    "is_ne",
    "type",
    "message_id",
    "nlp_response",
    "conversation_started_at",
    "record_date",
    "response_type",
    "response_name",
]


def explode_messages(conversations: DataFrame) -> DataFrame:
    """One row per message (``message``) of each conversation; outer; positions are not kept."""
    return conversations.select(
        "channel", "original_session_code", "session_code", "conversation_started_at", "record_date",
        F.explode_outer("messages").alias("message"),
    )


def explode_nlp_responses(messages: DataFrame) -> DataFrame:
    """One row per NLP response (``nlp_response``) of each exploded message; outer."""
    return messages.withColumn("nlp_response", F.explode_outer("message.nlp_responses"))


def message_rows(conversations: DataFrame) -> DataFrame:
    """One row per conversation x message x NLP response (outer: empty arrays give one NULL row)."""
    resp = explode_nlp_responses(explode_messages(conversations))
    return resp.select(
        F.col("channel.bot_uuid").alias("bot_uuid"),
        F.col("channel.name").alias("name"),
        F.col("channel.description").alias("description"),
        "original_session_code",
        "message",
        "session_code",
        F.col("message.content").alias("content"),
        F.col("message.intent").alias("intent"),
        F.col("message.is_ne").alias("is_ne"),
        F.col("message.type").alias("type"),
        F.col("message.message_id").alias("message_id"),
        "nlp_response",
        "conversation_started_at",
        "record_date",
        F.col("nlp_response.response_type").alias("response_type"),
        F.col("nlp_response.response_name").alias("response_name"),
    )


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """One row per message of each kept conversation, with the conversation's day (positions not kept)."""
    return conversations.select(
        "original_session_code", "record_date", F.explode("messages").alias("m")
    ).select("original_session_code", "record_date", "m.*")


def extra_payload_fields(details: DataFrame) -> DataFrame:
    """Keys in usable bodies that the pinned schema does not hold (schema drift).

    Top-level keys are reported as is; keys of message objects as 'messages[].<key>'.
    """
    parsed = parse_pinned(details.select("fetch_id", "fetched_at", "http_status", "payload"))
    ok = parsed.where(usable()).select("fetch_id", "fetched_at", "payload")
    top = ok.select(
        "fetch_id", "fetched_at", F.explode(F.json_object_keys("payload")).alias("field_path")
    ).where(~F.col("field_path").isin(*KNOWN_TOP_LEVEL_KEYS))
    as_maps = F.from_json(F.col("payload"), "messages array<map<string,string>>")
    msg = (
        ok.select("fetch_id", "fetched_at", F.explode(as_maps["messages"]).alias("m"))
        .select("fetch_id", "fetched_at", F.explode(F.map_keys("m")).alias("key"))
        .where(~F.col("key").isin(*KNOWN_MESSAGE_KEYS))
        .select("fetch_id", "fetched_at", F.concat(F.lit("messages[]."), F.col("key")).alias("field_path"))
    )
    found = top.unionByName(msg)
    return found.groupBy("field_path").agg(
        F.count_distinct("fetch_id").alias("payloads"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_PAYLOAD_TYPE = (
    '{"sessionCode":"VARCHAR","channel":{"botUuid":"VARCHAR","name":"VARCHAR","description":"VARCHAR"},'
    '"messages":[{"messageId":"VARCHAR","type":"VARCHAR","content":"VARCHAR","intent":"VARCHAR",'
    '"isNe":"BOOLEAN","nlpResponses":[{"responseType":"VARCHAR","responseName":"VARCHAR"}]}]}'
)


def _parsed_sql() -> str:
    from parlance.functions.dates import iso_record_date_sql

    return f"""
    SELECT *,
           {iso_record_date_sql('conversation_started_at')} AS record_date,
           CASE WHEN obj THEN from_json(payload, '{_DUCK_PAYLOAD_TYPE}') END AS doc
    FROM (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj
          FROM conversation_details)
"""


_PARSED = _parsed_sql()

_SNAKE = """
    struct_pack(bot_uuid := doc.channel.botUuid, name := doc.channel.name,
                description := doc.channel.description) AS channel,
    list_transform(doc.messages, lambda m: struct_pack(
        message_id := m.messageId, type := m.type, content := m.content, intent := m.intent, is_ne := m.isNe,
        nlp_responses := list_transform(m.nlpResponses, lambda r: struct_pack(response_type := r.responseType,
                                                                          response_name := r.responseName))
    )) AS messages
"""

JSON_PARSE_PINNED_SQL = f"""
SELECT fetch_id, doc.sessionCode AS session_code,
       CASE WHEN doc.channel IS NOT NULL THEN {_SNAKE.split(' AS channel,')[0]} END AS channel,
       {_SNAKE.split(' AS channel,')[1].strip()},
       payload AS raw_api_response
FROM ({_PARSED})
"""

_KEPT = f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY original_session_code ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM ({_PARSED}) WHERE http_status = 200 AND obj AND doc.sessionCode IS NOT NULL
    ) WHERE rk = 1 AND record_date IS NOT NULL
"""

_CONVERSATIONS = f"""
    SELECT original_session_code, doc.sessionCode AS session_code, conversation_started_at,
           CASE WHEN doc.channel IS NOT NULL THEN {_SNAKE.split(' AS channel,')[0]} END AS channel,
           {_SNAKE.split(' AS channel,')[1].strip()},
           payload AS raw_api_response,
           list_transform(list_filter(doc.messages, lambda m: lower(m.type) = 'text'), lambda m: m.content) AS left_channel,
           list_transform(list_filter(doc.messages, lambda m: lower(m.type) = 'user_input'), lambda m: m.content)
               AS right_channel,
           record_date
    FROM ({_KEPT})
"""

CONVERSATIONS_TABLE_SQL = _CONVERSATIONS

MESSAGES_TABLE_SQL = f"""
WITH c AS ({_CONVERSATIONS}),
m AS (SELECT *, unnest(CASE WHEN len(messages) > 0 THEN messages ELSE [NULL] END) AS message FROM c),
r AS (SELECT *, unnest(CASE WHEN len(message.nlp_responses) > 0 THEN message.nlp_responses ELSE [NULL] END)
            AS nlp_response FROM m)
SELECT channel.bot_uuid AS bot_uuid, channel.name AS name, channel.description AS description,
       original_session_code, message, session_code, message.content AS content, message.intent AS intent,
       message.is_ne AS is_ne, message.type AS type, message.message_id AS message_id, nlp_response,
       conversation_started_at, record_date, nlp_response.response_type AS response_type,
       nlp_response.response_name AS response_name
FROM r
"""

_USER_INPUTS = f"""
    SELECT original_session_code, record_date, m.* FROM (
        SELECT original_session_code, record_date, unnest(messages) AS m FROM ({_CONVERSATIONS})
    ) WHERE lower(m.type) = 'user_input'
"""

INTENT_DAILY_COUNTS_SQL = f"""
SELECT record_date, intent, count(*) AS messages, count(DISTINCT original_session_code) AS sessions
FROM ({_USER_INPUTS}) GROUP BY ALL
"""

NO_MATCH_RATE_DAILY_SQL = f"""
SELECT record_date, count(*) AS user_inputs, count(*) FILTER (WHERE is_ne) AS no_match,
       ((2 * count(*) FILTER (WHERE is_ne) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS no_match_pct
FROM ({_USER_INPUTS}) GROUP BY 1
"""

NLP_RESPONSE_DAILY_COUNTS_SQL = f"""
WITH m AS (SELECT record_date, unnest(messages) AS m FROM ({_CONVERSATIONS})),
r AS (SELECT record_date, m.message_id AS message_id, unnest(m.nlp_responses) AS r FROM m)
SELECT record_date, r.response_type AS response_type, r.response_name AS response_name,
       count(*) AS responses, count(DISTINCT message_id) AS messages
FROM r WHERE r IS NOT NULL GROUP BY ALL
"""


def _quarantine_sql() -> str:
    return f"""
SELECT fetch_id, original_session_code, http_status,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN payload IS NULL OR NOT obj THEN 'malformed'
            WHEN doc.sessionCode IS NULL THEN 'error_body'
            WHEN record_date IS NULL THEN 'no_date' END AS reason,
       payload
FROM ({_PARSED})
WHERE http_status IS NULL OR http_status <> 200 OR payload IS NULL OR NOT obj OR doc.sessionCode IS NULL
   OR record_date IS NULL
"""


PAYLOAD_QUARANTINE_SQL = _quarantine_sql()

MISSING_DETAILS_SQL = f"""
SELECT DISTINCT session_code FROM conversation_list
WHERE session_code IS NOT NULL AND session_code NOT IN (
    SELECT original_session_code FROM ({_PARSED})
    WHERE http_status = 200 AND obj AND doc.sessionCode IS NOT NULL)
"""

PAYLOAD_EXTRA_FIELDS_SQL = f"""
WITH ok AS (
    SELECT fetch_id, fetched_at, payload FROM ({_PARSED}) WHERE http_status = 200 AND obj AND doc.sessionCode IS NOT NULL
), top AS (
    SELECT fetch_id, fetched_at, unnest(json_keys(payload)) AS field_path FROM ok
), msg AS (
    SELECT fetch_id, fetched_at, unnest(json_keys(m)) AS k
    FROM (SELECT fetch_id, fetched_at, unnest(from_json(json_extract(payload, '$.messages'), '["JSON"]')) AS m
          FROM ok WHERE json_type(payload, '$.messages') = 'ARRAY')
    WHERE json_type(m) = 'OBJECT'
), found AS (
    SELECT * FROM top WHERE field_path NOT IN ({", ".join(f"'{k}'" for k in KNOWN_TOP_LEVEL_KEYS)})
    UNION ALL
    SELECT fetch_id, fetched_at, 'messages[].' || k FROM msg
    WHERE k NOT IN ({", ".join(f"'{k}'" for k in KNOWN_MESSAGE_KEYS)})
)
SELECT field_path, count(DISTINCT fetch_id) AS payloads, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM found GROUP BY 1
"""
