"""Detail bodies with mistyped fields, and texts that only begin like a JSON object (all made up)."""

from __future__ import annotations

import json

import pytest

from parlance.operators.details import parse_pinned, quarantine

SCHEMA = "fetch_id long, original_session_code string, http_status int, payload string, conversation_started_at string"


def parsed(spark, payload: str | None):
    rows = spark.createDataFrame([(1, "a", 200, payload, "2024-02-01T00:00:00Z")], SCHEMA)
    return parse_pinned(rows).first().asDict(recursive=True), [r.reason for r in quarantine(rows).collect()]


MESSAGE = {"messageId": "m", "type": "TEXT", "content": "hi", "intent": "greet", "isNe": False, "nlpResponses": [{"responseType": "t", "responseName": "n"}]}
STORED = {"message_id": "m", "type": "TEXT", "content": "hi", "intent": "greet", "is_ne": False, "nlp_responses": [{"response_type": "t", "response_name": "n"}]}


@pytest.mark.parametrize(
    "payload",
    [None, "", "[]", "7", '{"sessionCode":"a"', '{"sessionCode":"a"} trailing', '{"sessionCode":"a"}{"b":1}', '{"sessionCode":"a"},{"b":1}', '{"sessionCode":"a"}]'],
)
def test_other_texts_are_malformed(spark, payload):
    row, reasons = parsed(spark, payload)
    assert (row["session_code"], row["channel"], row["messages"], row["raw_api_response"]) == (None, None, None, payload)
    assert reasons == ["malformed"]


def test_fields_of_another_type_are_null(spark):
    row, reasons = parsed(spark, '{"sessionCode":5,"channel":"web","messages":{"a":1}}')
    assert (row["session_code"], row["channel"], row["messages"], reasons) == (None, None, None, ["error_body"])
    row, _ = parsed(spark, '{"sessionCode":null,"sessioncode":"a","channel":{"botUuid":{"x":1},"name":"web"}}')
    assert (row["session_code"], row["channel"]) == (None, {"bot_uuid": None, "name": "web", "description": None})


def test_mistyped_elements_leave_the_others_alone(spark):
    odd = MESSAGE | {"messageId": 3, "content": ["hi"], "isNe": "false", "nlpResponses": [4, {"responseType": 1.5, "responseName": "n"}]}
    body = {"sessionCode": " a ", "messages": [MESSAGE, 5, odd, MESSAGE | {"nlpResponses": "none"}], "languageCode": "fr"}
    row, reasons = parsed(spark, f"\n {json.dumps(body)} \n")
    changed = STORED | {"message_id": None, "content": None, "is_ne": None, "nlp_responses": [None, {"response_type": None, "response_name": "n"}]}
    assert row["messages"] == [STORED, None, changed, STORED | {"nlp_responses": None}]
    assert (row["session_code"], reasons) == (" a ", [])
