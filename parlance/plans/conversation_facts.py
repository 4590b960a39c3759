"""One wide row per conversation, from the API's and the database's view of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import iso_record_date, strip_markup, trim_white_space
from parlance.plans.call_flow import FunnelTags


def conversation_facts(
    listed: DataFrame, conversations: DataFrame, interactions: DataFrame, usage: DataFrame, tags: FunnelTags = FunnelTags()
) -> DataFrame:
    """Channel, outcome, turns, LLM use and first request of every session that was listed or has an interaction.

    Each source gives partial rows under its own columns, and one aggregation puts them together, so
    that what is shuffled is already reduced and no side needs to hold every session.
    """
    has = lambda name: F.coalesce(F.exists("tags", lambda t: t["name"] == name), F.lit(False))
    by_api = listed.select(
        "session_code",
        F.lit(True).alias("known"),
        iso_record_date("conversation_started_at").alias("start_date"),
        F.col("channel.uuid").alias("channel_uuid"),
        "duration_in_seconds",
        "satisfaction",
        has(tags.transfer).alias("transferred"),
        has(tags.contained).alias("contained"),
        has(tags.requested).alias("requested"),
    )
    said = trim_white_space(strip_markup("text"))
    turns = interactions.select("session_code", "create_date", "id", "user_sent", said.alias("said"))
    asked = (F.col("user_sent") == 1) & (F.col("said") != "")
    by_database = turns.select(
        "session_code",
        F.lit(True).alias("known"),
        "user_sent",
        F.when(asked, F.struct("create_date", "id", "said")).alias("request"),
    )
    by_model = usage.select("session_code", F.lit(1).alias("llm_request"), "used_tokens")
    unmatched = F.filter("messages", lambda m: (F.lower(m["type"]) == "user_input") & m["is_ne"])
    inputs = F.when(F.col("messages").isNull(), F.lit(0)).otherwise(F.size(unmatched)).cast("long")
    by_detail = conversations.select(F.col("original_session_code").alias("session_code"), inputs.alias("unmatched_inputs"))

    rows = by_api
    for part in (by_database, by_model, by_detail):
        rows = rows.unionByName(part, allowMissingColumns=True)
    facts = rows.where("session_code IS NOT NULL").groupBy("session_code").agg(
        F.bool_or("known").alias("known"),
        F.min("start_date").alias("start_date"),
        F.min("channel_uuid").alias("channel_uuid"),
        F.max("duration_in_seconds").alias("duration_seconds"),
        F.max("satisfaction").alias("satisfaction"),
        F.bool_or("transferred").alias("transferred"),
        F.bool_or("contained").alias("contained"),
        F.bool_or("requested").alias("requested"),
        F.count_if(F.col("user_sent") == 1).alias("user_turns"),
        F.count_if(F.col("user_sent") == 0).alias("bot_turns"),
        F.min("request")["said"].alias("first_request"),
        F.count("llm_request").alias("llm_requests"),
        F.sum("used_tokens").alias("llm_tokens"),
        F.max("unmatched_inputs").alias("unmatched_inputs"),
    )
    return facts.where("known").drop("known")
