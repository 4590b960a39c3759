"""Refresh of all stored tables and reports as named tables of one database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import details, flatten
from parlance.operators.catalog import refresh_days, replace_snapshot
from parlance.plans import billing, call_flow
from parlance.plans.interactions import clean_interactions

DATED = ["conversations_table", "session_tags_table", "answers_table", "messages_table", "billing_report", "call_flow_report"]
SNAPSHOTS = ["interactions_table", "token_usage_table", "tags_table", "tag_uses_table"]


def catalog_refresh(spark: SparkSession, landed: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Refresh the ten tables in ``database`` and return what each then holds.

    ``landed`` maps the names of the landed tables to their rows. Four tables are snapshots; the other six
    are partitioned by day, and a refresh replaces the days that its batch spans. Both reports are
    computed from the stored tables, by name. One row per table: ``table_name``, ``row_count``, and
    the first and last ``record_date`` of those that have one.
    """
    name = lambda table: f"{database}.{table}"
    replace_snapshot(clean_interactions(landed["user_interaction"]), name("interactions_table"))
    replace_snapshot(landed["genai_requests_usage"], name("token_usage_table"))
    replace_snapshot(landed["tag"], name("tags_table"))
    replace_snapshot(landed["tag_use"], name("tag_uses_table"))
    refresh_days(spark, name("session_tags_table"), flatten.session_tags(landed["conversation_list"]))
    refresh_days(spark, name("answers_table"), flatten.answers(landed["message_list"]))
    latest = details.latest_conversations(landed["conversation_details"]).checkpoint()
    refresh_days(spark, name("conversations_table"), latest)
    refresh_days(spark, name("messages_table"), details.message_rows(latest))

    interactions = spark.table(name("interactions_table")).drop("text").withColumnRenamed("text_original", "text")
    refresh_days(spark, name("billing_report"), billing.billing_report(interactions, spark.table(name("token_usage_table"))))
    refresh_days(spark, name("call_flow_report"), call_flow.call_flow_from_session_tags(spark.table(name("session_tags_table"))))

    found = None
    for table in DATED + SNAPSHOTS:
        day = F.col("record_date") if table in DATED else F.lit(None).cast("date")
        held = spark.table(name(table)).agg(F.count("*").alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
        held = held.select(F.lit(table).alias("table_name"), "*")
        found = held if found is None else found.unionByName(held)
    return found
