"""Where the bot got stuck repeating the same reply.

Replies are compared in order inside (session, hour) buckets. Only the first and last run of a bucket
can go on in another one, so a second pass over these alone joins them, however long the session is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import strip_markup, trim_white_space
from parlance.functions.text import strip_markup_sql, trim_white_space_sql
from parlance.plans.call_flow import TRANSFER_TAG

_MICROS_PER_HOUR = 3_600_000_000


def _turns(interactions: DataFrame) -> DataFrame:
    """Distinct replies, and the number of user turns of each instant, with their hour."""
    reply = F.when(F.col("user_sent") == 0, trim_white_space(strip_markup("text")))
    rows = interactions.where("session_code IS NOT NULL AND user_sent IN (0, 1)")
    rows = rows.select("session_code", "create_date", "user_sent", reply.alias("reply_text"), "id")
    turns = rows.groupBy("session_code", "create_date", "user_sent", "reply_text").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    hour = F.floor(F.unix_micros("create_date") / _MICROS_PER_HOUR)
    return turns.select(
        "session_code", "create_date", "user_sent", "reply_text", "id", F.when(F.col("user_sent") == 1, F.col("n")).otherwise(0).alias("users"), hour.alias("hour")
    )


def _runs(turns: DataFrame) -> DataFrame:
    """Runs of equal replies inside each hour of a session, with the hour's user turns before and up to each end."""
    hour = ["session_code", "hour"]
    in_time = Window.partitionBy(*hour).orderBy(F.unix_micros("create_date"))
    replies = Window.partitionBy(*hour, "user_sent").orderBy("create_date", "id")
    upto = F.sum("users").over(in_time.rangeBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("users").over(in_time.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    goes_on = (F.col("reply_text") == F.lag("reply_text").over(replies)) & (F.col("reply_text") != "")
    rows = turns.withColumns({"upto": upto, "before": before}).where("user_sent = 0")
    rows = rows.withColumns(
        {
            "new": F.when(goes_on, 0).otherwise(1),
            "edge": F.lag("id").over(replies).isNull() | F.lead("id").over(replies).isNull(),
        }
    )
    rows = rows.withColumn("run", F.sum("new").over(replies))
    return rows.groupBy(*hour, "run", "reply_text").agg(
        F.min(F.struct("create_date", "id", "before")).alias("first"),
        F.max(F.struct("create_date", "id", "upto")).alias("last"),
        F.count("*").alias("repeats"),
        F.bool_or("edge").alias("edge"),
    )


def bot_answer_loops(interactions: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per run of two or more equal replies of a session, whatever the user said in between.

    Replies are compared without markup and surrounding white space; one without text ends a run. A reply
    stored twice for the same instant counts once. ``user_turns`` are the user's from the first to the last
    reply of the run, and ``transferred`` tells whether the session was handed to an agent.
    """
    turns = _turns(interactions)
    runs = _runs(turns)
    earlier = Window.partitionBy("session_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = turns.groupBy("session_code", "hour").agg(F.sum("users").alias("users"))
    hours = hours.select("session_code", "hour", F.coalesce(F.sum("users").over(earlier), F.lit(0)).alias("hours_before"))

    edges = runs.where("edge").join(hours, ["session_code", "hour"]).withColumns(
        {"before": F.col("hours_before") + F.col("first.before"), "upto": F.col("hours_before") + F.col("last.upto")}
    )
    in_order = Window.partitionBy("session_code").orderBy("hour", "run")
    same = (F.col("reply_text") == F.lag("reply_text").over(in_order)) & (F.col("reply_text") != "")
    goes_on = same & (F.col("hour") != F.lag("hour").over(in_order))
    joined = edges.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("loop", F.sum("new").over(in_order))
    joined = joined.groupBy("session_code", "loop", "reply_text").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("repeats").alias("repeats"),
        (F.max("upto") - F.min("before")).alias("user_turns"),
    )
    columns = ["session_code", "reply_text", "first", "last", "repeats", "user_turns"]
    inside = runs.where("NOT edge").withColumn("user_turns", F.col("last.upto") - F.col("first.before"))
    loops = joined.select(*columns).unionByName(inside.select(*columns)).where("repeats > 1 AND reply_text != ''")

    handed_over = listed.where(F.exists("tags", lambda tag: tag["name"] == TRANSFER_TAG)).select("session_code").distinct()
    return loops.join(handed_over.withColumn("transferred", F.lit(True)), "session_code", "left").select(
        F.col("first.id").alias("first_id"),
        "session_code",
        "reply_text",
        "repeats",
        F.col("first.create_date").alias("started_at"),
        F.col("last.create_date").alias("ended_at"),
        "user_turns",
        F.coalesce("transferred", F.lit(False)).alias("transferred"),
    )


# Reference SQL (DuckDB).
BOT_ANSWER_LOOPS_SQL = f"""
WITH replies AS (
    SELECT session_code, create_date, {trim_white_space_sql(strip_markup_sql('text'))} AS reply_text, min(id) AS id
    FROM user_interaction WHERE user_sent = 0 AND session_code IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN reply_text <> '' AND reply_text = lag(reply_text) OVER (PARTITION BY session_code ORDER BY create_date, id)
              THEN 0 ELSE 1 END AS new
    FROM replies
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY session_code ORDER BY create_date, id ROWS UNBOUNDED PRECEDING) AS loop FROM marked
), loops AS (
    SELECT session_code, loop, reply_text, count(*) AS repeats, min(create_date) AS started_at, max(create_date) AS ended_at,
           arg_min(id, (create_date, id)) AS first_id
    FROM numbered GROUP BY ALL HAVING count(*) > 1
)
SELECT first_id, session_code, reply_text, repeats, started_at, ended_at,
       (SELECT count(*) FROM user_interaction u WHERE u.user_sent = 1 AND u.session_code = l.session_code
        AND u.create_date BETWEEN l.started_at AND l.ended_at) AS user_turns,
       EXISTS (SELECT 1 FROM conversation_list c WHERE c.session_code = l.session_code
               AND len(list_filter(c.tags, lambda t: t.name = '{TRANSFER_TAG}')) > 0) AS transferred
FROM loops l
"""
