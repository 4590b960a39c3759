"""How many conversations run at once, to size phone lines and licences.

Every session is a +1 at its start and a -1 at its end, and their running sum is the number of
sessions that run. The sum restarts every hour from the total of the hours before, so a busy
channel is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.dates import iso_record_date_sql, iso_utc_epoch_micros, utc_date

_SECOND = 1_000_000
_HOUR = 3600 * _SECOND
_DAY = 24 * _HOUR


def _event(at: Column, started: int, change: int) -> Column:
    return F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(change).alias("change"))


def peak_concurrent_sessions(listed: DataFrame) -> DataFrame:
    """Per UTC start day and channel: sessions started, the most that ran at once, and when first.

    A session runs from the earliest start listed for it for its longest listed duration, the end excluded;
    sessions begun on earlier days count too. Sessions without a valid start or a positive duration
    are left out. Days on which no session of the channel starts have no row.
    """
    sessions = listed.groupBy("session_code").agg(
        F.min(iso_utc_epoch_micros("conversation_started_at")).alias("start"),
        F.max("duration_in_seconds").alias("seconds"),
        F.min("channel.uuid").alias("channel_uuid"),
    )
    start = F.col("start")
    midnight = start - F.pmod(start, F.lit(_DAY))
    events = [_event(start, 1, 1), _event(start + F.col("seconds") * _SECOND, 0, -1), _event(midnight, 0, 0)]
    changes = (
        sessions.where("start IS NOT NULL AND seconds > 0")
        .select("channel_uuid", F.inline(F.array(*events)))
        .groupBy("channel_uuid", "at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumn("hour", F.col("at") - F.pmod("at", F.lit(_HOUR)))
    )
    earlier = Window.partitionBy("channel_uuid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("channel_uuid", "hour").agg(F.sum("change").alias("total"))
    carried = hours.select(
        "channel_uuid",
        F.col("hour").alias("at"),
        F.lit(0).cast("long").alias("started"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("change"),
        "hour",
    )
    # Rows of the same instant are peers, so all of them count at once.
    so_far = Window.partitionBy("channel_uuid", "hour").orderBy("at")
    running = changes.unionByName(carried).withColumn("running", F.sum("change").over(so_far))
    days = running.groupBy(utc_date(F.timestamp_micros("at")).alias("record_date"), "channel_uuid").agg(
        F.sum("started").alias("sessions_started"), F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak")
    )
    return days.where("sessions_started > 0").select(
        "record_date",
        "channel_uuid",
        "sessions_started",
        F.col("peak.running").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


# Reference SQL (DuckDB): counts the running sessions anew at every start and every midnight.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS (
    SELECT session_code, min(channel.uuid) AS channel_uuid, max(duration_in_seconds) AS seconds,
           min(CASE WHEN {iso_record_date_sql('conversation_started_at')} IS NOT NULL
                    THEN CAST(conversation_started_at AS TIMESTAMPTZ) END) AS start_at
    FROM conversation_list GROUP BY session_code
), runs AS (
    SELECT *, start_at + to_seconds(seconds) AS end_at, CAST(timezone('UTC', start_at) AS DATE) AS record_date
    FROM sessions WHERE start_at IS NOT NULL AND seconds > 0
), moments AS (
    SELECT record_date, channel_uuid, start_at AS moment FROM runs
    UNION SELECT record_date, channel_uuid, timezone('UTC', CAST(record_date AS TIMESTAMP)) FROM runs
), counted AS (
    SELECT m.record_date, m.channel_uuid, m.moment, count(*) AS running
    FROM moments m JOIN runs r ON m.channel_uuid IS NOT DISTINCT FROM r.channel_uuid AND r.start_at <= m.moment AND m.moment < r.end_at
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_date, channel_uuid ORDER BY running DESC, moment) AS place FROM counted
)
SELECT record_date, channel_uuid, (SELECT count(*) FROM runs r WHERE r.record_date = k.record_date
       AND r.channel_uuid IS NOT DISTINCT FROM k.channel_uuid) AS sessions_started, running AS peak_sessions, moment AS peak_at
FROM ranked k WHERE place = 1
"""
