"""Reports over the listed conversations (the API's conversation list).

The list is dirty by nature: sessions are listed again with longer durations or
extra tags, copies repeat exactly, and start times may be junk. Each report here
states its grain, reduces to it with partially-aggregated group-bys, and never
joins rows back to a fan-out; per-session sets are built with ``collect_set``
over already-distinct values, so a hot session costs memory bounded by its
distinct tags or flows, never by its row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import (
    half_up_div,
    hundredths_to_double,
    iso_record_date,
    iso_utc_epoch_seconds,
    local_wall_clock,
    utc_date,
)
from parlance.plans.call_flow import TRANSFER_TAG

# The business time zone of the contact centre.
BUSINESS_ZONE = "Canada/Eastern"


def dated(listed: DataFrame) -> DataFrame:
    """Listed rows with record_date (the date written in the start text), undated rows dropped."""
    return listed.withColumn("record_date", iso_record_date("conversation_started_at")).where(
        F.col("record_date").isNotNull()
    )


def _tag_names(tags_col: str = "tags"):
    return F.array_distinct(F.transform(F.col(tags_col), lambda t: t["name"]))


def tag_daily_counts(listed: DataFrame) -> DataFrame:
    """Sessions per exact tag name per start day, every tag included."""
    rows = dated(listed).select("record_date", "session_code", F.explode(_tag_names()).alias("tag_name"))
    return (
        rows.where(F.col("tag_name").isNotNull())
        .groupBy("record_date", "tag_name")
        .agg(F.count_distinct("session_code").alias("sessions"))
    )


def flow_daily_visits(listed: DataFrame) -> DataFrame:
    """Distinct sessions passing through each flow per start day."""
    rows = dated(listed).select(
        "record_date", "session_code", F.explode(F.array_distinct("flows_travelled_names")).alias("flow_name")
    )
    return (
        rows.where(F.col("flow_name").isNotNull())
        .groupBy("record_date", "flow_name")
        .agg(F.count_distinct("session_code").alias("sessions"))
    )


def flow_path_counts(listed: DataFrame) -> DataFrame:
    """Each distinct ordered flow path (repeats significant, [] included): sessions and listed rows."""
    return (
        listed.where(F.col("flows_travelled_names").isNotNull())
        .groupBy(F.col("flows_travelled_names").alias("path"))
        .agg(F.count_distinct("session_code").alias("sessions"), F.count(F.lit(1)).alias("listed_rows"))
    )


def satisfaction_daily(listed: DataFrame) -> DataFrame:
    """Rated sessions, mean of per-session max score, and sessions rated 2 or lower, per start day."""
    groups = (
        dated(listed)
        .where(F.col("session_code").isNotNull() & F.col("satisfaction").isNotNull())
        .groupBy("record_date", "session_code")
        .agg(F.max("satisfaction").alias("score"))
    )
    return groups.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("rated_sessions"),
        F.avg("score").alias("avg_satisfaction"),
        F.count_if(F.col("score") <= 2).alias("low_ratings"),
    )


def channel_daily_volume(listed: DataFrame) -> DataFrame:
    """Sessions and mean handle time per channel per start day."""
    groups = (
        dated(listed)
        .where(F.col("session_code").isNotNull())
        .groupBy("record_date", F.col("channel.uuid").alias("channel_uuid"), "session_code")
        .agg(F.max("duration_in_seconds").alias("duration"), F.min("channel.name").alias("channel_name"))
    )
    return groups.groupBy("record_date", "channel_uuid").agg(
        F.min("channel_name").alias("channel_name"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration").alias("avg_duration_seconds"),
    )


def hourly_call_volume(listed: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Conversation starts by local day and hour in ``zone``; written offsets are honoured."""
    valid = listed.where(iso_record_date("conversation_started_at").isNotNull())
    local = local_wall_clock(iso_utc_epoch_seconds("conversation_started_at"), zone)
    rows = valid.select(F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour"), "session_code")
    return rows.groupBy("local_date", "local_hour").agg(
        F.count_distinct("session_code").alias("sessions"), F.count(F.lit(1)).alias("listed_rows")
    )


def late_listing_lag(listed: DataFrame) -> DataFrame:
    """How many days after the start day listings land, per start day."""
    rows = dated(listed).select("record_date", F.datediff(utc_date("fetched_at"), F.col("record_date")).alias("lag"))
    return rows.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > 1).alias("late_rows"),
        F.count_if(F.col("lag") > 30).alias("beyond_lookback_rows"),
    )


def duplicate_listings(listed: DataFrame) -> DataFrame:
    """Sessions listed more than once, with how their copies differ."""
    copies = listed.groupBy(*listed.columns).agg(F.count(F.lit(1)).alias("n"))
    tag_set = F.array_sort(F.array_distinct(F.transform(F.coalesce(F.col("tags"), F.array()), lambda t: t["name"])))
    per_session = copies.groupBy("session_code").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("duration_in_seconds").alias("min_duration"),
        F.max("duration_in_seconds").alias("max_duration"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct(tag_set).alias("tag_sets"),
    )
    return per_session.where(F.col("listings") >= 2).select(
        "session_code",
        "listings",
        (F.col("listings") - F.col("distinct_rows")).alias("exact_copies"),
        "min_duration",
        "max_duration",
        "first_fetched_at",
        "last_fetched_at",
        "tag_sets",
    )


def _session_tag_sets(listed: DataFrame) -> DataFrame:
    names = listed.where(F.col("session_code").isNotNull()).select(
        "session_code", F.explode(_tag_names()).alias("tag")
    )
    return names.where(F.col("tag").isNotNull()).groupBy("session_code").agg(F.collect_set("tag").alias("tags"))


def tag_cooccurrence(listed: DataFrame) -> DataFrame:
    """Pairs of different tag names set in the same session, with the number of such sessions.

    Each session contributes k(k-1)/2 pairs for its k distinct tag names; k is
    bounded by the tag catalog, not by how often the session is listed.
    """
    sets = _session_tag_sets(listed).select(F.array_sort("tags").alias("tags"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a, i: F.transform(
                        F.slice("tags", i + 2, F.greatest(F.size("tags") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def transfer_rate_by_flow(listed: DataFrame, transfer_tag: str = TRANSFER_TAG) -> DataFrame:
    """Share of sessions through each flow that were transferred to an agent."""
    transferred = F.exists(F.col("tags"), lambda t: t["name"] == F.lit(transfer_tag))
    rows = listed.where(F.col("session_code").isNotNull()).select(
        "session_code",
        F.explode_outer(F.array_distinct("flows_travelled_names")).alias("flow"),
        F.coalesce(transferred, F.lit(False)).cast("int").alias("t"),
    )
    sessions = rows.groupBy("session_code").agg(F.collect_set("flow").alias("flows"), F.max("t").alias("t"))
    per_flow = sessions.select(F.explode("flows").alias("flow_name"), "t").groupBy("flow_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("t").cast("long").alias("transferred_sessions")
    )
    return per_flow.select(
        "flow_name",
        "sessions",
        "transferred_sessions",
        hundredths_to_double(half_up_div(F.col("transferred_sessions") * 10000, F.col("sessions"))).alias(
            "transfer_pct"
        ),
    )


def approx_daily_sessions(listed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per start day (about 1% standard error)."""
    return (
        dated(listed)
        .groupBy("record_date")
        .agg(F.approx_count_distinct("session_code", rsd=relative_sd).cast("double").alias("estimated_sessions"))
    )


def handle_time_quantiles(listed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50, p90 and p99 of per-session handle time (max listed duration)."""
    groups = (
        dated(listed)
        .where(F.col("session_code").isNotNull())
        .groupBy("record_date", "session_code")
        .agg(F.max("duration_in_seconds").alias("v"))
        .where(F.col("v").isNotNull())
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return groups.groupBy("record_date").agg(q.alias("q")).select(
        "record_date",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def lookback_window(
    listed: DataFrame, as_of: dt.date, days: int = 30, hours: tuple[int, int] = (0, 23)
) -> DataFrame:
    """Listed rows dated in [as_of - days, as_of) whose written hour is within ``hours``.

    ``as_of`` is the run date in the business time zone, passed explicitly so a
    rerun selects the same window.
    """
    rows = dated(listed).where(
        (F.col("record_date") >= F.lit(as_of - dt.timedelta(days=days))) & (F.col("record_date") < F.lit(as_of))
    )
    if hours != (0, 23):
        hour = F.substring("conversation_started_at", 12, 2).cast("int")
        rows = rows.where(hour.between(hours[0], hours[1]))
    return rows.select("session_code", "conversation_started_at", "fetched_at", "record_date")


def day_slices(as_of: dt.date, days: int = 30) -> list[dt.date]:
    """The days of a lookback window, oldest first: the unit of parallel API listing."""
    return [as_of - dt.timedelta(days=d) for d in range(days, 0, -1)]


def records_as_json(listed: DataFrame) -> DataFrame:
    """Each listed record as one JSON object (the form raw payloads are landed in).

    Timestamps are written as ISO 8601 UTC with microseconds so they parse back
    to the same instant; NULL fields are left out.
    """
    payload = F.to_json(
        F.struct(*[F.col(c) for c in listed.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return listed.select("session_code", "fetched_at", payload.alias("payload"))


def api_db_session_reconciliation(listed: DataFrame, interactions: DataFrame) -> DataFrame:
    """Which sessions the API list and the interactions table each have, and their durations."""
    api = (
        listed.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(F.max("duration_in_seconds").alias("list_duration_seconds"))
        .withColumn("in_list", F.lit(True))
    )
    db = (
        interactions.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(
            (F.unix_seconds(F.max("create_date")) - F.unix_seconds(F.min("create_date"))).alias(
                "db_duration_seconds"
            )
        )
        .withColumn("in_interactions", F.lit(True))
    )
    both = api.join(db, "session_code", "full_outer")
    return both.select(
        "session_code",
        F.coalesce("in_list", F.lit(False)).alias("in_list"),
        F.coalesce("in_interactions", F.lit(False)).alias("in_interactions"),
        "list_duration_seconds",
        "db_duration_seconds",
        (F.col("list_duration_seconds") - F.col("db_duration_seconds")).alias("duration_gap_seconds"),
    )


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _dated_sql() -> str:
    from parlance.functions.dates import iso_record_date_sql

    return (
        f"(SELECT *, {iso_record_date_sql('conversation_started_at')} AS record_date FROM conversation_list) "
    )


_DATED = _dated_sql()

TAG_DAILY_COUNTS_SQL = f"""
SELECT record_date, name AS tag_name, count(DISTINCT session_code) AS sessions
FROM (SELECT record_date, session_code, unnest(list_transform(tags, lambda t: t.name)) AS name
      FROM {_DATED} WHERE record_date IS NOT NULL)
WHERE name IS NOT NULL GROUP BY ALL
"""

FLOW_DAILY_VISITS_SQL = f"""
SELECT record_date, flow AS flow_name, count(DISTINCT session_code) AS sessions
FROM (SELECT record_date, session_code, unnest(flows_travelled_names) AS flow
      FROM {_DATED} WHERE record_date IS NOT NULL)
WHERE flow IS NOT NULL GROUP BY ALL
"""

FLOW_PATH_COUNTS_SQL = """
SELECT flows_travelled_names AS path, count(DISTINCT session_code) AS sessions, count(*) AS listed_rows
FROM conversation_list WHERE flows_travelled_names IS NOT NULL GROUP BY 1
"""

SATISFACTION_DAILY_SQL = f"""
WITH g AS (
    SELECT record_date, session_code, max(satisfaction) AS v FROM {_DATED}
    WHERE record_date IS NOT NULL AND session_code IS NOT NULL AND satisfaction IS NOT NULL GROUP BY ALL
)
SELECT record_date, count(*) AS rated_sessions, avg(v) AS avg_satisfaction,
       count(*) FILTER (WHERE v <= 2) AS low_ratings
FROM g GROUP BY 1
"""

CHANNEL_DAILY_VOLUME_SQL = f"""
WITH g AS (
    SELECT record_date, channel.uuid AS channel_uuid, session_code, max(duration_in_seconds) AS d,
           min(channel.name) AS n
    FROM {_DATED} WHERE record_date IS NOT NULL AND session_code IS NOT NULL GROUP BY ALL
)
SELECT record_date, channel_uuid, min(n) AS channel_name, count(*) AS sessions, avg(d) AS avg_duration_seconds
FROM g GROUP BY ALL
"""


def _hourly_sql() -> str:
    s = "conversation_started_at"
    off = f"regexp_extract({s}, '([+-])(\\d{{2}}):(\\d{{2}})$', 0)"
    off_secs = (
        f"(CASE WHEN {off} = '' THEN 0 ELSE (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS BIGINT) * 3600 + CAST(substr({off}, 5, 2) AS BIGINT) * 60) END)"
    )
    epoch = (
        f"((record_date - DATE '1970-01-01') * 86400 + CAST(substr({s}, 12, 2) AS BIGINT) * 3600 "
        f"+ CAST(substr({s}, 15, 2) AS BIGINT) * 60 + CAST(substr({s}, 18, 2) AS BIGINT) - {off_secs})"
    )
    local = f"timezone('{BUSINESS_ZONE}', to_timestamp({epoch}))"
    return f"""
SELECT CAST({local} AS DATE) AS local_date, CAST(hour({local}) AS INTEGER) AS local_hour,
       count(DISTINCT session_code) AS sessions, count(*) AS listed_rows
FROM {_DATED} WHERE record_date IS NOT NULL GROUP BY ALL
"""


HOURLY_CALL_VOLUME_SQL = _hourly_sql()

LATE_LISTING_LAG_SQL = f"""
WITH r AS (
    SELECT record_date, CAST(CAST(timezone('UTC', fetched_at) AS DATE) - record_date AS INTEGER) AS lag
    FROM {_DATED} WHERE record_date IS NOT NULL
)
SELECT record_date, count(*) AS listed_rows, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 1) AS late_rows, count(*) FILTER (WHERE lag > 30) AS beyond_lookback_rows
FROM r GROUP BY 1
"""

DUPLICATE_LISTINGS_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM conversation_list GROUP BY ALL)
SELECT session_code, CAST(sum(n) AS BIGINT) AS listings, CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
       min(duration_in_seconds) AS min_duration, max(duration_in_seconds) AS max_duration,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT list_sort(list_distinct(list_transform(coalesce(tags, []), lambda t: t.name)))) AS tag_sets
FROM c GROUP BY session_code HAVING sum(n) >= 2
"""

TAG_COOCCURRENCE_SQL = """
WITH s AS (
    SELECT DISTINCT session_code, unnest(list_transform(tags, lambda t: t.name)) AS name
    FROM conversation_list WHERE session_code IS NOT NULL
), s2 AS (SELECT * FROM s WHERE name IS NOT NULL)
SELECT a.name AS tag_a, b.name AS tag_b, count(*) AS sessions
FROM s2 a JOIN s2 b ON a.session_code = b.session_code AND a.name < b.name
GROUP BY ALL
"""

TRANSFER_RATE_BY_FLOW_SQL = f"""
WITH t AS (
    SELECT session_code, bool_or(coalesce(list_contains(list_transform(tags, lambda x: x.name), '{TRANSFER_TAG}'), false))
           AS transferred
    FROM conversation_list WHERE session_code IS NOT NULL GROUP BY 1
), f AS (
    SELECT DISTINCT session_code, unnest(flows_travelled_names) AS flow
    FROM conversation_list WHERE session_code IS NOT NULL
), j AS (
    SELECT flow, count(*) AS sessions, count(*) FILTER (WHERE transferred) AS tr
    FROM f JOIN t USING (session_code) WHERE flow IS NOT NULL GROUP BY 1
)
SELECT flow AS flow_name, sessions, tr AS transferred_sessions,
       ((2 * tr * 10000 + sessions) // (2 * sessions)) / 100.0 AS transfer_pct
FROM j
"""

LOOKBACK_WINDOW_SQL = f"""
SELECT session_code, conversation_started_at, fetched_at, record_date FROM {_DATED}
WHERE record_date >= DATE '2024-03-15' - INTERVAL 30 DAY AND record_date < DATE '2024-03-15'
"""

API_DB_SESSION_RECONCILIATION_SQL = """
WITH a AS (
    SELECT session_code, max(duration_in_seconds) AS l FROM conversation_list
    WHERE session_code IS NOT NULL GROUP BY 1
), d AS (
    SELECT session_code, epoch_us(max(create_date)) // 1000000 - epoch_us(min(create_date)) // 1000000 AS db
    FROM user_interaction WHERE session_code IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.session_code, d.session_code) AS session_code, a.session_code IS NOT NULL AS in_list,
       d.session_code IS NOT NULL AS in_interactions, a.l AS list_duration_seconds, d.db AS db_duration_seconds,
       a.l - d.db AS duration_gap_seconds
FROM a FULL OUTER JOIN d ON a.session_code = d.session_code
"""

DAILY_CALL_VOLUME_SQL = f"""
SELECT record_date, count(DISTINCT session_code) AS calls_offered, count(*) AS listed_rows
FROM {_DATED} WHERE record_date IS NOT NULL GROUP BY 1
"""


def answer_daily_counts(messages: DataFrame) -> DataFrame:
    """Daily use of each bot answer: rows (repeated listings included), distinct messages and sessions."""
    from parlance.operators.flatten import answers

    rows = answers(messages).where(F.col("answer_name").isNotNull())
    return rows.groupBy("record_date", "answer_name").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("session_code").alias("sessions"),
    )


def _answer_daily_counts_sql() -> str:
    from parlance.operators.flatten import ANSWERS_TABLE_SQL

    return f"""
SELECT record_date, answer_name, count(*) AS uses, count(DISTINCT message_id) AS messages,
       count(DISTINCT session_code) AS sessions
FROM ({ANSWERS_TABLE_SQL}) WHERE answer_name IS NOT NULL GROUP BY ALL
"""


ANSWER_DAILY_COUNTS_SQL = _answer_daily_counts_sql()


def answer_containment_rate(messages: DataFrame, listed: DataFrame, contained_tag: str = "#issue_resolved") -> DataFrame:
    """Per bot answer: sessions that used it, how many of them the bot contained, and the share.

    A session counts for an answer if any of its listed messages used the answer
    (exact name) and the session appears in the conversation list; it is
    contained if any of its listings carries the containment tag (exact match).
    Both sides are reduced to distinct (session, answer) pairs and one flag per
    session before the join, so no key fans out.
    """
    used = (
        messages.where(F.col("session_code").isNotNull())
        .select("session_code", F.explode(F.array_distinct("answer_names")).alias("answer_name"))
        .where(F.col("answer_name").isNotNull())
        .distinct()
    )
    contained = F.coalesce(F.exists(F.col("tags"), lambda t: t["name"] == F.lit(contained_tag)), F.lit(False))
    outcome = (
        listed.where(F.col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(F.max(contained.cast("int")).alias("contained"))
    )
    per_answer = used.join(outcome, "session_code").groupBy("answer_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("contained").cast("long").alias("contained_sessions")
    )
    return per_answer.select(
        "answer_name",
        "sessions",
        "contained_sessions",
        hundredths_to_double(half_up_div(F.col("contained_sessions") * 10000, F.col("sessions"))).alias(
            "contained_pct"
        ),
    )


ANSWER_CONTAINMENT_RATE_SQL = """
WITH used AS (
    SELECT DISTINCT session_code, unnest(answer_names) AS answer_name
    FROM message_list WHERE session_code IS NOT NULL
), outcome AS (
    SELECT session_code,
           max(CASE WHEN coalesce(list_contains(list_transform(tags, lambda t: t.name), '#issue_resolved'), false)
               THEN 1 ELSE 0 END) AS contained
    FROM conversation_list WHERE session_code IS NOT NULL GROUP BY 1
), per AS (
    SELECT answer_name, count(*) AS sessions, CAST(sum(contained) AS BIGINT) AS contained_sessions
    FROM used JOIN outcome USING (session_code) WHERE answer_name IS NOT NULL GROUP BY 1
)
SELECT answer_name, sessions, contained_sessions,
       ((2 * contained_sessions * 10000 + sessions) // (2 * sessions)) / 100.0 AS contained_pct
FROM per
"""
