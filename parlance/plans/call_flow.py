"""IVR call-flow funnel from listed conversations and their tags.

A group is one (start day, session_code); NULL codes form one group per day that
adds minutes and tag counts but is not an offered call. Each listed row carries a
small bit mask of the funnel tags it has; groups OR their rows' masks, so the
plan is two partially-aggregated group-bys with no join and no explode, and a
session listed many times (or a hot session with a large share of rows) costs
one map-side combine per task rather than a fan-out of tag rows.

Tag names match exactly: case and trailing spaces count, as in the stored tags.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import half_up_div, hundredths_to_double, iso_record_date, percent_label, utc_date

# Tags the bot sets when a call is transferred, when the caller's issue is
# resolved, and when the caller asks for an agent.
TRANSFER_TAG = "#connect_to_agent"
CONTAINED_TAG = "#issue_resolved"
REQUESTED_TAG = "#connect_to_agent_requested"
# Tags naming a call that ended by design rather than by the bot's failure.
BY_DESIGN_TAGS = ("#genesys_call_drop", "#cant_hear_other_person", "#app_cant_open", "#update_install_software")
# First day the IVR funnel is reported for.
GO_LIVE = dt.date(2024, 2, 6)

REPORT_COLUMNS = [
    "record_date",
    "calls_offered",
    "calls_abandoned",
    "abandoned_pct",
    "agent_offered",
    "calls_contained",
    "contained_pct",
    "avg_handle_minutes",
    "caller_requested",
    "by_design",
]


@dataclass(frozen=True)
class FunnelTags:
    """Tag names that drive the funnel; every name is a parameter."""

    transfer: str = TRANSFER_TAG
    contained: str = CONTAINED_TAG
    requested: str = REQUESTED_TAG
    by_design: Sequence[str] = field(default_factory=lambda: BY_DESIGN_TAGS)

    def tracked(self) -> list[str]:
        return [self.transfer, self.contained, self.requested, *self.by_design]


def _named(name: str):
    return lambda t: t["name"] == F.lit(name)


def _row_mask(tags: FunnelTags) -> Column:
    mask = F.lit(0)
    for bit, name in enumerate(tags.tracked()):
        has = F.exists(F.col("tags"), _named(name))
        mask = mask.bitwiseOR(F.when(has, F.lit(1 << bit)).otherwise(F.lit(0)))
    return mask


def _bit(mask: Column, bit: int) -> Column:
    return mask.bitwiseAND(F.lit(1 << bit)) != 0


def by_design_flag(tag_name: Column, tags: FunnelTags = FunnelTags()) -> Column:
    """1 when the tag is one of the by-design tags, else 0 (a NULL tag gives 0)."""
    return F.when(tag_name.isin(*tags.by_design), F.lit(1)).otherwise(F.lit(0))


def outcome_tags(tag_rows: DataFrame, tags: FunnelTags = FunnelTags()) -> DataFrame:
    """Session tag rows whose tag is the transfer or the containment tag (exact match)."""
    return tag_rows.where(F.col("tag_name").isin(tags.transfer, tags.contained))


def since_date(rows: DataFrame, day: dt.date, date_col: str = "record_date") -> DataFrame:
    """Rows dated on or after ``day`` (a partition filter on a day-partitioned table)."""
    return rows.where(F.col(date_col) >= F.lit(day))


def dedup_session_day(tag_rows: DataFrame) -> DataFrame:
    """One row per (record_date, session_code) of session tag rows, keeping the longest duration.

    Deterministic where keeping an arbitrary row would not be: a session listed
    twice with different durations keeps the larger.
    """
    return tag_rows.groupBy("record_date", "session_code").agg(
        F.max("duration_in_seconds").alias("duration_in_seconds")
    )


def dedup_session_tag(tag_rows: DataFrame) -> DataFrame:
    """One row per (record_date, session_code, tag_name), undoing the flows x tags fan-out."""
    return tag_rows.select("record_date", "session_code", "tag_name").distinct()


def daily_funnel_parts(listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE) -> DataFrame:
    """Per day the raw funnel parts before any rule for missing outcomes is applied.

    calls_offered, minutes_h (sum of per-session whole hundredths of minutes),
    agent, contained, caller_requested and by_design, all as plain sums.
    """
    by_design_bits = sum(1 << (3 + i) for i in range(len(tags.by_design)))
    m = F.col("mask")
    groups = outcome_groups(listed, tags, since).select(
        "record_date",
        "session_code",
        half_up_div(F.col("duration_seconds") * 100, F.lit(60)).alias("minutes_h"),
        _bit(m, 0).cast("int").alias("t"),
        _bit(m, 1).cast("int").alias("c"),
        _bit(m, 2).cast("int").alias("r"),
        F.bit_count(m.bitwiseAND(F.lit(by_design_bits))).cast("long").alias("b"),
    )
    return groups.groupBy("record_date").agg(
        F.count("session_code").alias("calls_offered"),
        F.sum("minutes_h").alias("minutes_h"),
        F.sum("t").cast("long").alias("agent"),
        F.sum("c").cast("long").alias("contained"),
        F.sum("r").cast("long").alias("caller_requested"),
        F.sum("b").cast("long").alias("by_design"),
    )


def outcome_groups(
    listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """One row per (record_date, session_code) with max duration and the OR of its rows' tag masks."""
    rows = listed.select(
        iso_record_date("conversation_started_at").alias("record_date"),
        "session_code",
        "duration_in_seconds",
        _row_mask(tags).alias("mask"),
    ).where(F.col("record_date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("record_date") >= F.lit(since))
    return rows.groupBy("record_date", "session_code").agg(
        F.max("duration_in_seconds").alias("duration_seconds"),
        F.bit_or("mask").alias("mask"),
    )


def _measures(duration: Column, mask: Column, tags: FunnelTags) -> dict[str, Column]:
    """What one session's duration and tags add to its day's figures."""
    by_design_bits = sum(1 << (3 + i) for i in range(len(tags.by_design)))
    return {
        "minutes_h": half_up_div(duration * 100, F.lit(60)),
        "agent": _bit(mask, 0).cast("long"),
        "contained": _bit(mask, 1).cast("long"),
        "caller_requested": _bit(mask, 2).cast("long"),
        "by_design": F.bit_count(mask.bitwiseAND(F.lit(by_design_bits))).cast("long"),
    }


def _figures(summed: DataFrame, *keys: str) -> DataFrame:
    """The report's columns from summed measures and ``calls_offered``."""
    has_outcome = (F.col("agent") + F.col("contained")) > 0
    offered = F.col("calls_offered")
    agent = F.when(has_outcome, F.col("agent"))
    contained = F.when(has_outcome, F.col("contained"))
    abandoned = offered - agent - contained
    return summed.select(
        *keys,
        "calls_offered",
        abandoned.alias("calls_abandoned"),
        percent_label(half_up_div(abandoned * 10000, offered)).alias("abandoned_pct"),
        agent.alias("agent_offered"),
        contained.alias("calls_contained"),
        percent_label(half_up_div(contained * 10000, offered)).alias("contained_pct"),
        hundredths_to_double(half_up_div(F.col("minutes_h"), offered)).alias("avg_handle_minutes"),
        "caller_requested",
        "by_design",
    )


def _funnel(groups: DataFrame, key: Column, key_name: str, tags: FunnelTags) -> DataFrame:
    measures = _measures(F.col("duration_seconds"), F.col("mask"), tags)
    summed = groups.withColumns(measures | {key_name: key}).groupBy(key_name).agg(
        F.count("session_code").alias("calls_offered"), *[F.sum(name).alias(name) for name in measures]
    )
    return _figures(summed, key_name)


def call_flow_report(
    listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """Daily funnel: calls offered, transferred, contained, abandoned, caller requests, by-design, AHT."""
    return _funnel(outcome_groups(listed, tags, since), F.col("record_date"), "record_date", tags)


def call_flow_from_session_tags(
    tag_rows: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """The same daily funnel computed from the stored session tags history.

    The history is partitioned by ``record_date``, so the cutoff is a partition
    filter and days before it are never read. Each history row carries one tag;
    OR-ing the per-row masks of a group gives the same tag set as the listings.
    """
    rows = tag_rows if since is None else since_date(tag_rows, since)
    mask = F.lit(0)
    for bit, name in enumerate(tags.tracked()):
        mask = mask.bitwiseOR(F.when(F.col("tag_name") == F.lit(name), F.lit(1 << bit)).otherwise(F.lit(0)))
    groups = rows.select("record_date", "session_code", "duration_in_seconds", mask.alias("mask")).groupBy(
        "record_date", "session_code"
    ).agg(F.max("duration_in_seconds").alias("duration_seconds"), F.bit_or("mask").alias("mask"))
    return _funnel(groups, F.col("record_date"), "record_date", tags)


def week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_call_flow_report(
    listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """Weekly (Monday to Sunday) roll-up of the same funnel, summing each day's groups."""
    out = _funnel(outcome_groups(listed, tags, since), week_start(F.col("record_date")), "week_start", tags)
    return out


def weekly_channel_funnel(
    listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """The weekly funnel per bot channel; a session listed under two channels is a call of each."""
    rows = listed.select(
        iso_record_date("conversation_started_at").alias("record_date"),
        F.col("channel.uuid").alias("channel_uuid"),
        F.col("channel.name").alias("channel_name"),
        "session_code",
        "duration_in_seconds",
        _row_mask(tags).alias("mask"),
    ).where(F.col("record_date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("record_date") >= F.lit(since))
    groups = rows.groupBy("record_date", "channel_uuid", "session_code").agg(
        F.max("duration_in_seconds").alias("duration_seconds"),
        F.bit_or("mask").alias("mask"),
        F.min("channel_name").alias("channel_name"),
    )
    measures = _measures(F.col("duration_seconds"), F.col("mask"), tags)
    summed = groups.withColumns(measures | {"week_start": week_start(F.col("record_date"))}).groupBy("week_start", "channel_uuid").agg(
        F.min("channel_name").alias("channel_name"),
        F.count("*").alias("calls_offered"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return _figures(summed, "week_start", "channel_uuid", "channel_name")


def call_flow_revisions(
    listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE
) -> DataFrame:
    """The daily funnel as it stood after each UTC day on which listings of a start day landed.

    Every landing of a session becomes the change that it makes to its start day's sums: a further
    call, a longer duration, a tag not seen before. Adding the changes up over the landing days gives
    every revision in one pass, however many there are.
    """
    rows = listed.select(
        iso_record_date("conversation_started_at").alias("record_date"),
        utc_date("fetched_at").alias("as_of_date"),
        "session_code",
        "duration_in_seconds",
        _row_mask(tags).alias("mask"),
    ).where(F.col("record_date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("record_date") >= F.lit(since))
    landed = rows.groupBy("record_date", "session_code", "as_of_date").agg(
        F.max("duration_in_seconds").alias("duration"), F.bit_or("mask").alias("mask")
    )
    session = Window.partitionBy("record_date", "session_code").orderBy("as_of_date")  # one row per landing day
    so_far = session.rowsBetween(Window.unboundedPreceding, 0)
    known = landed.withColumns({"duration": F.max("duration").over(so_far), "mask": F.bit_or("mask").over(so_far)})
    known = known.withColumns(_measures(F.col("duration"), F.col("mask"), tags))
    # ``timed`` tells a day without any duration from one whose durations are all zero.
    known = known.withColumns(
        {"calls_offered": F.col("session_code").isNotNull().cast("long"), "timed": F.col("minutes_h").isNotNull().cast("long")}
    )
    sums = ["calls_offered", "timed", *_measures(F.col("duration"), F.col("mask"), tags)]
    now = {c: F.coalesce(F.col(c), F.lit(0)) for c in sums}
    changes = known.select(
        "record_date", "as_of_date", *[(now[c] - F.lag(now[c], 1, 0).over(session)).alias(c) for c in sums]
    )
    daily = changes.groupBy("record_date", "as_of_date").agg(*[F.sum(c).alias(c) for c in sums])
    day = Window.partitionBy("record_date").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    revised = daily.select("record_date", "as_of_date", *[F.sum(c).over(day).alias(c) for c in sums])
    revised = revised.withColumn("minutes_h", F.when(F.col("timed") > 0, F.col("minutes_h")))
    return _figures(revised, "record_date", "as_of_date")


def abandoned_call_flows(listed: DataFrame, tags: FunnelTags = FunnelTags(), since: dt.date | None = GO_LIVE) -> DataFrame:
    """Where callers give up: abandoned calls per start day by the last flow they visited.

    A call is abandoned when no listing of its (start day, session) carries the
    transfer or the containment tag. Its last flow is the last element of the flow
    path of its latest listing: greatest fetched_at, then longest path, then
    greatest last flow name, so repeated listings pick one deterministically.
    '(none)' when that path is NULL or empty or ends in a blank name. A partially
    aggregated ``max`` keeps one candidate per group.
    """
    groups = (
        listed.where(F.col("session_code").isNotNull())
        .select(
            iso_record_date("conversation_started_at").alias("record_date"),
            "session_code",
            F.struct(
                F.col("fetched_at"),
                F.coalesce(F.size("flows_travelled_names"), F.lit(-1)).alias("n"),
                F.coalesce(
                    F.when(F.size("flows_travelled_names") > 0, F.element_at("flows_travelled_names", -1)), F.lit("")
                ).alias("last_flow"),
            ).alias("listing"),
            _row_mask(tags).alias("mask"),
        )
        .where(F.col("record_date").isNotNull())
    )
    if since is not None:
        groups = groups.where(F.col("record_date") >= F.lit(since))
    per_call = groups.groupBy("record_date", "session_code").agg(
        F.bit_or("mask").alias("mask"), F.max("listing").alias("latest")
    )
    abandoned = per_call.where(~_bit(F.col("mask"), 0) & ~_bit(F.col("mask"), 1))
    last_flow = F.coalesce(F.nullif(F.col("latest.last_flow"), F.lit("")), F.lit("(none)"))
    return abandoned.groupBy("record_date", last_flow.alias("last_flow")).agg(
        F.count(F.lit(1)).alias("abandoned_calls")
    )


def session_outcomes(listed: DataFrame, tags: FunnelTags = FunnelTags()) -> DataFrame:
    """Per (start day, session) the outcome flags behind the funnel, for drill-down."""
    groups = outcome_groups(listed, tags, since=None).where(F.col("session_code").isNotNull())
    by_design_bits = sum(1 << (3 + i) for i in range(len(tags.by_design)))
    m = F.col("mask")
    return groups.select(
        "record_date",
        "session_code",
        "duration_seconds",
        _bit(m, 0).alias("transferred"),
        _bit(m, 1).alias("contained"),
        _bit(m, 2).alias("requested"),
        (~_bit(m, 0) & ~_bit(m, 1)).alias("abandoned"),
        F.bit_count(m.bitwiseAND(F.lit(by_design_bits))).cast("long").alias("by_design_tags"),
    )


def _funnel_sql(key: str, key_name: str, final: str | None = None) -> str:
    from parlance.functions.dates import half_up_div_sql, iso_record_date_sql

    by_design = ", ".join(f"'{t}'" for t in BY_DESIGN_TAGS)
    hu = half_up_div_sql
    return f"""
WITH rows AS (
    SELECT {iso_record_date_sql('conversation_started_at')} AS record_date, session_code,
           duration_in_seconds AS d, tags
    FROM conversation_list
), kept AS (
    SELECT * FROM rows WHERE record_date >= DATE '{GO_LIVE.isoformat()}'
), g AS (
    SELECT record_date, session_code, max(d) AS dur FROM kept GROUP BY ALL
), names AS (
    SELECT record_date, session_code, unnest(list_transform(tags, lambda t: t.name)) AS name FROM kept
), f AS (
    SELECT record_date, session_code,
           max(CASE WHEN name = '{TRANSFER_TAG}' THEN 1 ELSE 0 END) AS t,
           max(CASE WHEN name = '{CONTAINED_TAG}' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN name = '{REQUESTED_TAG}' THEN 1 ELSE 0 END) AS r,
           count(DISTINCT name) FILTER (WHERE name IN ({by_design})) AS b
    FROM names GROUP BY ALL
), groups AS (
    SELECT g.record_date, g.session_code, g.dur, coalesce(f.t, 0) AS t, coalesce(f.c, 0) AS c,
           coalesce(f.r, 0) AS r, coalesce(f.b, 0) AS b
    FROM g LEFT JOIN f ON g.record_date = f.record_date AND g.session_code IS NOT DISTINCT FROM f.session_code
), agg AS (
    SELECT {key} AS k, count(session_code) AS offered, sum({hu('dur * 100', '60')}) AS mh,
           CAST(sum(t) AS BIGINT) AS a, CAST(sum(c) AS BIGINT) AS cc, CAST(sum(r) AS BIGINT) AS rr,
           CAST(sum(b) AS BIGINT) AS bb
    FROM groups GROUP BY 1
), out AS (
    SELECT k, offered,
           CASE WHEN a + cc > 0 THEN a END AS agent,
           CASE WHEN a + cc > 0 THEN cc END AS contained,
           mh, rr, bb
    FROM agg
)
{final or _funnel_final(key_name)}
"""


def _funnel_final(key_name: str) -> str:
    from parlance.functions.dates import half_up_div_sql as hu

    return f"""SELECT k AS {key_name}, offered AS calls_offered,
       offered - agent - contained AS calls_abandoned,
       CAST({hu('(offered - agent - contained) * 10000', 'offered')} / 100.0 AS VARCHAR) || '%' AS abandoned_pct,
       agent AS agent_offered,
       contained AS calls_contained,
       CAST({hu('contained * 10000', 'offered')} / 100.0 AS VARCHAR) || '%' AS contained_pct,
       {hu('mh', 'offered')} / 100.0 AS avg_handle_minutes,
       rr AS caller_requested,
       bb AS by_design
FROM out ORDER BY 1"""


# Reference SQL (DuckDB) for the daily and weekly funnels.
CALL_FLOW_REPORT_SQL = _funnel_sql("record_date", "record_date")
WEEKLY_CALL_FLOW_REPORT_SQL = _funnel_sql("CAST(date_trunc('week', record_date) AS DATE)", "week_start")


def _session_outcomes_sql() -> str:
    from parlance.functions.dates import iso_record_date_sql

    by_design = ", ".join(f"'{t}'" for t in BY_DESIGN_TAGS)
    return f"""
WITH rows AS (
    SELECT {iso_record_date_sql('conversation_started_at')} AS record_date, session_code,
           duration_in_seconds AS d, tags
    FROM conversation_list WHERE session_code IS NOT NULL
), g AS (
    SELECT record_date, session_code, max(d) AS dur FROM rows WHERE record_date IS NOT NULL GROUP BY ALL
), names AS (
    SELECT record_date, session_code, unnest(list_transform(tags, lambda t: t.name)) AS name
    FROM rows WHERE record_date IS NOT NULL
), f AS (
    SELECT record_date, session_code,
           bool_or(name = '{TRANSFER_TAG}') AS t, bool_or(name = '{CONTAINED_TAG}') AS c,
           bool_or(name = '{REQUESTED_TAG}') AS r,
           count(DISTINCT name) FILTER (WHERE name IN ({by_design})) AS b
    FROM names GROUP BY ALL
)
SELECT g.record_date, g.session_code, g.dur AS duration_seconds,
       coalesce(f.t, false) AS transferred, coalesce(f.c, false) AS contained,
       coalesce(f.r, false) AS requested,
       NOT coalesce(f.t, false) AND NOT coalesce(f.c, false) AS abandoned,
       coalesce(f.b, 0) AS by_design_tags
FROM g LEFT JOIN f USING (record_date, session_code)
"""


SESSION_OUTCOMES_SQL = _session_outcomes_sql()


def _abandoned_call_flows_sql() -> str:
    from parlance.functions.dates import iso_record_date_sql

    return f"""
WITH r AS (
    SELECT {iso_record_date_sql('conversation_started_at')} AS record_date, session_code,
           struct_pack(f := fetched_at, n := coalesce(len(flows_travelled_names), -1),
                       l := coalesce(CASE WHEN len(flows_travelled_names) > 0 THEN flows_travelled_names[-1] END, ''))
               AS listing,
           coalesce(list_contains(list_transform(tags, lambda t: t.name), '{TRANSFER_TAG}'), false)
           OR coalesce(list_contains(list_transform(tags, lambda t: t.name), '{CONTAINED_TAG}'), false) AS outcome
    FROM conversation_list WHERE session_code IS NOT NULL
), g AS (
    SELECT record_date, session_code, bool_or(outcome) AS outcome, max(listing) AS latest
    FROM r WHERE record_date >= DATE '{GO_LIVE.isoformat()}' GROUP BY ALL
)
SELECT record_date, coalesce(nullif(latest.l, ''), '(none)') AS last_flow, count(*) AS abandoned_calls
FROM g WHERE NOT outcome GROUP BY ALL
"""


ABANDONED_CALL_FLOWS_SQL = _abandoned_call_flows_sql()
