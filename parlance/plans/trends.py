"""Phrases that suddenly turn up in more conversations than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions import strip_markup, utc_date
from parlance.functions.text import strip_markup_sql

WORD = r"[\p{L}\p{M}\p{N}]+"
DAYS_BEFORE = 7


def _phrases(text: str):
    """The distinct pairs of neighbouring words of a text."""
    words = F.regexp_extract_all(F.lower(strip_markup(text)), F.lit(f"({WORD})"))
    return words, lambda found: F.array_distinct(
        F.transform(F.slice(found, 2, F.size(found)), lambda word, i: F.concat_ws(" ", F.get(found, i), word))
    )


def trending_requests(interactions: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` phrases whose sessions most exceed what the seven days before let expect.

    The expected number is the phrase's share of all sessions in those days, times the day's sessions.
    Days without any session in the week before are left out. A session counts once a day.
    """
    words, phrases = _phrases("text")
    requests = interactions.where("user_sent = 1 AND session_code IS NOT NULL AND text IS NOT NULL")
    requests = requests.select(utc_date("create_date").alias("record_date"), "session_code", words.alias("words"))
    used = requests.select("record_date", "session_code", F.explode(phrases(F.col("words"))).alias("phrase")).distinct()
    counts = used.groupBy("record_date", "phrase").agg(F.count("*").alias("sessions"))

    days = requests.select("record_date", "session_code").distinct().groupBy("record_date").agg(F.count("*").alias("day_sessions"))
    later = F.explode(F.sequence(F.lit(1), F.lit(DAYS_BEFORE)))
    week = days.select("day_sessions", "record_date", later.alias("later")).groupBy(F.date_add("record_date", F.col("later")).alias("record_date"))
    days = days.join(week.agg(F.sum("day_sessions").alias("week_sessions")), "record_date")

    before = Window.partitionBy("phrase").orderBy(F.unix_date("record_date")).rangeBetween(-DAYS_BEFORE, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("sessions").over(before), F.lit(0))).join(days, "record_date")
    # The excess times the week's sessions is a whole number, so equal phrases tie exactly.
    share = F.col("earlier") * F.col("day_sessions")
    excess = F.col("sessions") * F.col("week_sessions") - share
    ranked = counts.withColumns({"excess": excess, "expected_sessions": share / F.col("week_sessions")})
    order = Window.partitionBy("record_date").orderBy(F.desc("excess"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("record_date", "rank", "phrase", "sessions", "expected_sessions")


# Reference SQL (DuckDB).
TRENDING_REQUESTS_SQL = f"""
WITH requests AS (
    SELECT CAST(timezone('UTC', create_date) AS DATE) AS record_date, session_code,
           regexp_extract_all(lower({strip_markup_sql('text')}), '{WORD}') AS words
    FROM user_interaction WHERE user_sent = 1 AND session_code IS NOT NULL AND text IS NOT NULL
), days AS (
    SELECT record_date, count(DISTINCT session_code) AS d FROM requests GROUP BY record_date
), weeks AS (
    SELECT a.record_date, a.d, CAST(sum(b.d) AS BIGINT) AS t
    FROM days a JOIN days b ON b.record_date BETWEEN a.record_date - 7 AND a.record_date - 1 GROUP BY ALL
), pairs AS (
    SELECT record_date, session_code, words[i] || ' ' || words[i + 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words))) AS i FROM requests)
), counts AS (
    SELECT record_date, phrase, count(DISTINCT session_code) AS sessions FROM pairs GROUP BY ALL
), compared AS (
    SELECT c.record_date, c.phrase, c.sessions, w.d, w.t, coalesce((SELECT CAST(sum(e.sessions) AS BIGINT) FROM counts e
           WHERE e.phrase = c.phrase AND e.record_date BETWEEN c.record_date - 7 AND c.record_date - 1), 0) AS p
    FROM counts c JOIN weeks w USING (record_date)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY record_date ORDER BY sessions * t - p * d DESC, phrase) AS INTEGER) AS rank
    FROM compared
)
SELECT record_date, rank, phrase, sessions, CAST(p * d AS DOUBLE) / t AS expected_sessions FROM ranked WHERE rank <= 10
"""
