"""Checks between what the API returned, what landed, and what the database holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_completeness(requests: DataFrame, listed: DataFrame) -> DataFrame:
    """Per listing: its last page, pages never answered, and returned sessions that never landed.

    A page that was requested several times needs one answer. A listing is complete if its last page is
    known, no page before it is missing and all its sessions landed.
    """
    answered = (F.col("http_status") == 200) & F.col("is_last").isNotNull() & F.col("session_codes").isNotNull()
    rows = requests.withColumn("answered", F.coalesce(answered, F.lit(False)))
    pages = rows.groupBy("listing_id", "page").agg(
        F.min("range_start").alias("range_start"),
        F.max("range_end").alias("range_end"),
        F.bool_or("answered").alias("answered"),
        F.bool_or(F.col("answered") & F.col("is_last")).alias("last"),
    )
    listing = Window.partitionBy("listing_id")  # one row per page
    last_page = F.min(F.when(F.col("last"), F.col("page"))).over(listing)
    highest = F.max(F.when(F.col("answered"), F.col("page"))).over(listing)
    pages = pages.withColumn("last_page", last_page).withColumn("until", F.coalesce("last_page", highest))
    held = F.count_if(F.col("answered") & F.col("page").between(0, F.col("until")))
    listings = pages.groupBy("listing_id").agg(
        F.min("range_start").alias("range_start"),
        F.max("range_end").alias("range_end"),
        F.max("last_page").alias("last_page"),
        (F.coalesce(F.max("until") + 1, F.lit(0)) - held).alias("missing_pages"),
    )
    returned = rows.where("answered").select("listing_id", F.explode("session_codes").alias("session_code"))
    returned = returned.where("session_code IS NOT NULL").distinct()
    lost = returned.join(listed.select("session_code").distinct(), "session_code", "left_anti")
    lost = lost.groupBy("listing_id").agg(F.count("*").alias("unlanded_sessions"))
    found = listings.join(lost, "listing_id", "left").withColumn("unlanded_sessions", F.coalesce("unlanded_sessions", F.lit(0)))
    complete = F.col("last_page").isNotNull() & (F.col("missing_pages") == 0) & (F.col("unlanded_sessions") == 0)
    return found.withColumn("complete", complete)


def tag_source_reconciliation(listed: DataFrame, tag_uses: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag name, the sessions that carry it by the API, by the database, by both and by one alone.

    A tag use of a deleted tag has the NULL name, a tag of its own.
    """
    api, database = 1, 2
    names = F.array_distinct(F.filter(F.col("tags.name"), lambda name: name.isNotNull()))
    by_api = listed.select("session_code", F.explode(names).alias("tag_name"), F.lit(api).alias("side"))
    catalog = tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"))
    # Reduced to one row per session and tag before the catalog is joined.
    used = tag_uses.select("session_code", "tag_id").distinct()
    by_database = used.join(catalog, "tag_id", "left").select("session_code", "tag_name", F.lit(database).alias("side"))
    sides = by_api.unionByName(by_database).where("session_code IS NOT NULL")
    carried = sides.groupBy("session_code", "tag_name").agg(F.bit_or("side").alias("side"))
    count = lambda *wanted: F.count_if(F.col("side").isin(*wanted))
    return carried.groupBy("tag_name").agg(
        count(api, api | database).alias("api_sessions"),
        count(database, api | database).alias("db_sessions"),
        count(api | database).alias("both_sessions"),
        count(api).alias("api_only"),
        count(database).alias("db_only"),
    )


# Reference SQL (DuckDB).
LISTING_COMPLETENESS_SQL = """
WITH a AS (
    SELECT * FROM conversation_list_request WHERE http_status = 200 AND is_last IS NOT NULL AND session_codes IS NOT NULL
), l AS (SELECT listing_id, min(range_start) AS range_start, max(range_end) AS range_end FROM conversation_list_request GROUP BY 1),
b AS (SELECT listing_id, min(page) FILTER (WHERE is_last) AS last_page, max(page) AS highest FROM a GROUP BY 1),
n AS (
    SELECT listing_id, count(DISTINCT page) AS held FROM a JOIN b USING (listing_id)
    WHERE page BETWEEN 0 AND coalesce(last_page, highest) GROUP BY 1
), u AS (
    SELECT listing_id, count(DISTINCT code) AS lost FROM (SELECT listing_id, unnest(session_codes) AS code FROM a)
    WHERE code IS NOT NULL AND code NOT IN (SELECT session_code FROM conversation_list WHERE session_code IS NOT NULL) GROUP BY 1
)
SELECT listing_id, range_start, range_end, last_page, coalesce(coalesce(last_page, highest) + 1 - coalesce(held, 0), 0) AS missing_pages,
       coalesce(lost, 0) AS unlanded_sessions,
       last_page IS NOT NULL AND coalesce(last_page + 1 - held, 0) = 0 AND coalesce(lost, 0) = 0 AS complete
FROM l LEFT JOIN b USING (listing_id) LEFT JOIN n USING (listing_id) LEFT JOIN u USING (listing_id)
"""

TAG_SOURCE_RECONCILIATION_SQL = """
WITH a AS (
    SELECT DISTINCT session_code, t.name AS tag_name FROM (SELECT session_code, unnest(tags) AS t FROM conversation_list)
    WHERE session_code IS NOT NULL AND t.name IS NOT NULL
), d AS (
    SELECT DISTINCT session_code, name AS tag_name FROM tag_use LEFT JOIN tag ON tag.id = tag_id WHERE session_code IS NOT NULL
), b AS (SELECT * FROM a INTERSECT SELECT * FROM d),
n AS (
    SELECT tag_name, 1 AS x, 0 AS y, 0 AS z FROM a UNION ALL SELECT tag_name, 0, 1, 0 FROM d UNION ALL SELECT tag_name, 0, 0, 1 FROM b
)
SELECT tag_name, CAST(sum(x) AS BIGINT) AS api_sessions, CAST(sum(y) AS BIGINT) AS db_sessions, CAST(sum(z) AS BIGINT) AS both_sessions,
       CAST(sum(x - z) AS BIGINT) AS api_only, CAST(sum(y - z) AS BIGINT) AS db_only
FROM n GROUP BY 1
"""
