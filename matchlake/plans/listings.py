"""Match-ID listing pages and the stored work list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.payloads import json_array_length, parse_id_page
from matchlake.operators.incremental import (
    assign_owner,
    listed_ids,
    ranked_pages,
    tracked_pages,
    unseen_ids,
)


def ranked_listing_pages(pages: DataFrame) -> DataFrame:
    """Successful ranked pages with ``n_ids``, the array length of the body (null if not an array)."""
    return ranked_pages(pages).select("puuid", "start", "fetched_at",
                                      json_array_length("body").cast("int").alias("n_ids"))


def exploded_id_pages(pages: DataFrame) -> DataFrame:
    """One row per listed ID of each ranked page: ``puuid, matchId, start, position, fetched_at``."""
    return listed_ids(pages)


def match_owners(pages: DataFrame, players: DataFrame) -> DataFrame:
    """Each match listed by tracked players with its ``owner`` and number of ``listers``."""
    listed = listed_ids(tracked_pages(pages, players))
    return assign_owner(listed.select("puuid", "matchId")).select("matchId", "owner", "listers")


def new_listed_pairs(pages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Distinct listed (puuid, matchId) pairs whose matchId is stored under no player."""
    listed = listed_ids(pages).select("puuid", "matchId").distinct()
    return unseen_ids(listed, stored_ids).select("puuid", "matchId")


def shared_match_ids(match_ids: DataFrame) -> DataFrame:
    """Matches with more than one work-list row: ``rows`` and distinct non-null ``owners``."""
    grouped = match_ids.filter(F.col("matchId").isNotNull()).groupBy("matchId").agg(
        F.count("*").alias("rows"), F.countDistinct("puuid").alias("owners"))
    return grouped.filter(F.col("rows") > 1)


def listing_coverage(players: DataFrame, pages: DataFrame, page_size: int = 100) -> DataFrame:
    """Per tracked player: ranked pages read, distinct IDs listed, whether the listing reached its
    end, and the status of the first failed page.

    The listing is complete when some successful page is empty and every page start below it
    (0, page_size, 2 * page_size, ...) has a successful page. Work is done on per-(puuid, start) summaries
    and per-player aggregates joined back, so a player with very many pages is combined map-side
    and never sorted in one task.
    """
    tracked = players.select("puuid").filter(F.col("puuid").isNotNull()).distinct()
    ranked = tracked_pages(pages.filter(F.col("queue").eqNullSafe(420) & F.col("type").eqNullSafe("ranked")),
                           players)
    ok = F.col("status").eqNullSafe(200)
    length = json_array_length("body")
    per_start = ranked.groupBy("puuid", "start").agg(
        F.count("*").alias("n_pages"),
        F.bool_or(ok).alias("has_ok"),
        F.bool_or(ok & (length == 0)).alias("has_empty"),
        F.min(F.when(~ok, F.struct("fetched_at", "status"))).alias("failed"))
    ends = per_start.groupBy("puuid").agg(F.min(F.when(F.col("has_empty"), F.col("start"))).alias("_end"))
    per_start = per_start.join(ends, "puuid")
    below = F.col("start") < F.col("_end")
    summary = per_start.groupBy("puuid").agg(
        F.sum("n_pages").alias("pages"),
        F.first("_end").alias("_end"),
        F.count_if(below & F.col("has_ok") & (F.col("start") >= 0) & (F.col("start") % page_size == 0)).alias("_ok_below"),
        F.min(F.when(F.col("failed").isNotNull(),
                     F.struct(F.col("start"), F.col("failed.fetched_at"), F.col("failed.status")))).alias("_first_fail"))
    complete = F.col("_end").isNotNull() & (F.col("_ok_below") == F.ceil(F.col("_end") / page_size))
    ids = (ranked.filter(ok & length.isNotNull())
           .select("puuid", F.explode(parse_id_page("body")).alias("matchId"))
           .filter(F.col("matchId").isNotNull())
           .groupBy("puuid").agg(F.countDistinct("matchId").alias("ids_listed")))
    out = tracked.join(summary, "puuid", "left").join(ids, "puuid", "left")
    return out.select(
        "puuid",
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("ids_listed"), F.lit(0)).cast("bigint").alias("ids_listed"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.col("_first_fail.status").alias("failed_status"))


# Reference SQL (DuckDB, tables as views) for the listing views above.

_RANKED = "status = 200 AND queue = 420 AND type = 'ranked'"
_STRING_ARRAY = ("coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN coalesce(list_bool_and("
                 "list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true) END, false)")
LISTED_SQL = f"""listed AS (
  SELECT puuid, matchId, start, CAST(position AS INTEGER) AS position, fetched_at FROM (
    SELECT puuid, start, fetched_at, unnest(json_extract_string(body, '$[*]')) AS matchId,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
    FROM id_page_response WHERE {_RANKED} AND {_STRING_ARRAY}) WHERE matchId IS NOT NULL)"""

RANKED_LISTING_PAGES_SQL = f"""
SELECT puuid, start, fetched_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END END AS n_ids
FROM id_page_response WHERE {_RANKED}"""

EXPLODE_ID_PAGES_SQL = f"WITH {LISTED_SQL} SELECT * FROM listed"

MATCH_OWNER_SQL = f"""WITH {LISTED_SQL}
SELECT matchId, min(puuid) AS owner, count(DISTINCT puuid) AS listers FROM listed
WHERE puuid IN (SELECT puuid FROM player) GROUP BY matchId"""

NEW_MATCH_IDS_SQL = f"""WITH {LISTED_SQL}
SELECT DISTINCT puuid, matchId FROM listed
WHERE matchId NOT IN (SELECT matchId FROM match_id WHERE matchId IS NOT NULL)"""

SHARED_MATCH_IDS_SQL = """
SELECT matchId, count(*) AS rows, count(DISTINCT puuid) AS owners FROM match_id
WHERE matchId IS NOT NULL GROUP BY matchId HAVING count(*) > 1"""

DISCOVER_MATCH_IDS_SQL = f"""WITH {LISTED_SQL}
SELECT min(puuid) AS puuid, matchId FROM listed
WHERE puuid IN (SELECT puuid FROM player) AND matchId NOT IN (SELECT matchId FROM match_id WHERE matchId IS NOT NULL)
GROUP BY matchId"""
