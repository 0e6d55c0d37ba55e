"""Player requests, stored players and account lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import player_key
from matchlake.functions.payloads import account_is_complete, parse_account
from matchlake.operators.incremental import new_player_requests, route_region


def player_identity_keys(requests: DataFrame) -> DataFrame:
    """The identity key of every request: ``request_id``, ``player_key``."""
    return requests.select("request_id", player_key("gameName", "tagLine").alias("player_key"))


def new_requests(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Requests whose name is not stored, one per key, from the earliest request of the key."""
    return new_player_requests(requests, players).select("player_key", "request_id", "gameName",
                                                         "tagLine")


def request_regions(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Each request with the routing region of its platform (``americas`` when unknown)."""
    return route_region(requests.select("request_id", "platform"), regions).select(
        "request_id", "platform", "region")


def parsed_accounts(account_responses: DataFrame) -> DataFrame:
    """Successful lookups as account rows with the service's spelling; repeats stay repeated."""
    account = parse_account("body")
    decoded = account_responses.select("request_id", "fetched_at", "status", account.alias("a"))
    ok = decoded.filter(F.col("status").eqNullSafe(200) & account_is_complete(F.col("a")))
    return ok.select("request_id", "fetched_at", "a.gameName", "a.tagLine", "a.puuid")


def tracked_players(players: DataFrame) -> DataFrame:
    """Distinct tracked accounts with ``name_count``, their number of distinct stored names."""
    names = players.filter(F.col("puuid").isNotNull()).select("puuid", "gameName", "tagLine").distinct()
    return names.groupBy("puuid").agg(F.count("*").alias("name_count"))


def player_renames(players: DataFrame) -> DataFrame:
    """Accounts stored under two or more names, with the sorted list of ``gameName#tagLine``.

    A name list is bounded by the number of names one account was stored under.
    """
    names = (players.filter(F.col("puuid").isNotNull())
             .select("puuid", F.concat_ws("#", "gameName", "tagLine").alias("name"), "gameName", "tagLine")
             .dropDuplicates(["puuid", "gameName", "tagLine"]))
    grouped = names.groupBy("puuid").agg(F.count("*").alias("_n"), F.collect_list("name").alias("names"))
    return grouped.filter(F.col("_n") >= 2).select("puuid", F.array_sort(F.array_distinct("names")).alias("names"))


def untracked_owners(match_ids: DataFrame, players: DataFrame) -> DataFrame:
    """Work-list owners that are not stored players (null reported as its own owner)."""
    known = players.select("puuid").filter(F.col("puuid").isNotNull())
    owners = match_ids.groupBy("puuid").agg(F.count("*").alias("match_ids"))
    return owners.join(known, "puuid", "left_anti")


def merged_players(players: DataFrame, account_responses: DataFrame) -> DataFrame:
    """One row per account: the name of its newest successful lookup, else a stored name.

    The newest lookup is the latest ``fetched_at`` (ties: smallest body). Both picks are ``min``
    aggregates over structs, combined map-side, so a hot account never gathers in one task.
    """
    account = parse_account("body")
    lookups = (account_responses
               .filter(F.col("status").eqNullSafe(200))
               .select(account.alias("a"), "fetched_at", "body")
               .filter(account_is_complete(F.col("a"))))
    newest = lookups.groupBy(F.col("a.puuid").alias("puuid")).agg(
        F.min(F.struct(F.negative(F.unix_micros("fetched_at")).alias("k"), F.col("body"),
                       F.col("a.gameName").alias("gameName"),
                       F.col("a.tagLine").alias("tagLine"))).alias("n"))
    newest = newest.select("puuid", F.lit(True).alias("_looked_up"),
                           F.col("n.gameName").alias("n_gameName"), F.col("n.tagLine").alias("n_tagLine"))
    stored = (players.filter(F.col("puuid").isNotNull()).groupBy("puuid")
              .agg(F.min(F.struct("gameName", "tagLine")).alias("s"))
              .select("puuid", F.col("s.gameName").alias("s_gameName"), F.col("s.tagLine").alias("s_tagLine")))
    merged = stored.join(newest, "puuid", "full_outer")
    looked_up = F.coalesce(F.col("_looked_up"), F.lit(False))
    return merged.select(
        "puuid",
        F.when(looked_up, F.col("n_gameName")).otherwise(F.col("s_gameName")).alias("gameName"),
        F.when(looked_up, F.col("n_tagLine")).otherwise(F.col("s_tagLine")).alias("tagLine"))


# Reference SQL (DuckDB, tables as views) for the player views above whose keys need no
# Unicode case mapping.

ROUTE_PLAYER_REGION_SQL = """
SELECT r.request_id, r.platform, coalesce(p.region, 'americas') AS region
FROM player_request r LEFT JOIN platform_region p ON lower(trim(r.platform)) = lower(trim(p.platform))"""

PARSE_ACCOUNT_RESPONSES_SQL = """
SELECT request_id, fetched_at, json_extract_string(body, '$.gameName') AS gameName,
       json_extract_string(body, '$.tagLine') AS tagLine, json_extract_string(body, '$.puuid') AS puuid
FROM account_response
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.puuid') IS NOT NULL AND json_extract_string(body, '$.gameName') IS NOT NULL
  AND json_extract_string(body, '$.tagLine') IS NOT NULL"""

TRACKED_PLAYERS_SQL = """
SELECT puuid, count(DISTINCT (gameName, tagLine)) AS name_count FROM player WHERE puuid IS NOT NULL GROUP BY puuid"""

PLAYER_RENAMES_SQL = """
SELECT puuid, list_sort(list(DISTINCT gameName || '#' || tagLine)) AS names FROM player
WHERE puuid IS NOT NULL GROUP BY puuid HAVING count(DISTINCT (gameName, tagLine)) >= 2"""

UNTRACKED_OWNERS_SQL = """
SELECT m.puuid, count(*) AS match_ids FROM match_id m
WHERE m.puuid IS NULL OR m.puuid NOT IN (SELECT puuid FROM player WHERE puuid IS NOT NULL) GROUP BY m.puuid"""
