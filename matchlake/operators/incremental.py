"""Set differences and attributions that decide what still has to be fetched or stored.

Everything here is a join or an aggregate on keys, planned by Catalyst as a hash or sort-merge
join. Adaptive execution broadcasts a side only when its measured size is under the broadcast
threshold, and splits the partition of a hot key (one account lists a large share of all matches)
into several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import player_key
from matchlake.functions.payloads import is_string_array, parse_id_page


def with_player_key(df: DataFrame, name: str = "player_key") -> DataFrame:
    """Add the case-insensitive identity key of ``gameName`` and ``tagLine``."""
    return df.withColumn(name, player_key("gameName", "tagLine"))


def stored_keys(players: DataFrame) -> DataFrame:
    """Distinct identity keys of stored players (one column ``player_key``)."""
    return (players.select(player_key("gameName", "tagLine").alias("player_key"))
            .filter(F.col("player_key").isNotNull()).distinct())


def new_player_requests(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Requests whose key is not stored, once per key, taken from the earliest request.

    The earliest request has the smallest ``requested_at``, ties the smallest ``request_id``. The
    pick is an aggregate (``min`` of a struct), so a key requested many times is combined on the
    map side rather than gathered into one task.
    """
    keyed = with_player_key(requests).filter(F.col("player_key").isNotNull())
    fresh = keyed.join(stored_keys(players), "player_key", "left_anti")
    first = fresh.groupBy("player_key").agg(
        F.min(F.struct("requested_at", "request_id", "gameName", "tagLine")).alias("r"))
    return first.select("player_key", F.col("r.request_id").alias("request_id"),
                        F.col("r.gameName").alias("gameName"), F.col("r.tagLine").alias("tagLine"))


def ranked_pages(pages: DataFrame, queue: int = 420, match_type: str = "ranked") -> DataFrame:
    """Listing pages that answered a ranked request successfully (null queue or type fails)."""
    return pages.filter(F.col("status").eqNullSafe(200) & F.col("queue").eqNullSafe(queue)
                        & F.col("type").eqNullSafe(match_type))


def listed_ids(pages: DataFrame) -> DataFrame:
    """One row per non-null element of each ranked page whose body is a JSON array of strings.

    Columns: ``puuid``, ``matchId``, ``start``, ``position`` (0-based), ``fetched_at``.
    """
    usable = ranked_pages(pages).filter(is_string_array("body"))
    exploded = usable.select("puuid", "start", "fetched_at",
                             F.posexplode(parse_id_page("body")).alias("position", "matchId"))
    return (exploded.filter(F.col("matchId").isNotNull())
            .select("puuid", "matchId", "start", F.col("position").cast("int"), "fetched_at"))


def tracked_pages(pages: DataFrame, players: DataFrame) -> DataFrame:
    """Pages of tracked players only (a semi join on ``puuid``, which never duplicates pages)."""
    # Repeated players change nothing in a semi join, and without an aggregate on the join key
    # adaptive execution can split the partition of a hot account.
    tracked = players.select("puuid").filter(F.col("puuid").isNotNull())
    return pages.join(tracked, "puuid", "left_semi")


def unseen_ids(listed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Listed rows whose ``matchId`` is stored under no player (exact, case-sensitive)."""
    stored = stored_ids.select("matchId").filter(F.col("matchId").isNotNull()).distinct()
    return listed.join(stored, "matchId", "left_anti")


def assign_owner(listed: DataFrame) -> DataFrame:
    """One row per listed ``matchId`` with ``owner``, the smallest listing puuid in binary order,
    and ``listers``, how many distinct puuids list it."""
    return listed.groupBy("matchId").agg(F.min("puuid").alias("owner"),
                                         F.countDistinct("puuid").alias("listers"))


def pending_pairs(match_ids: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored work-list rows with no fact of equal ``puuid`` and ``matchId``.

    Null equals null and comparison is case-sensitive. Repeated work-list rows stay repeated;
    repeats among the facts change nothing. Only the two key columns of the fact table are read.
    """
    done = facts.select(F.col("puuid").alias("_fp"), F.col("matchId").alias("_fm"))
    condition = (F.col("puuid").eqNullSafe(F.col("_fp"))) & (F.col("matchId").eqNullSafe(F.col("_fm")))
    return match_ids.select("puuid", "matchId").join(done, condition, "left_anti")


def route_region(requests: DataFrame, regions: DataFrame, default: str = "americas") -> DataFrame:
    """Attach each row's routing region from its ``platform``, ignoring case and surrounding
    white space; a missing or unknown platform routes to ``default``.

    The region table is a fixed list of platform codes, so it is broadcast.
    """
    def code(platform: str) -> Column:
        return F.lower(F.regexp_replace(platform, r"(?U)^\s+|\s+$", ""))

    lookup = regions.select(code("platform").alias("_platform_code"), "region")
    keyed = requests.withColumn("_platform_code", code("platform"))
    joined = keyed.join(F.broadcast(lookup), "_platform_code", "left")
    return joined.withColumn("region", F.coalesce("region", F.lit(default))).drop("_platform_code")
