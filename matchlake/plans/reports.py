"""Operational reports over the store and the raw response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.keys import path_segment, player_key
from matchlake.functions.payloads import is_json_array, is_json_object
from matchlake.operators.incremental import new_player_requests, pending_pairs
from matchlake.sources.store import STORE_TABLES, Store


def inspect_store(spark: SparkSession, store: Store, preview_rows: int = 20,
                  show_preview: bool = True) -> DataFrame:
    """Whether each store table exists and how many rows it holds, with an untruncated preview.

    A missing table is reported as missing (``row_count`` null) and does not stop the others; a
    table that exists but cannot be read raises.
    """
    rows = []
    for name in STORE_TABLES:
        if not store.exists(spark, name):
            rows.append((name, False, None))
            continue
        df = store.scan_or_empty(spark, name)
        if show_preview:
            df.show(preview_rows, truncate=False)
        rows.append((name, True, df.count()))
    return spark.createDataFrame(rows, "table_name STRING, table_exists BOOLEAN, row_count BIGINT")


def response_rejects(account: DataFrame, id_pages: DataFrame, matches: DataFrame) -> DataFrame:
    """Every raw response that cannot be used, with ``stage``, ``request_key``, ``status`` and
    ``reason`` (``status`` when not 200, else ``body`` when the body has the wrong shape)."""
    def rejected(df: DataFrame, stage: str, key, shape_ok) -> DataFrame:
        ok_status = F.col("status").eqNullSafe(200)
        reason = F.when(~ok_status, F.lit("status")).when(~shape_ok, F.lit("body"))
        return (df.select(F.lit(stage).alias("stage"), key.alias("request_key"), "status",
                          reason.alias("reason"), "fetched_at")
                .filter(F.col("reason").isNotNull()))

    return (rejected(account, "account", player_key("gameName", "tagLine"), is_json_object("body"))
            .unionByName(rejected(id_pages, "ids",
                                  F.concat_ws("@", F.col("puuid"), F.col("start").cast("string")),
                                  is_json_array("body")))
            .unionByName(rejected(matches, "match", F.col("matchId"), is_json_object("body"))))


def reject_summary(account: DataFrame, id_pages: DataFrame, matches: DataFrame) -> DataFrame:
    """Rejected responses per source, reason and UTC day of fetch, beside all responses of that day."""
    def by_day(df: DataFrame, source: str, shape_ok) -> DataFrame:
        ok_status = F.col("status").eqNullSafe(200)
        # Days since the epoch, so that the session's time zone does not matter.
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
        return df.groupBy(day.alias("day")).agg(
            F.count("*").alias("responses"), F.count_if(~ok_status).alias("status"), F.count_if(ok_status & ~shape_ok).alias("body")
        ).select(F.lit(source).alias("source"), "*")

    days = (by_day(account, "account", is_json_object("body")).unionByName(by_day(id_pages, "ids", is_json_array("body")))
            .unionByName(by_day(matches, "match", is_json_object("body"))))
    reasons = F.array(*(F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejects")) for r in ("status", "body")))
    return days.select("source", "day", "responses", F.inline(reasons)).where("rejects > 0").select(
        "source", "reason", "day", "rejects", "responses")


def fetch_attempt_stats(account: DataFrame, id_pages: DataFrame, matches: DataFrame) -> DataFrame:
    """Per source and status: responses, total attempts and responses that needed retries."""
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "status", "attempts")

    union = tagged(account, "account").unionByName(tagged(id_pages, "ids")).unionByName(tagged(matches, "match"))
    return union.groupBy("source", "status").agg(
        F.count("*").alias("responses"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried"))


def fetch_requests(requests: DataFrame, players: DataFrame, match_ids: DataFrame, facts: DataFrame,
                   queue: int = 420, match_type: str = "ranked", page_size: int = 100) -> DataFrame:
    """The request paths the loaders call next: ``kind``, ``request_key``, ``path``.

    Account lookups for new names (from each key's earliest request, as typed), the first
    listing page of every tracked player, and one document request per pending match.
    """
    accounts = new_player_requests(requests, players).select(
        F.lit("account").alias("kind"), F.col("player_key").alias("request_key"),
        F.concat(F.lit("/riot/account/v1/accounts/by-riot-id/"), path_segment("gameName"), F.lit("/"),
                 path_segment("tagLine")).alias("path"))
    listings = players.select("puuid").filter(F.col("puuid").isNotNull()).distinct().select(
        F.lit("ids").alias("kind"), F.col("puuid").alias("request_key"),
        F.concat(F.lit("/lol/match/v5/matches/by-puuid/"), path_segment("puuid"),
                 F.lit(f"/ids?queue={queue}&type={match_type}&start=0&count={page_size}")).alias("path"))
    pending = pending_pairs(match_ids, facts).select("matchId").filter(F.col("matchId").isNotNull()).distinct()
    documents = pending.select(F.lit("match").alias("kind"), F.col("matchId").alias("request_key"),
                               F.concat(F.lit("/lol/match/v5/matches/"), path_segment("matchId")).alias("path"))
    return accounts.unionByName(listings).unionByName(documents)


def pending_by_player(match_ids: DataFrame, facts: DataFrame) -> DataFrame:
    """Per owner with pending work: ``pending`` rows still lacking a fact and all ``stored`` rows."""
    done = (facts.select(F.col("puuid").alias("_fp"), F.col("matchId").alias("_fm")).distinct()
            .withColumn("_done", F.lit(True)))
    condition = F.col("puuid").eqNullSafe(F.col("_fp")) & F.col("matchId").eqNullSafe(F.col("_fm"))
    marked = match_ids.select("puuid", "matchId").join(done, condition, "left")
    grouped = marked.groupBy("puuid").agg(F.count_if(F.col("_done").isNull()).alias("pending"),
                                          F.count("*").alias("stored"))
    return grouped.filter(F.col("pending") > 0)


def orphan_match_facts(facts: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Fact pairs with no work-list row of equal puuid and matchId, with their ``fact_rows``."""
    listed = match_ids.select(F.col("puuid").alias("_lp"), F.col("matchId").alias("_lm"))
    condition = F.col("puuid").eqNullSafe(F.col("_lp")) & F.col("matchId").eqNullSafe(F.col("_lm"))
    orphans = facts.select("puuid", "matchId").join(listed, condition, "left_anti")
    return orphans.groupBy("puuid", "matchId").agg(F.count("*").alias("fact_rows"))


# Reference SQL (DuckDB, tables as views) for the reports above.

FETCH_ATTEMPT_STATS_SQL = """WITH u AS (
  SELECT 'account' AS source, status, attempts FROM account_response
  UNION ALL SELECT 'ids', status, attempts FROM id_page_response
  UNION ALL SELECT 'match', status, attempts FROM match_response)
SELECT source, status, count(*) AS responses, coalesce(sum(attempts), 0)::BIGINT AS attempts,
       count(*) FILTER (WHERE attempts > 1) AS retried FROM u GROUP BY source, status"""

PENDING_MATCHES_SQL = """
SELECT m.puuid, m.matchId FROM match_id m
WHERE NOT EXISTS (SELECT 1 FROM match_fact f
                  WHERE f.puuid IS NOT DISTINCT FROM m.puuid AND f.matchId IS NOT DISTINCT FROM m.matchId)"""

PENDING_BY_PLAYER_SQL = """WITH m AS (
  SELECT puuid, NOT EXISTS (SELECT 1 FROM match_fact f WHERE f.puuid IS NOT DISTINCT FROM match_id.puuid
                            AND f.matchId IS NOT DISTINCT FROM match_id.matchId) AS pending
  FROM match_id)
SELECT puuid, count(*) FILTER (WHERE pending) AS pending, count(*) AS stored FROM m
GROUP BY puuid HAVING count(*) FILTER (WHERE pending) > 0"""

ORPHAN_MATCH_FACTS_SQL = """
SELECT puuid, matchId, count(*) AS fact_rows FROM match_fact f
WHERE NOT EXISTS (SELECT 1 FROM match_id m WHERE f.puuid IS NOT DISTINCT FROM m.puuid
                  AND f.matchId IS NOT DISTINCT FROM m.matchId)
GROUP BY puuid, matchId"""
