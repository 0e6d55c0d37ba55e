"""Fetching the raw responses the three load stages consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.incremental import new_player_requests, pending_pairs
from matchlake.sources.http import ServiceClient, fetch_accounts, fetch_id_pages, fetch_matches
from matchlake.sources.store import Store


def fetch_raw_responses(spark: SparkSession, landing: Store, requests: DataFrame, players: DataFrame,
                        match_ids: DataFrame, facts: DataFrame, client: ServiceClient,
                        page_size: int = 100) -> DataFrame:
    """Fetch account lookups for new names, every tracked player's ranked listing pages, and the
    documents of pending matches; append each source's raw rows to its table in ``landing``.

    The three fetches run one after another, each writing its responses once, so the client's
    request budget is never shared by two running jobs and no response is fetched twice by a
    later action. Returns one summary row per response: ``source``, ``request_key``,
    ``status``, ``attempts``, ``fetched_at``.
    """
    accounts = fetch_accounts(new_player_requests(requests, players), client)
    landing.append(accounts, "account_response")
    pages = fetch_id_pages(players, client, page_size=page_size)
    landing.append(pages, "id_page_response")
    documents = fetch_matches(pending_pairs(match_ids, facts), client)
    landing.append(documents, "match_response")
    written_accounts = landing.scan(spark, "account_response").select(
        F.lit("account").alias("source"),
        F.upper(F.concat("gameName", F.lit("#"), "tagLine")).alias("request_key"),
        "status", "attempts", "fetched_at")
    written_pages = landing.scan(spark, "id_page_response").select(
        F.lit("ids").alias("source"), F.concat_ws("@", "puuid", F.col("start").cast("string")).alias("request_key"),
        "status", "attempts", "fetched_at")
    written_docs = landing.scan(spark, "match_response").select(
        F.lit("match").alias("source"), F.col("matchId").alias("request_key"), "status", "attempts", "fetched_at")
    return written_accounts.unionByName(written_pages).unionByName(written_docs)
