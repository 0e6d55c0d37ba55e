"""The three load stages of the store: register players, discover match IDs, load match facts.

Each stage reads the store's current state, decides what is new with anti joins before any
lookup, and appends to its own table. The rows a stage appends are first materialised with a
reliable checkpoint (in the shared ``spark.checkpoint.dir``), so the append, the returned rows and
the rejects all come from one snapshot and cannot be recomputed against the table they changed.
Rejected inputs go to the store's ``rejects`` table instead of stopping the stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.config import work_root
from matchlake.functions.keys import player_key
from matchlake.functions.payloads import account_is_complete, is_json_array, parse_account
from matchlake.operators.documents import choose_documents, fact_columns
from matchlake.operators.incremental import (
    listed_ids,
    new_player_requests,
    pending_pairs,
    tracked_pages,
    unseen_ids,
)
from matchlake.schemas import FACT_COLUMN_NAMES, REJECT_SCHEMA
from matchlake.sources.store import Store

REJECTS = "rejects"
REGISTRATIONS = "registrations"


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    work_root(spark)
    return df.checkpoint(eager=True)


def _append_nonempty(store: Store, df: DataFrame, name: str) -> int:
    """Append ``df`` (already materialised) when it has rows; return how many were appended.

    The rows are counted by the write itself, so the number is that of the rows that landed.
    """
    if df.isEmpty():
        return 0
    appended = Observation()
    store.append(df.observe(appended, F.count(F.lit(1)).alias("rows")), name)
    return appended.get["rows"]


def _append_rejects(spark: SparkSession, store: Store, rejects: DataFrame) -> None:
    """Append rejects that are not stored yet, so a rerun repeats none."""
    stored = store.scan_or_empty(spark, REJECTS, REJECT_SCHEMA)
    rejects = rejects.to(REJECT_SCHEMA).alias("new")
    same = F.lit(True)
    for name in REJECT_SCHEMA.fieldNames():
        same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}"))
    _append_nonempty(store, _materialise(spark, rejects.join(stored.alias("stored"), same, "left_anti")), REJECTS)


@dataclass(frozen=True)
class StageResult:
    """What a load stage produced (``rows``) and how many rows it appended to its table."""

    rows: DataFrame
    written: int


def latest_lookups(account_responses: DataFrame) -> DataFrame:
    """Per requested key, its latest account lookup (ties: smallest body) and whether it succeeded.

    The pick is a ``min`` aggregate over ``(-fetched_at, body)``, combined map-side.

    Columns: ``request_key``, ``status``, ``fetched_at``, ``ok``, ``gameName``, ``tagLine``,
    ``puuid`` (the last three from the body, as the service spells them).
    """
    keyed = account_responses.withColumn("request_key", player_key("gameName", "tagLine")).filter(
        F.col("request_key").isNotNull())
    pick = F.min(F.struct(F.negative(F.unix_micros("fetched_at")).alias("_order"), "body", "status",
                          "fetched_at"))
    latest = keyed.groupBy("request_key").agg(pick.alias("_l")).select(
        "request_key", "_l.status", "_l.body", "_l.fetched_at")
    account = parse_account("body")
    return latest.select(
        "request_key", "status", "fetched_at",
        (F.col("status").eqNullSafe(200) & account_is_complete(account)).alias("ok"),
        account["gameName"].alias("gameName"), account["tagLine"].alias("tagLine"),
        account["puuid"].alias("puuid"))


def registrations(requests: DataFrame, players: DataFrame, account_responses: DataFrame,
                  registered: DataFrame | None = None) -> DataFrame:
    """Outcome of every new identity key: its lookup, or a null lookup when none was made.

    Known names are removed before any lookup is consulted: keys of stored players, and keys
    an earlier run registered (``registered.request_key``), which matters for names typed
    differently from the service's spelling.
    """
    fresh = new_player_requests(requests, players).select(F.col("player_key").alias("request_key"))
    if registered is not None:
        fresh = fresh.join(registered.select("request_key").distinct(), "request_key", "left_anti")
    return fresh.join(latest_lookups(account_responses), "request_key", "left")


def register_players(spark: SparkSession, store: Store, requests: DataFrame,
                     account_responses: DataFrame) -> StageResult:
    """Register requested names not yet stored, as the service spells them.

    ``rows`` has one row per new key with a successful lookup: ``request_key``, ``gameName``,
    ``tagLine``, ``puuid``; each is appended to ``player`` and its key to ``registrations``. A
    name typed with stray spaces keeps a key that differs from the stored spelling, so the
    registrations log is what makes a second run append nothing. A failed or missing lookup
    writes one reject.
    """
    players = store.scan_or_empty(spark, "player")
    registered = store.scan_or_empty(spark, REGISTRATIONS)
    outcome = _materialise(spark, registrations(requests, players, account_responses, registered))
    added = outcome.filter(F.col("ok")).select("request_key", "gameName", "tagLine", "puuid")
    rejects = outcome.filter(~F.coalesce(F.col("ok"), F.lit(False))).select(
        F.lit("account").alias("stage"), "request_key", "status",
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
        "fetched_at")
    written = _append_nonempty(store, added.select("gameName", "tagLine", "puuid"), "player")
    _append_nonempty(store, added, REGISTRATIONS)
    _append_rejects(spark, store, rejects)
    return StageResult(added, written)


def discovered_ids(players: DataFrame, id_pages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """New match IDs of tracked players, one row per ``matchId`` owned by the smallest listing
    ``puuid``; IDs stored under any player are dropped."""
    listed = listed_ids(tracked_pages(id_pages, players))
    fresh = unseen_ids(listed.select("puuid", "matchId"), stored_ids)
    return fresh.groupBy("matchId").agg(F.min("puuid").alias("puuid")).select("puuid", "matchId")


def page_rejects(players: DataFrame, id_pages: DataFrame) -> DataFrame:
    """One reject per tracked player's listing page (``puuid@start``) that failed or is no JSON array."""
    failed = ~F.col("status").eqNullSafe(200)
    bad = tracked_pages(id_pages, players).filter(failed | ~is_json_array("body"))
    return bad.select(
        F.lit("ids").alias("stage"),
        F.concat_ws("@", F.col("puuid"), F.col("start").cast("string")).alias("request_key"),
        "status", F.when(failed, "status").otherwise("body").alias("reason"), "fetched_at", "puuid")


def discover_match_ids(spark: SparkSession, store: Store, id_pages: DataFrame,
                       n_batches: int = 1) -> StageResult:
    """Append newly listed ranked match IDs of every tracked player; return the appended rows.

    With ``n_batches > 1`` matches are split into hash batches of their ID, so each batch sees all
    players who list a match and owners do not depend on the number of batches; each batch is
    committed on its own and rereads ``match_id`` first, so a failure keeps earlier batches and a
    rerun resumes. Non-200 pages are recorded as rejects (``puuid@start``).
    """
    players = store.scan_or_empty(spark, "player")
    batches, written = [], 0
    for batch in range(n_batches):
        fresh = discovered_ids(players, id_pages, store.scan_or_empty(spark, "match_id"))
        new_rows = _materialise(spark, fresh.filter(F.pmod(F.xxhash64("matchId"), F.lit(n_batches)) == batch))
        written += _append_nonempty(store, new_rows, "match_id")
        batches.append(new_rows)
    _append_rejects(spark, store, page_rejects(players, id_pages))
    result = batches[0]
    for part in batches[1:]:
        result = result.unionByName(part)
    return StageResult(result, written)


def pair_outcomes(pending: DataFrame, match_responses: DataFrame) -> DataFrame:
    """Each pending pair with its match's document header and its own entries of that document.

    Responses are first restricted to pending match IDs, so only needed documents are chosen and
    parsed. Columns: ``puuid``, ``matchId``, ``has_doc``, ``doc`` (metadata and the header fields
    of ``info``), ``entries`` (participants whose puuid equals the pair's).
    """
    wanted = pending.select("matchId").filter(F.col("matchId").isNotNull()).distinct()
    docs = choose_documents(match_responses.join(wanted, "matchId", "left_semi"))
    joined = pending.join(docs, "matchId", "left")
    header = F.struct(
        F.col("doc.metadata").alias("metadata"),
        F.struct(F.col("doc.info.gameDuration").alias("gameDuration"),
                 F.col("doc.info.gameVersion").alias("gameVersion"),
                 F.col("doc.info.teams").alias("teams")).alias("info"))
    return joined.select(
        "puuid", "matchId", F.col("doc").isNotNull().alias("has_doc"), header.alias("doc"),
        F.filter(F.col("doc.info.participants"), lambda p: p["puuid"] == F.col("puuid")).alias("entries"))


def facts_from_outcomes(outcomes: DataFrame, match_id_from: str = "request") -> DataFrame:
    """Flatten pair outcomes into the 93 fact columns.

    ``match_id_from="request"`` stores the work-list ``matchId``, so a document whose own ID is
    spelled differently still completes its pair; ``"document"`` stores ``metadata.matchId``.
    """
    exploded = outcomes.select("matchId", "doc", F.explode("entries").alias("p"))
    match_id = F.col("matchId") if match_id_from == "request" else None
    return exploded.select(*fact_columns(F.col("doc"), F.col("p"), match_id))


def load_match_facts(spark: SparkSession, store: Store, match_responses: DataFrame,
                     match_id_from: str = "request", n_batches: int = 1) -> StageResult:
    """Append the fact rows of every pending (puuid, matchId) pair; return the appended rows.

    A pair with no usable document, or whose document lacks the player, writes a reject and
    stays pending. A second run appends nothing new for pairs that produced facts.

    With ``n_batches > 1`` the pending pairs are split into hash batches of their ``matchId``;
    each batch rereads the fact table, is committed on its own, and a failure keeps the batches
    committed before it, so a rerun resumes where the load stopped.
    """
    batches, written = [], 0
    for batch in range(n_batches):
        pending = pending_pairs(store.scan_or_empty(spark, "match_id"), store.scan_or_empty(spark, "match_fact"))
        if n_batches > 1:
            pending = pending.filter(F.pmod(F.xxhash64("matchId"), F.lit(n_batches)) == batch)
        # The pairs are used twice; finding them reads the keys of the whole work list and fact table.
        outcomes = _materialise(spark, pair_outcomes(_materialise(spark, pending), match_responses))
        facts = facts_from_outcomes(outcomes, match_id_from).select(*FACT_COLUMN_NAMES)
        unresolved = outcomes.filter(~F.col("has_doc") | (F.size(F.coalesce("entries", F.array())) == 0))
        last = match_responses.groupBy("matchId").agg(F.max(F.struct("fetched_at", "status")).alias("last"))
        rejects = unresolved.join(last, "matchId", "left").select(
            F.lit("match").alias("stage"), F.col("matchId").alias("request_key"), F.col("last.status").alias("status"),
            F.when(F.col("has_doc"), F.lit("missing_participant")).otherwise(F.lit("no_document")).alias("reason"),
            F.col("last.fetched_at").alias("fetched_at"), "puuid")
        written += _append_nonempty(store, facts, "match_fact")
        _append_rejects(spark, store, rejects)
        batches.append(facts)
    result = batches[0]
    for part in batches[1:]:
        result = result.unionByName(part)
    return StageResult(result, written)


@dataclass(frozen=True)
class RawResponses:
    """The three raw response tables the load stages consume."""

    account: DataFrame
    id_pages: DataFrame
    matches: DataFrame


def refresh_store(spark: SparkSession, store: Store, requests: DataFrame,
                  responses: RawResponses) -> DataFrame:
    """Run players, then match IDs, then match facts, each after the previous commit.

    Returns one row per stage with ``written_rows``. A failing stage leaves earlier stages'
    appends committed; rerunning the whole job then appends nothing for finished work.
    """
    counts = [("players", register_players(spark, store, requests, responses.account).written)]
    counts.append(("match_ids", discover_match_ids(spark, store, responses.id_pages).written))
    counts.append(("matches", load_match_facts(spark, store, responses.matches).written))
    return spark.createDataFrame(counts, "stage STRING, written_rows BIGINT")
