"""Views over the raw match documents: validation, flattening, team outcomes, runes, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.keys import patch_version
from matchlake.functions.payloads import is_json_object, parse_match
from matchlake.operators.documents import (
    choose_documents,
    earliest_usable,
    usable_responses,
    facts_for_all_participants,
    facts_for_pairs,
    feat_columns,
    objective_columns,
    rune_columns,
    team_index,
    team_of,
)
from matchlake.operators.incremental import pending_pairs
from matchlake.plans.ingest import pair_outcomes

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _length_or_zero(array_col):
    return F.when(array_col.isNull(), F.lit(0)).otherwise(F.size(array_col)).cast("int")


def utc_day_of_millis(millis) -> F.Column:
    """UTC calendar day of an epoch-milliseconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).cast("int"))


def match_document_checks(responses: DataFrame) -> DataFrame:
    """Every raw match response with whether it is usable, why not, and its document's shape."""
    usable = F.col("status").eqNullSafe(200) & is_json_object("body")
    checked = responses.select("matchId", "fetched_at", "status", usable.alias("usable"),
                               F.when(usable, parse_match("body")).alias("doc"))
    return checked.select(
        "matchId", "fetched_at", "status", "usable",
        F.when(F.col("usable"), F.lit(None)).when(~F.col("status").eqNullSafe(200), F.lit("status"))
        .otherwise(F.lit("body")).alias("reason"),
        F.col("doc.metadata.matchId").alias("doc_match_id"),
        F.when(F.col("usable"), F.col("doc.metadata.matchId").eqNullSafe(F.col("matchId"))).alias("id_matches"),
        F.when(F.col("usable"), _length_or_zero(F.col("doc.info.participants"))).alias("n_participants"),
        F.when(F.col("usable"), _length_or_zero(F.col("doc.info.teams"))).alias("n_teams"),
        F.timestamp_millis(F.col("doc.info.gameCreation")).alias("game_creation"))


def missing_participants(match_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored pairs whose chosen document has no entry with the pair's puuid."""
    pairs = match_ids.select("puuid", "matchId").distinct()
    docs = choose_documents(responses).select("matchId", F.col("doc.info.participants").alias("parts"))
    joined = pairs.join(docs, "matchId")
    present = F.coalesce(F.exists("parts", lambda p: p["puuid"] == F.col("puuid")), F.lit(False))
    return joined.filter(~present).select("puuid", "matchId",
                                          _length_or_zero(F.col("parts")).alias("n_participants"))


def _entries(documents: DataFrame) -> DataFrame:
    return documents.select("matchId", "doc", F.explode("doc.info.participants").alias("p"))


def team_outcomes(responses: DataFrame) -> DataFrame:
    """Every participant entry with its team's feats and objectives, defaults applied."""
    entries = _entries(choose_documents(responses))
    team = team_of(F.col("doc"), F.col("p"))
    named = feat_columns(team) + objective_columns(team)
    return entries.select("matchId", F.col("p.puuid").alias("puuid"), F.col("p.teamId").alias("teamId"),
                          team_index(F.col("p")).alias("team_index"),
                          *[column.alias(name) for name, column in named])


def rune_pages(responses: DataFrame) -> DataFrame:
    """Every participant entry's rune page as eleven positional columns."""
    entries = _entries(choose_documents(responses))
    return entries.select("matchId", F.col("p.puuid").alias("puuid"),
                          *[column.alias(name) for name, column in rune_columns(F.col("p"))])


def patch_versions(responses: DataFrame) -> DataFrame:
    """Each document's full game version and its two-part patch."""
    docs = choose_documents(responses)
    version = F.col("doc.info.gameVersion")
    return docs.select("matchId", version.alias("game_version"), patch_version(version).alias("patch"))


def champion_ban_rates(responses: DataFrame) -> DataFrame:
    """In how many of a patch's fetched games each champion was banned, by either team or both."""
    info = F.from_json("body", "info STRUCT<gameVersion: STRING, teams: ARRAY<STRUCT<bans: ARRAY<STRUCT<championId: BIGINT>>>>>")["info"]
    docs = earliest_usable(responses).select(info.alias("info")).where("info.gameVersion is not null")
    bans = F.flatten(F.transform("info.teams", lambda t: F.coalesce(F.transform(t["bans"], lambda b: b["championId"]), F.array().cast("array<bigint>"))))
    docs = docs.select(patch_version("info.gameVersion").alias("patch"),
                       F.array_distinct(F.filter(bans, lambda c: c > 0)).alias("banned"))
    # A zero stands for the game itself, so games and bans are counted in one pass.
    counts = docs.select("patch", F.explode(F.concat(F.array(F.lit(0).cast("bigint")), F.coalesce("banned", F.array().cast("array<bigint>")))).alias("champion_id"))
    counts = counts.groupBy("patch", "champion_id").agg(F.count("*").alias("bans"))
    games = F.max(F.when(F.col("champion_id") == 0, F.col("bans"))).over(Window.partitionBy("patch"))
    return counts.withColumn("patch_games", games).where("champion_id > 0").select(
        "patch", "champion_id", "bans", "patch_games", (F.col("bans") / F.col("patch_games")).cast("double").alias("ban_rate"))


def all_participant_facts(responses: DataFrame) -> DataFrame:
    """Fact rows for every participant of every document, keyed by the requested matchId."""
    return facts_for_all_participants(choose_documents(responses))


def attributed_facts(match_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Fact rows of every stored (puuid, matchId) pair with a document, whether or not loaded."""
    pairs = match_ids.select("puuid", "matchId").filter(F.col("matchId").isNotNull()).distinct()
    docs = choose_documents(responses.join(pairs.select("matchId").distinct(), "matchId", "left_semi"))
    return facts_for_pairs(pairs, docs)


def late_documents(responses: DataFrame, threshold_hours: float = 168.0) -> DataFrame:
    """Chosen documents fetched more than ``threshold_hours`` after their game ended."""
    docs = choose_documents(responses)
    end_ms = F.col("doc.info.gameEndTimestamp")
    delay = (F.unix_micros("fetched_at") / F.lit(1000.0) - end_ms) / F.lit(float(MS_PER_HOUR))
    timed = docs.filter(end_ms.isNotNull()).select(
        "matchId", F.timestamp_millis(end_ms).alias("game_end"), "fetched_at", delay.alias("delay_hours"))
    return timed.filter(F.col("delay_hours") > threshold_hours)


def creation_days(responses: DataFrame) -> DataFrame:
    """Per requested matchId, the earliest UTC day of ``gameCreation`` over its usable rows."""
    creation = F.from_json("body", "info STRUCT<gameCreation: BIGINT>")["info"]["gameCreation"]
    usable = usable_responses(responses)
    days = usable.select("matchId", utc_day_of_millis(creation).alias("day")).filter(F.col("day").isNotNull())
    return days.groupBy("matchId").agg(F.min("day").alias("day"))


def daily_match_counts(responses: DataFrame) -> DataFrame:
    """Distinct matches per UTC day of game creation, each match on its earliest day."""
    return creation_days(responses).groupBy("day").agg(F.count("*").alias("matches"))


def load_summary(match_ids: DataFrame, facts: DataFrame, responses: DataFrame) -> DataFrame:
    """One row describing a match load before it runs: pending pairs, fetched and usable match
    IDs among them, fact rows it would append, and pairs it would leave without a fact."""
    pending = pending_pairs(match_ids, facts)
    outcomes = pair_outcomes(pending, responses)
    fetched = responses.select("matchId").distinct().withColumn("_fetched", F.lit(True))
    rows = outcomes.join(fetched, "matchId", "left").select(
        "matchId", "has_doc", F.coalesce("_fetched", F.lit(False)).alias("fetched"),
        _length_or_zero(F.col("entries")).alias("n_facts"))
    return rows.agg(
        F.count("*").alias("pending_pairs"),
        F.count_distinct(F.when(F.col("fetched"), F.col("matchId"))).alias("fetched_ids"),
        F.count_distinct(F.when(F.col("has_doc"), F.col("matchId"))).alias("usable_ids"),
        F.coalesce(F.sum("n_facts"), F.lit(0)).cast("bigint").alias("facts"),
        F.count_if(F.col("n_facts") == 0).alias("unresolved_pairs"))


# Reference SQL (DuckDB, tables as views) for the document views above.

_USABLE = "(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))"
DOCUMENTS_SQL = f"""docs AS (
  SELECT matchId, fetched_at, body FROM (
    SELECT matchId, fetched_at, body, row_number() OVER (PARTITION BY matchId ORDER BY fetched_at, body) AS rn
    FROM match_response WHERE {_USABLE}) WHERE rn = 1)"""

DAILY_MATCH_COUNTS_SQL = f"""WITH c AS (
  SELECT matchId, CASE WHEN {_USABLE} THEN
           TRY_CAST(json_extract_string(body, '$.info.gameCreation') AS BIGINT) END AS created
  FROM match_response),
d AS (
  SELECT matchId, min(DATE '1970-01-01' + CAST(floor(created / 86400000) AS INTEGER)) AS day
  FROM c WHERE created IS NOT NULL GROUP BY matchId)
SELECT day, count(*) AS matches FROM d GROUP BY day"""

PATCH_VERSIONS_SQL = f"""WITH {DOCUMENTS_SQL}, v AS (
  SELECT matchId, json_extract_string(body, '$.info.gameVersion') AS game_version FROM docs)
SELECT matchId, game_version,
       CASE WHEN length(game_version) - length(replace(game_version, '.', '')) < 2 THEN game_version
            ELSE split_part(game_version, '.', 1) || '.' || split_part(game_version, '.', 2) END AS patch
FROM v"""

LATE_DOCUMENTS_SQL = f"""WITH {DOCUMENTS_SQL}, t AS (
  SELECT matchId, fetched_at, TRY_CAST(json_extract_string(body, '$.info.gameEndTimestamp') AS BIGINT) AS end_ms
  FROM docs)
SELECT matchId, make_timestamp(end_ms * 1000) AS game_end, fetched_at,
       (epoch_us(fetched_at) / 1000.0 - end_ms) / 3600000.0 AS delay_hours
FROM t WHERE end_ms IS NOT NULL AND (epoch_us(fetched_at) / 1000.0 - end_ms) / 3600000.0 > 168"""

MISSING_PARTICIPANTS_SQL = f"""WITH {DOCUMENTS_SQL}, p AS (
  SELECT DISTINCT puuid, matchId FROM match_id),
parts AS (
  SELECT matchId, coalesce(json_array_length(body, '$.info.participants'), 0) AS n,
         json_extract_string(body, '$.info.participants[*].puuid') AS ids FROM docs)
SELECT p.puuid, p.matchId, CAST(parts.n AS INTEGER) AS n_participants FROM p JOIN parts USING (matchId)
WHERE p.puuid IS NULL OR NOT coalesce(list_contains(parts.ids, p.puuid), false)"""

PARSE_MATCH_DOCUMENTS_SQL = f"""
SELECT matchId, fetched_at, status, ({_USABLE}) IS TRUE AS usable,
       CASE WHEN {_USABLE} THEN json_extract_string(body, '$.metadata.matchId') END AS doc_match_id,
       CASE WHEN {_USABLE} THEN json_extract_string(body, '$.metadata.matchId') IS NOT DISTINCT FROM matchId END AS id_matches,
       CASE WHEN {_USABLE} THEN CAST(coalesce(json_array_length(body, '$.info.participants'), 0) AS INTEGER) END AS n_participants,
       CASE WHEN {_USABLE} THEN CAST(coalesce(json_array_length(body, '$.info.teams'), 0) AS INTEGER) END AS n_teams,
       CASE WHEN {_USABLE} THEN make_timestamp(TRY_CAST(json_extract_string(body, '$.info.gameCreation') AS BIGINT) * 1000) END AS game_creation
FROM match_response"""

LOAD_SUMMARY_SQL = f"""WITH {DOCUMENTS_SQL}, pending AS (
  SELECT m.puuid, m.matchId FROM match_id m WHERE NOT EXISTS (
    SELECT 1 FROM match_fact f WHERE f.puuid IS NOT DISTINCT FROM m.puuid AND f.matchId IS NOT DISTINCT FROM m.matchId)),
o AS (
  SELECT p.matchId, d.matchId IS NOT NULL AS has_doc,
         p.matchId IN (SELECT matchId FROM match_response) AS fetched,
         coalesce(len(list_filter(json_extract_string(d.body, '$.info.participants[*].puuid'), lambda x: x = p.puuid)), 0) AS n
  FROM pending p LEFT JOIN docs d USING (matchId))
SELECT count(*) AS pending_pairs, count(DISTINCT matchId) FILTER (WHERE fetched) AS fetched_ids,
       count(DISTINCT matchId) FILTER (WHERE has_doc) AS usable_ids, coalesce(sum(n), 0)::BIGINT AS facts,
       count(*) FILTER (WHERE n = 0) AS unresolved_pairs FROM o"""
