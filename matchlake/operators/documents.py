"""Choosing one match document per match and flattening it into fact rows.

A match may have been fetched several times, or have failed before it succeeded. The document of
a match is its earliest-fetched response with status 200 whose body is a JSON object; equal fetch
times are broken by the smaller body. The validity check runs where the rows are read, the pick
is an aggregate combined map-side, and only the chosen body of each match is parsed in full,
after the one shuffle by ``matchId``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import patch_version
from matchlake.functions.payloads import is_json_object, parse_match
from matchlake.schemas import (
    FACT_COLUMN_NAMES,
    FACT_SCHEMA,
    FEAT_COLUMNS,
    FLOAT_ENCODED_FIELDS,
    OBJECTIVE_COLUMNS,
    PARTICIPANT_FIELDS,
    RUNE_COLUMNS,
)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that carry a document: status exactly 200 and a JSON object body."""
    return responses.filter(F.col("status").eqNullSafe(200) & is_json_object("body"))


def earliest_usable(responses: DataFrame) -> DataFrame:
    """Per requested ``matchId``, its earliest usable response (ties: smallest body).

    The pick is ``min`` over ``(fetched_at, body)``, an aggregate: every map task keeps only its
    current earliest row per match before the shuffle, so a match fetched many times, or a key
    holding a large share of all rows, never gathers its rows in one task.
    Columns: ``matchId``, ``fetched_at``, ``body``.
    """
    usable = usable_responses(responses.select("matchId", "status", "body", "fetched_at"))
    first = usable.groupBy("matchId").agg(F.min(F.struct("fetched_at", "body")).alias("_first"))
    return first.select("matchId", F.col("_first.fetched_at").alias("fetched_at"),
                        F.col("_first.body").alias("body"))


def choose_documents(responses: DataFrame) -> DataFrame:
    """One row per requested ``matchId``: its earliest usable response, with ``doc`` parsed.

    Output columns: ``matchId`` (as requested), ``fetched_at``, ``doc``.
    """
    return earliest_usable(responses).select("matchId", "fetched_at", parse_match("body").alias("doc"))


def team_index(participant: Column) -> Column:
    """Position of the participant's team in ``info.teams``: 1 for team 200, otherwise 0."""
    return F.when(participant["teamId"] == 200, F.lit(1)).otherwise(F.lit(0))


def team_of(doc: Column, participant: Column) -> Column:
    """The participant's team by position in ``info.teams``; its own ``teamId`` is not read."""
    return F.get(doc["info"]["teams"], team_index(participant))


def feat_columns(team: Column) -> list[tuple[str, Column]]:
    """Team feats; all three are -1 when the team or its feats are absent."""
    missing = team.isNull() | team["feats"].isNull()
    return [(name, F.when(missing, F.lit(-1).cast("bigint"))
             .otherwise(team["feats"][key]["featState"])) for name, key in FEAT_COLUMNS]


def objective_columns(team: Column) -> list[tuple[str, Column]]:
    """Team objective kills; all eight are 0 when the atakhan count is absent or null."""
    missing = team["objectives"]["atakhan"]["kills"].isNull()
    return [(name, F.when(missing, F.lit(0).cast("bigint"))
             .otherwise(team["objectives"][key]["kills"])) for name, key in OBJECTIVE_COLUMNS]


def rune_columns(participant: Column) -> list[tuple[str, Column]]:
    """Eleven positional rune columns; anything absent, including a short array, is null."""
    perks = participant["perks"]
    out = []
    for name, style, selection in RUNE_COLUMNS:
        if style is None:
            value = perks["statPerks"][selection]
        else:
            chosen = F.get(perks["styles"], style)
            value = chosen["style"] if selection is None else F.get(chosen["selections"], selection)["perk"]
        out.append((name, value))
    return out


def fact_columns(doc: Column, participant: Column, match_id: Column | None = None) -> list[Column]:
    """The 93 fact columns of one participant of one document, in stored order.

    ``matchId`` is the document's own ``metadata.matchId`` unless ``match_id`` is given.
    """
    team = team_of(doc, participant)
    by_name: dict[str, Column] = {
        "matchId": doc["metadata"]["matchId"] if match_id is None else match_id,
        "gameDuration": doc["info"]["gameDuration"],
        "gameVersion": patch_version(doc["info"]["gameVersion"]),
    }
    for name, _ in PARTICIPANT_FIELDS:
        value = participant[name]
        if name in FLOAT_ENCODED_FIELDS:
            value = value.cast("bigint")
        by_name[name] = value
    by_name.update(rune_columns(participant) + feat_columns(team) + objective_columns(team))
    types = {f.name: f.dataType for f in FACT_SCHEMA.fields}
    return [by_name[name].cast(types[name]).alias(name) for name in FACT_COLUMN_NAMES]


def facts_for_pairs(pairs: DataFrame, documents: DataFrame, requested_id: bool = True) -> DataFrame:
    """Fact rows of stored pairs: each (puuid, matchId) row flattens the entries of its match's
    document whose ``puuid`` equals the pair's (case-sensitive). No entry gives no row, two give two,
    and a pair repeated n times yields its rows n times.

    The participant array is filtered before it is exploded, so only the tracked entry is
    flattened. ``requested_id`` stores the work-list ``matchId`` rather than the document's own.
    """
    joined = pairs.select("puuid", "matchId").join(documents.select("matchId", "doc"), "matchId")
    selected = joined.select(
        "matchId", "doc",
        F.explode(F.filter(F.col("doc.info.participants"),
                           lambda p: p["puuid"] == F.col("puuid"))).alias("p"))
    match_id = F.col("matchId") if requested_id else None
    return selected.select(*fact_columns(F.col("doc"), F.col("p"), match_id))


def facts_for_all_participants(documents: DataFrame, requested_id: bool = True) -> DataFrame:
    """Fact rows for every participant entry of every document, tracked or not."""
    exploded = documents.select("matchId", "doc", F.explode(F.col("doc.info.participants")).alias("p"))
    match_id = F.col("matchId") if requested_id else None
    return exploded.select(*fact_columns(F.col("doc"), F.col("p"), match_id))
