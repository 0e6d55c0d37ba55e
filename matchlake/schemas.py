"""Declared schemas of the store tables, the raw response tables and the JSON payloads.

Every table is read and written with a fixed schema so that column order and types never
depend on what a batch happened to contain.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 93 columns of the match fact table, in stored order, with their types.
# Groups: match header and identity (6), participant statistics (44), runes (11),
# participant statistics (21), team feats (3), team objectives (8).
FACT_COLUMNS: list[tuple[str, str]] = [
    ("matchId", "string"), ("puuid", "string"), ("riotIdGameName", "string"),
    ("riotIdTagline", "string"), ("gameDuration", "bigint"), ("gameVersion", "string"),
    ("assists", "bigint"), ("baronKills", "bigint"), ("champLevel", "bigint"),
    ("championName", "string"), ("damageDealtToBuildings", "bigint"),
    ("damageDealtToObjectives", "bigint"), ("damageSelfMitigated", "bigint"),
    ("deaths", "bigint"), ("detectorWardsPlaced", "bigint"), ("dragonKills", "bigint"),
    ("firstBloodAssist", "boolean"), ("firstBloodKill", "boolean"),
    ("firstTowerAssist", "boolean"), ("firstTowerKill", "boolean"),
    ("gameEndedInEarlySurrender", "boolean"), ("gameEndedInSurrender", "boolean"),
    ("goldEarned", "bigint"), ("goldSpent", "bigint"), ("individualPosition", "string"),
    ("inhibitorKills", "bigint"), ("inhibitorTakedowns", "bigint"), ("inhibitorsLost", "bigint"),
    ("item0", "bigint"), ("item1", "bigint"), ("item2", "bigint"), ("item3", "bigint"),
    ("item4", "bigint"), ("item5", "bigint"), ("item6", "bigint"), ("itemsPurchased", "bigint"),
    ("killingSprees", "bigint"), ("kills", "bigint"), ("lane", "string"),
    ("largestKillingSpree", "bigint"), ("largestMultiKill", "bigint"),
    ("longestTimeSpentLiving", "bigint"), ("magicDamageDealtToChampions", "bigint"),
    ("magicDamageTaken", "bigint"), ("neutralMinionsKilled", "bigint"), ("nexusKills", "bigint"),
    ("nexusLost", "bigint"), ("nexusTakedowns", "bigint"), ("objectivesStolen", "bigint"),
    ("objectivesStolenAssists", "bigint"),
    ("runeStatOffense", "bigint"), ("runeStatFlex", "bigint"), ("runeStatDefense", "bigint"),
    ("runeStylePrimary", "bigint"), ("runeStylePrimaryFirst", "bigint"),
    ("runeStylePrimarySecond", "bigint"), ("runeStylePrimaryThird", "bigint"),
    ("runeStylePrimaryFourth", "bigint"), ("runeStyleSecondary", "bigint"),
    ("runeStyleSecondaryFirst", "bigint"), ("runeStyleSecondarySecond", "bigint"),
    ("physicalDamageDealtToChampions", "bigint"), ("physicalDamageTaken", "bigint"),
    ("summoner1Id", "bigint"), ("summoner2Id", "bigint"), ("teamId", "bigint"),
    ("teamPosition", "string"), ("totalDamageDealtToChampions", "bigint"),
    ("totalDamageShieldedOnTeammates", "bigint"), ("totalDamageTaken", "bigint"),
    ("totalHeal", "bigint"), ("totalHealsOnTeammates", "bigint"), ("totalMinionsKilled", "bigint"),
    ("trueDamageDealtToChampions", "bigint"), ("turretKills", "bigint"),
    ("turretTakedowns", "bigint"), ("turretsLost", "bigint"), ("visionScore", "bigint"),
    ("visionWardsBoughtInGame", "bigint"), ("wardsKilled", "bigint"), ("wardsPlaced", "bigint"),
    ("win", "boolean"),
    ("featEpicMonsterKill", "bigint"), ("featFirstBlood", "bigint"), ("featFirstTurret", "bigint"),
    ("teamAtakhanKills", "bigint"), ("teamBaronKills", "bigint"), ("teamChampionKills", "bigint"),
    ("teamDragonKills", "bigint"), ("teamHordeKills", "bigint"), ("teamInhibitorKills", "bigint"),
    ("teamRiftHeraldKills", "bigint"), ("teamTowerKills", "bigint"),
]

FACT_COLUMN_NAMES: list[str] = [name for name, _ in FACT_COLUMNS]

# Rune columns and where each one sits in a participant's perks:
# (column, style index or None for stat perks, selection index or stat name).
RUNE_COLUMNS: list[tuple[str, int | None, int | str | None]] = [
    ("runeStatOffense", None, "offense"),
    ("runeStatFlex", None, "flex"),
    ("runeStatDefense", None, "defense"),
    ("runeStylePrimary", 0, None),
    ("runeStylePrimaryFirst", 0, 0),
    ("runeStylePrimarySecond", 0, 1),
    ("runeStylePrimaryThird", 0, 2),
    ("runeStylePrimaryFourth", 0, 3),
    ("runeStyleSecondary", 1, None),
    ("runeStyleSecondaryFirst", 1, 0),
    ("runeStyleSecondarySecond", 1, 1),
]

# Team feat keys in the document and the fact column each one fills.
FEAT_COLUMNS: list[tuple[str, str]] = [
    ("featEpicMonsterKill", "EPIC_MONSTER_KILL"),
    ("featFirstBlood", "FIRST_BLOOD"),
    ("featFirstTurret", "FIRST_TURRET"),
]

# Team objective keys in the document and the fact column each one fills.
OBJECTIVE_COLUMNS: list[tuple[str, str]] = [
    ("teamAtakhanKills", "atakhan"),
    ("teamBaronKills", "baron"),
    ("teamChampionKills", "champion"),
    ("teamDragonKills", "dragon"),
    ("teamHordeKills", "horde"),
    ("teamInhibitorKills", "inhibitor"),
    ("teamRiftHeraldKills", "riftHerald"),
    ("teamTowerKills", "tower"),
]

_DERIVED = {"matchId", "gameDuration", "gameVersion"} | {c for c, _, _ in RUNE_COLUMNS} | {
    c for c, _ in FEAT_COLUMNS} | {c for c, _ in OBJECTIVE_COLUMNS}

# Participant fields copied under their own name (68 of the 93 columns).
PARTICIPANT_FIELDS: list[tuple[str, str]] = [(n, t) for n, t in FACT_COLUMNS if n not in _DERIVED]

# Fields the service sends as JSON floats although the fact stores whole numbers.
FLOAT_ENCODED_FIELDS = {"longestTimeSpentLiving"}

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "boolean": BooleanType(), "int": IntegerType(),
    "timestamp": TimestampType(), "date": DateType(),
}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A ``StructType`` of nullable fields from ``(name, type)`` pairs."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


FACT_SCHEMA = struct_of(FACT_COLUMNS)

PLAYER_SCHEMA = struct_of([("gameName", "string"), ("tagLine", "string"), ("puuid", "string")])
MATCH_ID_SCHEMA = struct_of([("puuid", "string"), ("matchId", "string")])
PLATFORM_REGION_SCHEMA = struct_of([("platform", "string"), ("region", "string")])
PLAYER_REQUEST_SCHEMA = struct_of([
    ("request_id", "bigint"), ("gameName", "string"), ("tagLine", "string"),
    ("platform", "string"), ("requested_at", "timestamp"),
])
ACCOUNT_RESPONSE_SCHEMA = struct_of([
    ("request_id", "bigint"), ("gameName", "string"), ("tagLine", "string"), ("status", "int"),
    ("body", "string"), ("attempts", "int"), ("fetched_at", "timestamp"),
])
ID_PAGE_RESPONSE_SCHEMA = struct_of([
    ("puuid", "string"), ("start", "int"), ("count", "int"), ("queue", "int"), ("type", "string"),
    ("status", "int"), ("body", "string"), ("attempts", "int"), ("fetched_at", "timestamp"),
])
MATCH_RESPONSE_SCHEMA = struct_of([
    ("matchId", "string"), ("status", "int"), ("body", "string"), ("attempts", "int"),
    ("fetched_at", "timestamp"),
])
REJECT_SCHEMA = struct_of([
    ("stage", "string"), ("request_key", "string"), ("status", "int"), ("reason", "string"),
    ("fetched_at", "timestamp"), ("puuid", "string"),
])

REGISTRATION_SCHEMA = struct_of([
    ("request_key", "string"), ("gameName", "string"), ("tagLine", "string"), ("puuid", "string"),
])

# What became of each request of a fetch; ``run`` names the call that sent it.
REQUEST_LOG_SCHEMA = struct_of([
    ("run", "string"), ("kind", "string"), ("request_key", "string"), ("start", "int"), ("status", "int"),
    ("usable", "boolean"), ("fetched_at", "timestamp"),
])

TABLE_SCHEMAS: dict[str, StructType] = {
    "player": PLAYER_SCHEMA,
    "match_id": MATCH_ID_SCHEMA,
    "match_fact": FACT_SCHEMA,
    "platform_region": PLATFORM_REGION_SCHEMA,
    "player_request": PLAYER_REQUEST_SCHEMA,
    "account_response": ACCOUNT_RESPONSE_SCHEMA,
    "id_page_response": ID_PAGE_RESPONSE_SCHEMA,
    "match_response": MATCH_RESPONSE_SCHEMA,
    "rejects": REJECT_SCHEMA,
    "registrations": REGISTRATION_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
}

# Payload schemas. Only fields some job reads are declared, so the JSON reader skips the rest.
ACCOUNT_PAYLOAD_DDL = "puuid STRING, gameName STRING, tagLine STRING"


def _participant_ddl() -> str:
    fields = []
    for name, typ in PARTICIPANT_FIELDS:
        fields.append(f"{name}: {'DOUBLE' if name in FLOAT_ENCODED_FIELDS else typ.upper()}")
    fields.append(
        "perks: STRUCT<statPerks: STRUCT<offense: BIGINT, flex: BIGINT, defense: BIGINT>, "
        "styles: ARRAY<STRUCT<style: BIGINT, selections: ARRAY<STRUCT<perk: BIGINT>>>>>"
    )
    return ", ".join(fields)


def _team_ddl() -> str:
    feats = ", ".join(f"{key}: STRUCT<featState: BIGINT>" for _, key in FEAT_COLUMNS)
    objectives = ", ".join(f"{key}: STRUCT<kills: BIGINT>" for _, key in OBJECTIVE_COLUMNS)
    return f"teamId: BIGINT, win: BOOLEAN, feats: STRUCT<{feats}>, objectives: STRUCT<{objectives}>"


MATCH_PAYLOAD_DDL = (
    "metadata STRUCT<matchId: STRING, participants: ARRAY<STRING>>, "
    "info STRUCT<gameCreation: BIGINT, gameStartTimestamp: BIGINT, gameEndTimestamp: BIGINT, "
    "gameDuration: BIGINT, gameVersion: STRING, queueId: BIGINT, platformId: STRING, "
    f"participants: ARRAY<STRUCT<{_participant_ddl()}>>, "
    f"teams: ARRAY<STRUCT<{_team_ddl()}>>>"
)
