"""Win rates and play statistics over the stored fact table.

Most measures count a fact row once even when the table holds exact repeats of it (a resumed
load, a repeated work item). Removing repeats needs every column, but shuffling all 93 columns
just to drop rare repeats is wasteful, so :func:`distinct_facts` shuffles only the columns a
measure needs plus a 128-bit fingerprint of the whole row (two independent 64-bit hashes over all
columns and their null pattern). Rows with equal measure columns and equal fingerprints are
repeats; unequal rows share both hashes with probability around 2^-128.

All grouping is aggregation with map-side combine, so a hot player or champion is reduced in
every task before the shuffle. Windows run only over rows that are already aggregated (a patch's
champions, the top-k survivors), never over raw fact rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.schemas import FACT_COLUMN_NAMES, OBJECTIVE_COLUMNS

FEAT_FIELDS = ["featEpicMonsterKill", "featFirstBlood", "featFirstTurret"]
OBJECTIVE_FIELDS = [name for name, _ in OBJECTIVE_COLUMNS]
ITEM_FIELDS = [f"item{i}" for i in range(7)]


def row_fingerprint() -> list[Column]:
    """Two 64-bit hashes of a whole fact row, including which columns are null."""
    values = [F.col(c) for c in FACT_COLUMN_NAMES]
    nulls = F.array(*[v.isNull() for v in values])
    return [F.xxhash64(nulls, *values).alias("_fp1"),
            F.xxhash64(F.lit("second"), nulls, *values).alias("_fp2")]


def distinct_facts(facts: DataFrame, columns: list[str], condition: Column | None = None) -> DataFrame:
    """Fact rows reduced to ``columns``, with exact repeats of whole rows counted once."""
    if condition is not None:
        facts = facts.filter(condition)
    keyed = facts.select(*[F.col(c) for c in dict.fromkeys(columns)], *row_fingerprint())
    return keyed.dropDuplicates([*dict.fromkeys(columns), "_fp1", "_fp2"]).drop("_fp1", "_fp2")


def win_measures() -> list[Column]:
    """``games``, ``wins`` and ``win_rate`` (DOUBLE) aggregates over fact rows with a known result."""
    games = F.count("*")
    wins = F.count_if(F.col("win"))
    return [games.alias("games"), wins.alias("wins"), (wins / games).cast("double").alias("win_rate")]


def _win_rates(facts: DataFrame, keys: list[str], condition: Column | None = None,
               extra: list[str] | None = None) -> DataFrame:
    base = F.col("win").isNotNull()
    for key in keys:
        base = base & F.col(key).isNotNull()
    if condition is not None:
        base = base & condition
    rows = distinct_facts(facts, [*keys, "win", *(extra or [])], base)
    return rows.groupBy(*keys).agg(*win_measures())


def champion_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per champion; rows with a null result or champion are left out."""
    return _win_rates(facts, ["championName"])


def champion_patch_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per (patch, champion), patches compared as text."""
    return _win_rates(facts, ["gameVersion", "championName"])


def keystone_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per (champion, first primary rune)."""
    rows = distinct_facts(facts, ["championName", "runeStylePrimaryFirst", "win"],
                          F.col("win").isNotNull() & F.col("championName").isNotNull()
                          & F.col("runeStylePrimaryFirst").isNotNull())
    return rows.groupBy("championName", F.col("runeStylePrimaryFirst").alias("keystone")).agg(*win_measures())


def summoner_spell_pairs(facts: DataFrame) -> DataFrame:
    """Win rate per unordered pair of summoner spells."""
    rows = distinct_facts(facts, ["summoner1Id", "summoner2Id", "win"],
                          F.col("win").isNotNull() & F.col("summoner1Id").isNotNull()
                          & F.col("summoner2Id").isNotNull())
    return rows.groupBy(F.least("summoner1Id", "summoner2Id").alias("spell_a"),
                        F.greatest("summoner1Id", "summoner2Id").alias("spell_b")).agg(*win_measures())


def duration_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per five-minute bucket of game length, keyed by the bucket's start."""
    rows = distinct_facts(facts, ["gameDuration", "win"],
                          F.col("win").isNotNull() & F.col("gameDuration").isNotNull())
    bucket = (F.floor(F.col("gameDuration") / F.lit(300)) * F.lit(5)).cast("bigint")
    return rows.groupBy(bucket.alias("bucket_min")).agg(*win_measures())


def position_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate and mean gold per team position; empty and null are their own groups."""
    rows = distinct_facts(facts, ["teamPosition", "win", "goldEarned"], F.col("win").isNotNull())
    return rows.groupBy("teamPosition").agg(*win_measures(), F.avg("goldEarned").alias("avg_gold"))


def _unpivoted_win_rates(facts: DataFrame, fields: list[str], name: str, value: str) -> DataFrame:
    rows = distinct_facts(facts, ["win", *fields], F.col("win").isNotNull())
    pairs = ", ".join(f"'{field}', {field}" for field in fields)
    long = rows.selectExpr("win", f"stack({len(fields)}, {pairs}) AS ({name}, {value})")
    return long.filter(F.col(value).isNotNull()).groupBy(name, value).agg(*win_measures())


def feat_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per (feat column, feat state)."""
    return _unpivoted_win_rates(facts, FEAT_FIELDS, "feat", "feat_state")


def objective_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate per (objective column, kills)."""
    return _unpivoted_win_rates(facts, OBJECTIVE_FIELDS, "objective", "kills")


def item_win_rates(facts: DataFrame) -> DataFrame:
    """Win rate of games holding each item at the end; an item in two slots counts once per game."""
    rows = distinct_facts(facts, ["win", *ITEM_FIELDS], F.col("win").isNotNull())
    held = F.array_distinct(F.filter(F.array(*ITEM_FIELDS), lambda x: x.isNotNull() & (x != 0)))
    items = rows.select("win", F.explode(held).alias("item_id"))
    return items.groupBy("item_id").agg(*win_measures())


def player_win_rates(facts: DataFrame) -> DataFrame:
    """Per player: win rate, summed kills, deaths, assists (0 when all null) and KDA."""
    rows = distinct_facts(facts, ["puuid", "win", "kills", "deaths", "assists"], F.col("win").isNotNull())
    totals = rows.groupBy("puuid").agg(
        *win_measures(),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("bigint").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"))
    kda = ((F.col("kills") + F.col("assists")) / F.greatest(F.col("deaths"), F.lit(1))).cast("double")
    return totals.withColumn("kda", kda)


def player_champion_stats(facts: DataFrame) -> DataFrame:
    """Per (player, champion): win rate and mean kills, deaths, assists and gold."""
    rows = distinct_facts(facts, ["puuid", "championName", "win", "kills", "deaths", "assists", "goldEarned"],
                          F.col("win").isNotNull() & F.col("championName").isNotNull())
    return rows.groupBy("puuid", "championName").agg(
        *win_measures(),
        F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"), F.avg("goldEarned").alias("avg_gold"))


def kda_leaderboard(facts: DataFrame, top: int = 100, min_games: int = 20) -> DataFrame:
    """The ``top`` players by KDA among those with at least ``min_games`` games.

    Ranking runs on the per-player totals with a bounded top-k (``orderBy().limit()`` plans as a
    per-partition take-ordered), and ranks are numbered on the ``top`` surviving rows only.
    """
    rows = distinct_facts(facts, ["puuid", "win", "kills", "deaths", "assists"], F.col("win").isNotNull())
    totals = rows.groupBy("puuid").agg(
        F.count("*").alias("games"),
        F.coalesce(F.sum("kills"), F.lit(0)).alias("k"), F.coalesce(F.sum("deaths"), F.lit(0)).alias("d"),
        F.coalesce(F.sum("assists"), F.lit(0)).alias("a"))
    scored = totals.filter(F.col("games") >= min_games).select(
        "puuid", "games", ((F.col("k") + F.col("a")) / F.greatest(F.col("d"), F.lit(1))).cast("double").alias("kda"))
    best = scored.orderBy(F.col("kda").desc(), F.col("puuid").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("kda").desc(), F.col("puuid").asc())).cast("int"))
    return ranked.select("rank", "puuid", "games", "kda")


def champion_pick_rates(facts: DataFrame) -> DataFrame:
    """Picks per (patch, champion) and their share of the patch's games."""
    rows = distinct_facts(facts, ["gameVersion", "championName"], F.col("gameVersion").isNotNull())
    per_pick = rows.groupBy("gameVersion", "championName").agg(F.count("*").alias("picks"))
    patch_games = F.sum("picks").over(Window.partitionBy("gameVersion"))
    return (per_pick.withColumn("_patch_games", patch_games)
            .filter(F.col("championName").isNotNull())
            .select("gameVersion", "championName", "picks",
                    (F.col("picks") / F.col("_patch_games")).cast("double").alias("pick_rate")))


def _top_by_count(counts: DataFrame, owner: str, item: str, count: str) -> DataFrame:
    """Per owner, the item with the highest count (ties: smallest item), as an aggregate."""
    best = F.min(F.struct(F.negative(F.col(count)).alias("_neg"), F.col(item).alias("_item")))
    return counts.groupBy(owner).agg(best.alias("_best"), F.sum(count).alias("_total"),
                                     F.count("*").alias("_items"))


def champion_pool_sizes(facts: DataFrame) -> DataFrame:
    """Per player: games, distinct champions, and the most played one (ties: smallest name)."""
    rows = distinct_facts(facts, ["puuid", "championName"], F.col("championName").isNotNull())
    counts = rows.groupBy("puuid", "championName").agg(F.count("*").alias("n"))
    top = _top_by_count(counts, "puuid", "championName", "n")
    return top.select("puuid", F.col("_total").cast("bigint").alias("games"),
                      F.col("_items").alias("champions"), F.col("_best._item").alias("top_champion"),
                      F.negative(F.col("_best._neg")).cast("bigint").alias("top_games"))


def player_main_role(facts: DataFrame) -> DataFrame:
    """Per player: most played non-empty position (ties: smallest) and its share of games."""
    rows = distinct_facts(facts, ["puuid", "teamPosition"],
                          F.col("teamPosition").isNotNull() & (F.col("teamPosition") != ""))
    counts = rows.groupBy("puuid", "teamPosition").agg(F.count("*").alias("n"))
    top = _top_by_count(counts, "puuid", "teamPosition", "n")
    role_games = F.negative(F.col("_best._neg")).cast("bigint")
    return top.select("puuid", F.col("_best._item").alias("main_role"), role_games.alias("role_games"),
                      (role_games / F.col("_total")).cast("double").alias("share"))


def vision_by_position(facts: DataFrame) -> DataFrame:
    """Games and mean vision score, wards placed and wards killed per team position."""
    rows = distinct_facts(facts, ["teamPosition", "visionScore", "wardsPlaced", "wardsKilled"])
    return rows.groupBy("teamPosition").agg(
        F.count("*").alias("games"), F.avg("visionScore").alias("avg_vision"),
        F.avg("wardsPlaced").alias("avg_wards_placed"), F.avg("wardsKilled").alias("avg_wards_killed"))


def champion_damage_profile(facts: DataFrame) -> DataFrame:
    """Per champion, mean magic, physical and true shares of damage to champions."""
    parts = ["magicDamageDealtToChampions", "physicalDamageDealtToChampions", "trueDamageDealtToChampions"]
    rows = distinct_facts(facts, ["championName", "totalDamageDealtToChampions", *parts],
                          F.col("championName").isNotNull() & (F.col("totalDamageDealtToChampions") > 0))
    total = F.col("totalDamageDealtToChampions")
    return rows.groupBy("championName").agg(
        F.count("*").alias("games"),
        F.avg(F.col(parts[0]) / total).alias("magic_share"),
        F.avg(F.col(parts[1]) / total).alias("physical_share"),
        F.avg(F.col(parts[2]) / total).alias("true_share"))


def surrender_rates_by_patch(facts: DataFrame) -> DataFrame:
    """Per patch: games, games surrendered, games surrendered early, surrender rate."""
    games = (facts.filter(F.col("gameVersion").isNotNull())
             .groupBy("matchId", "gameVersion")
             .agg(F.bool_or(F.coalesce("gameEndedInSurrender", F.lit(False))).alias("s"),
                  F.bool_or(F.coalesce("gameEndedInEarlySurrender", F.lit(False))).alias("e")))
    per_patch = games.groupBy("gameVersion").agg(
        F.count("*").alias("games"), F.count_if("s").alias("surrendered"), F.count_if("e").alias("early"))
    return per_patch.withColumn("surrender_rate", (F.col("surrendered") / F.col("games")).cast("double"))


def approx_distinct_players_by_champion(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct players per champion from HyperLogLog++ sketches (about 1% standard error).

    Sketches are merged map-side, so memory per champion is fixed whatever the data size.
    """
    return (facts.filter(F.col("championName").isNotNull())
            .groupBy("championName")
            .agg(F.approx_count_distinct("puuid", relative_sd).alias("players")))


def approx_damage_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of champion damage per team position, from mergeable
    quantile sketches whose rank error is at most ``n / accuracy``."""
    damage = F.col("totalDamageDealtToChampions")
    grouped = facts.filter(damage.isNotNull()).groupBy("teamPosition").agg(
        F.count("*").alias("n"),
        F.percentile_approx(damage, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return grouped.select("teamPosition", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                          F.col("q")[2].alias("p99"))


COACHING_METRICS = ["kills", "deaths", "assists", "goldEarned", "totalMinionsKilled", "totalDamageDealtToChampions",
                    "damageDealtToObjectives", "visionScore"]


def player_coaching_report(facts: DataFrame) -> DataFrame:
    """How far each part of a player's game is from that of won games, per position and minute.

    ``room`` is above 0 where the player is short of the level of won games, and the larger the more
    that part tells won from lost games: the distance is scaled by the gap between won and lost
    games over the variance of all.
    """
    usable = (F.col("win").isNotNull() & (F.coalesce("teamPosition", F.lit("")) != "") & (F.coalesce("gameDuration", F.lit(0)) > 0))
    rows = distinct_facts(facts, ["puuid", "teamPosition", "win", "gameDuration", *COACHING_METRICS], usable)
    values = F.array(*(F.struct(F.lit(m).alias("metric"), (F.col(m) * 60 / F.col("gameDuration")).alias("value")) for m in COACHING_METRICS))
    rows = rows.select("puuid", "teamPosition", "win", F.inline(values)).where("value is not null")
    keys = ["teamPosition", "metric"]
    level = rows.groupBy(*keys).agg(F.avg(F.when(F.col("win"), F.col("value"))).alias("win_avg"),
                                    F.avg(F.when(~F.col("win"), F.col("value"))).alias("loss_avg"), F.var_pop("value").alias("spread"))
    players = rows.groupBy("puuid", *keys).agg(F.count("*").alias("games"), F.avg("value").alias("player_avg"))
    room = F.when(F.col("spread") > 0, (F.col("win_avg") - F.col("player_avg")) * (F.col("win_avg") - F.col("loss_avg")) / F.col("spread"))
    return players.join(level, keys).select("puuid", *keys, "games", "player_avg", "win_avg", "loss_avg", room.alias("room"))


# Reference SQL (DuckDB, tables as views) stating what the measures above return.

_DISTINCT_FACTS = "WITH f AS (SELECT DISTINCT * FROM match_fact) "
_WIN = ("count(*) AS games, count(*) FILTER (WHERE win) AS wins, "
        "CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate")

CHAMPION_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT championName, {_WIN} FROM f WHERE win IS NOT NULL AND championName IS NOT NULL
GROUP BY championName"""

CHAMPION_PATCH_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT gameVersion, championName, {_WIN} FROM f
WHERE win IS NOT NULL AND championName IS NOT NULL AND gameVersion IS NOT NULL
GROUP BY gameVersion, championName"""

CHAMPION_PICK_RATES_SQL = _DISTINCT_FACTS + """, p AS (SELECT * FROM f WHERE gameVersion IS NOT NULL),
t AS (SELECT gameVersion, count(*) AS patch_games FROM p GROUP BY gameVersion)
SELECT p.gameVersion, championName, count(*) AS picks, CAST(count(*) AS DOUBLE) / any_value(patch_games) AS pick_rate
FROM p JOIN t USING (gameVersion) WHERE championName IS NOT NULL GROUP BY p.gameVersion, championName"""

CHAMPION_POOL_SIZES_SQL = _DISTINCT_FACTS + """, c AS (
  SELECT puuid, championName, count(*) AS n FROM f WHERE championName IS NOT NULL GROUP BY puuid, championName)
SELECT puuid, sum(n)::BIGINT AS games, count(*) AS champions,
       arg_min(championName, (-n, championName)) AS top_champion, max(n) AS top_games
FROM c GROUP BY puuid"""

PLAYER_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT puuid, {_WIN}, coalesce(sum(kills), 0)::BIGINT AS kills, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(assists), 0)::BIGINT AS assists,
       CAST(coalesce(sum(kills), 0) + coalesce(sum(assists), 0) AS DOUBLE) / greatest(coalesce(sum(deaths), 0), 1) AS kda
FROM f WHERE win IS NOT NULL GROUP BY puuid"""

PLAYER_CHAMPION_STATS_SQL = _DISTINCT_FACTS + f"""
SELECT puuid, championName, {_WIN}, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths,
       avg(assists) AS avg_assists, avg(goldEarned) AS avg_gold
FROM f WHERE win IS NOT NULL AND championName IS NOT NULL GROUP BY puuid, championName"""

POSITION_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT teamPosition, {_WIN}, avg(goldEarned) AS avg_gold FROM f WHERE win IS NOT NULL GROUP BY teamPosition"""

KDA_LEADERBOARD_SQL = _DISTINCT_FACTS + """, t AS (
  SELECT puuid, count(*) AS games,
         CAST(coalesce(sum(kills), 0) + coalesce(sum(assists), 0) AS DOUBLE) / greatest(coalesce(sum(deaths), 0), 1) AS kda
  FROM f WHERE win IS NOT NULL GROUP BY puuid HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY kda DESC, puuid) AS INTEGER) AS rank, puuid, games, kda
FROM t ORDER BY kda DESC, puuid LIMIT 100"""

ITEM_WIN_RATES_SQL = _DISTINCT_FACTS + f""", i AS (
  SELECT DISTINCT id, item_id, win FROM (
    SELECT row_number() OVER () AS id, win,
           unnest([item0, item1, item2, item3, item4, item5, item6]) AS item_id
    FROM f WHERE win IS NOT NULL) WHERE item_id IS NOT NULL AND item_id <> 0)
SELECT item_id, {_WIN} FROM i GROUP BY item_id"""

KEYSTONE_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT championName, runeStylePrimaryFirst AS keystone, {_WIN} FROM f
WHERE win IS NOT NULL AND championName IS NOT NULL AND runeStylePrimaryFirst IS NOT NULL
GROUP BY championName, runeStylePrimaryFirst"""

SUMMONER_SPELL_PAIRS_SQL = _DISTINCT_FACTS + f"""
SELECT least(summoner1Id, summoner2Id) AS spell_a, greatest(summoner1Id, summoner2Id) AS spell_b, {_WIN}
FROM f WHERE win IS NOT NULL AND summoner1Id IS NOT NULL AND summoner2Id IS NOT NULL GROUP BY 1, 2"""


def _unpivot_sql(fields: list[str], name: str, value: str) -> str:
    arms = " UNION ALL ".join(
        f"SELECT '{c}' AS {name}, {c} AS {value}, win FROM f WHERE win IS NOT NULL AND {c} IS NOT NULL"
        for c in fields)
    return _DISTINCT_FACTS + f", u AS ({arms}) SELECT {name}, {value}, {_WIN} FROM u GROUP BY {name}, {value}"


FEAT_WIN_RATES_SQL = _unpivot_sql(FEAT_FIELDS, "feat", "feat_state")
OBJECTIVE_WIN_RATES_SQL = _unpivot_sql(OBJECTIVE_FIELDS, "objective", "kills")

DURATION_WIN_RATES_SQL = _DISTINCT_FACTS + f"""
SELECT CAST(floor(gameDuration / 300) * 5 AS BIGINT) AS bucket_min, {_WIN} FROM f
WHERE win IS NOT NULL AND gameDuration IS NOT NULL GROUP BY 1"""

SURRENDER_RATES_BY_PATCH_SQL = """WITH g AS (
  SELECT matchId, gameVersion, bool_or(coalesce(gameEndedInSurrender, false)) AS s,
         bool_or(coalesce(gameEndedInEarlySurrender, false)) AS e
  FROM match_fact WHERE gameVersion IS NOT NULL GROUP BY matchId, gameVersion)
SELECT gameVersion, count(*) AS games, count(*) FILTER (WHERE s) AS surrendered,
       count(*) FILTER (WHERE e) AS early, CAST(count(*) FILTER (WHERE s) AS DOUBLE) / count(*) AS surrender_rate
FROM g GROUP BY gameVersion"""

VISION_BY_POSITION_SQL = _DISTINCT_FACTS + """
SELECT teamPosition, count(*) AS games, avg(visionScore) AS avg_vision, avg(wardsPlaced) AS avg_wards_placed,
       avg(wardsKilled) AS avg_wards_killed FROM f GROUP BY teamPosition"""

CHAMPION_DAMAGE_PROFILE_SQL = _DISTINCT_FACTS + """
SELECT championName, count(*) AS games,
       avg(magicDamageDealtToChampions / totalDamageDealtToChampions) AS magic_share,
       avg(physicalDamageDealtToChampions / totalDamageDealtToChampions) AS physical_share,
       avg(trueDamageDealtToChampions / totalDamageDealtToChampions) AS true_share
FROM f WHERE championName IS NOT NULL AND totalDamageDealtToChampions > 0 GROUP BY championName"""

PLAYER_MAIN_ROLE_SQL = _DISTINCT_FACTS + """, c AS (
  SELECT puuid, teamPosition, count(*) AS n FROM f WHERE teamPosition IS NOT NULL AND teamPosition <> ''
  GROUP BY puuid, teamPosition)
SELECT puuid, arg_min(teamPosition, (-n, teamPosition)) AS main_role, max(n) AS role_games,
       CAST(max(n) AS DOUBLE) / sum(n) AS share FROM c GROUP BY puuid"""
