"""What to play and what to build: frequent item sets per champion, and champions for a player's pool."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import fresh_dir, work_root
from matchlake.plans.stats import ITEM_FIELDS, distinct_facts


def champion_item_sets(facts: DataFrame, min_games: int = 2, min_percent: int = 1) -> DataFrame:
    """Sets of two or more items that a champion's games often end with, and how often they win.

    Sets are mined level by level: a set is counted only where all but its last item are a
    frequent set, since no set can be more frequent than a part of it. Games with equal items are
    counted together first, so a popular build is one row.
    """
    known = F.col("win").isNotNull() & F.col("championName").isNotNull()
    rows = distinct_facts(facts, ["championName", "win", *ITEM_FIELDS], known)
    held = F.array_sort(F.array_distinct(F.filter(F.array(*ITEM_FIELDS), lambda i: i.isNotNull() & (i != 0))))
    builds = rows.groupBy("championName", held.alias("held")).agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    work_root(facts.sparkSession)
    builds = builds.checkpoint()
    totals = builds.groupBy("championName").agg(F.sum("games").alias("total")).checkpoint()
    sets, found = builds.withColumn("items", F.array().cast("array<bigint>")), []
    for size in range(1, len(ITEM_FIELDS) + 1):
        last = F.coalesce(F.try_element_at("items", F.lit(-1)), F.lit(-(2**63)))
        sets = sets.withColumn("item", F.explode(F.filter("held", lambda i: i > last)))
        sets = sets.withColumn("items", F.concat("items", F.array("item"))).drop("item")
        level = sets.groupBy("championName", "items").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        level = level.join(totals, "championName").where((F.col("games") >= min_games) & (F.col("games") * 100 >= F.col("total") * min_percent))
        level = level.drop("total").checkpoint()
        if size > 1:
            found.append(level)
        sets = sets.join(level.select("championName", "items"), ["championName", "items"], "left_semi")
    result = found[0]
    for level in found[1:]:
        result = result.unionByName(level)
    return result.select("championName", "items", "games", "wins", (F.col("wins") / F.col("games")).cast("double").alias("win_rate"))


@dataclass(frozen=True)
class Recommendations:
    """``rows`` per player, the folder of the fitted ``model``, and the share of tested players with a
    hit, by these recommendations and by popularity."""

    rows: DataFrame
    model: str
    hit_share: float | None
    popular_hit_share: float | None


def fit_champion_affinity(played: DataFrame, prior: float = 50.0) -> DataFrame:
    """How much likelier ``championName`` is among players of ``given`` than among all.

    ``played`` has one row per player and champion. ``lift`` is the log ratio of the players who play
    both to those expected if the two had nothing to do with each other; ``prior`` more expected
    players draw rare pairs towards zero. A player's champions are paired in the player's own row,
    and there are no more than exist in the game.
    """
    pools = played.groupBy("puuid").agg(F.collect_set("championName").alias("pool"))
    both = (pools.select(F.explode("pool").alias("given"), "pool").select("given", F.explode("pool").alias("championName"))
            .groupBy("given", "championName").agg(F.count("*").alias("both")))
    players = pools.count()
    alone = both.where("given = championName").select("championName", F.col("both").alias("n"))
    expected = F.col("n") * F.col("m") / players
    return (both.where("given <> championName").join(alone, "championName")
            .join(alone.select(F.col("championName").alias("given"), F.col("n").alias("m")), "given")
            .select("given", "championName", F.log((F.col("both") + prior) / (expected + prior)).alias("lift")))


def _best_new(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("puuid").orderBy(F.desc("score"), "championName")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("puuid", "rank", "championName")


def champion_recommendations(spark: SparkSession, facts: DataFrame, k: int = 10) -> Recommendations:
    """The ``k`` best champions for each player among those the player has not played.

    A champion's score is its popularity, raised by how well it goes with the player's pool. Games
    whose ID ends in 0 or 1 are kept aside and test the result.
    """
    games = facts.where("championName is not null and puuid is not null").select(
        "puuid", "championName", F.right("matchId", F.lit(1)).isin("0", "1").alias("kept"))
    work_root(spark)
    pairs = games.groupBy("puuid", "championName").agg(F.count_if(~F.col("kept")).alias("games"), F.max("kept").alias("kept")).checkpoint()
    played = pairs.where("games > 0").select("puuid", "championName", "games")
    folder = fresh_dir(spark, "champion-affinity")
    fit_champion_affinity(played).write.parquet(f"{folder}/lifts")
    played.groupBy("championName").agg(F.sum("games").alias("games")).write.parquet(f"{folder}/popularity")
    lifts, popular = spark.read.parquet(f"{folder}/lifts"), spark.read.parquet(f"{folder}/popularity")

    # The game has some 170 champions, so each player's candidates are one short list in the player's row.
    every = F.array(*(F.struct(F.lit(row["championName"]).alias("championName"), F.lit(math.log(row["games"])).alias("score"))
                      for row in popular.orderBy("championName").collect()))
    pools = played.groupBy("puuid").agg(F.collect_set("championName").alias("pool"))
    if popular.isEmpty():
        every = F.array().cast("array<struct<championName:string,score:double>>")
    new = pools.select("puuid", F.explode(
        F.filter(every, lambda c: ~F.array_contains("pool", c["championName"]))).alias("c")).select("puuid", "c.*").checkpoint()
    fits = (played.join(lifts.withColumnRenamed("championName", "other"), played["championName"] == lifts["given"])
            .groupBy("puuid", F.col("other").alias("championName")).agg(F.avg("lift").alias("lift")))
    scored = new.join(fits, ["puuid", "championName"], "left").withColumn("score", F.col("score") + F.coalesce("lift", F.lit(0.0)))
    rows, baseline = _best_new(scored, k).checkpoint(), _best_new(new, k)
    hidden = pairs.where("kept and games = 0").select("puuid", "championName").join(played.select("puuid"), "puuid", "left_semi").checkpoint()
    tested = hidden.select("puuid").distinct().count()

    def share(suggested: DataFrame) -> float | None:
        return suggested.join(hidden, ["puuid", "championName"]).select("puuid").distinct().count() / tested if tested else None
    result = Recommendations(rows, folder, share(rows), share(baseline))
    spark.createDataFrame([(tested, result.hit_share, result.popular_hit_share)],
                          "tested BIGINT, hit_share DOUBLE, popular_hit_share DOUBLE").write.parquet(f"{folder}/quality")
    return result
