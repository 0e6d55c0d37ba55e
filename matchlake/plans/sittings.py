"""How players fare after losses in a row within one sitting.

A player's games form one sequence, but no task has to see all of it: games are put in order within
UTC days, and each day is summed up by what it passes on to the next one. Those summaries are then
chained, one row per player and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.documents import choose_documents

DAY_MS = 86_400_000


def player_games(responses: DataFrame) -> DataFrame:
    """One row per player and document with times: ``puuid``, ``matchId``, ``begun``, ``ended``, ``won``."""
    begun, ended = F.col("doc.info.gameStartTimestamp"), F.col("doc.info.gameEndTimestamp")
    parts = F.filter("doc.info.participants", lambda p: p["puuid"].isNotNull() & p["win"].isNotNull())
    # A document without times has no parts. Filtering by the times would parse each document for the filter, too.
    parts = F.when(begun.isNotNull() & ended.isNotNull(), parts)
    docs = choose_documents(responses).select("matchId", begun.alias("begun"), ended.alias("ended"), parts.alias("parts"))
    each = docs.withColumn("puuid", F.explode(F.array_distinct(F.transform("parts", lambda p: p["puuid"]))))
    won = F.exists("parts", lambda p: (p["puuid"] == F.col("puuid")) & p["win"])
    # No puuid is null here, but a join on it adds this filter to one side only, and then the two sides of a
    # join of these games with their own summary can't share one shuffle.
    return each.select("puuid", "matchId", "begun", "ended", won.alias("won")).where("puuid is not null")


def losses_before(games: DataFrame, break_minutes: int = 60) -> DataFrame:
    """Add to each game how many the player lost in a row directly before it, without a break of
    more than ``break_minutes`` between two games."""
    longest = break_minutes * 60_000
    games = games.withColumn("day", F.floor(F.col("begun") / DAY_MS))
    order = Window.partitionBy("puuid", "day").orderBy("begun", "matchId")
    follows = ~F.lag("won").over(order) & (F.col("begun") - F.lag("ended").over(order) <= longest)
    games = games.withColumn("follows", follows)  # null for the first game of a day
    games = games.withColumn("stretch", F.sum(F.when(F.col("follows"), 0).otherwise(F.when(F.col("follows").isNull(), 0).otherwise(1))).over(order))
    within = Window.partitionBy("puuid", "day", "stretch").orderBy("begun", "matchId")
    games = games.withColumn("lost", F.row_number().over(within) - 1)

    last = F.max(F.struct("begun", "matchId", "ended", "won", "stretch", "lost")).alias("last")
    days = games.groupBy("puuid", "day").agg(F.min("begun").alias("begun"), last)
    days = days.select("puuid", "day", "begun", F.struct("last.ended", "last.won", "last.stretch", "last.lost").alias("last"))
    by_day = Window.partitionBy("puuid").orderBy("day")
    before = F.lag("last").over(by_day)
    joins = F.coalesce(~before["won"] & (F.col("begun") - before["ended"] <= longest), F.lit(False))
    days = days.select("puuid", "day", F.when(joins, before["lost"] + 1).otherwise(0).alias("passed"),
                       # The day before was one stretch, so what it was passed counts here too.
                       (joins & (before["stretch"] == 0)).alias("through"))
    days = days.withColumn("chain", F.sum(F.when(F.col("through"), 0).otherwise(1)).over(by_day))
    carried = F.sum("passed").over(Window.partitionBy("puuid", "chain").orderBy("day"))
    days = days.select("puuid", "day", carried.alias("carried")).where("carried > 0")
    games = games.join(days, ["puuid", "day"], "left")
    total = F.col("lost") + F.when(F.col("stretch") == 0, F.coalesce("carried", F.lit(0))).otherwise(0)
    return games.select("puuid", "matchId", "won", total.cast("bigint").alias("losses_before"))


def losing_streak_win_rates(responses: DataFrame) -> DataFrame:
    """Games, wins and win rate over all players by the number of straight losses before a game."""
    return losses_before(player_games(responses)).groupBy("losses_before").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"),
        (F.count_if("won") / F.count("*")).cast("double").alias("win_rate"))
