"""Team ratings of all players, updated once per UTC day from that day's games.

A day's ratings follow from those of the days before, which reads like one step per day. Instead all
days are rated at once, pass after pass: each pass scores every game with the ratings that the pass
before gave each player for that day. The first day is right from the start, and every pass makes at
least one more day right. Since one rating moves another by about a hundredth of a point at most for each
game they share, what is still wrong shrinks much faster than that: years of games settle in some ten to
twenty passes, each of which runs in parallel over all games. Players and games are numbered first, so
that the passes do not move their long names again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.config import fresh_dir
from matchlake.operators.documents import choose_documents

DAY_MS = 86_400_000
START, STEP, SCALE = 1500.0, 32.0, 400.0
# Ratings count as settled once no player's rating on any day moves by more than this in a pass.
SETTLED = 1e-9


def rated_entries(responses: DataFrame) -> DataFrame:
    """One row per player of each rated document: ``matchId``, ``day``, ``puuid``, ``side``, ``won``.

    A document is rated when it has a creation time and ten different players, five in each of the
    teams 100 and 200. ``side`` is 1 for team 100 and -1 for team 200; ``won`` is 1.0 if team 100 won.
    """
    docs = choose_documents(responses).select("matchId", F.col("doc.info.gameCreation").alias("created"),
                                              F.col("doc.info.participants").alias("parts"))
    in_team = lambda team: F.filter("parts", lambda p: p["teamId"].eqNullSafe(team) & p["puuid"].isNotNull())
    docs = docs.where(F.col("created").isNotNull() & (F.size("parts") == 10)
                      & (F.size(in_team(100)) == 5) & (F.size(in_team(200)) == 5)
                      & (F.size(F.array_distinct(F.transform("parts", lambda p: p["puuid"]))) == 10))
    day = ((F.col("created") - F.pmod("created", F.lit(DAY_MS))) / DAY_MS).cast("int")
    won = F.exists(in_team(100), lambda p: F.coalesce(p["win"], F.lit(False))).cast("double")
    return docs.select("matchId", day.alias("day"), won.alias("won"), F.explode("parts").alias("p")).select(
        "matchId", "day", F.col("p.puuid").alias("puuid"), F.when(F.col("p.teamId") == 100, 1).otherwise(-1).alias("side"), "won")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the work folder and read back, so it is worked out once."""
    path = fresh_dir(df.sparkSession, "ratings")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rate(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One pass over all days. ``ratings`` and the result have a row per player and day played:
    the rating at the ``start`` of the day and at its ``end``, and how far the start ``moved``."""
    known = entries.join(ratings.select("player", "day", "start"), ["player", "day"])
    # A game has ten players, so its list is short.
    scored = known.groupBy("game", "day", "won").agg(
        (F.sum(F.col("side") * F.col("start")) / 5).alias("ahead"), F.collect_list(F.struct("player", "side")).alias("players"))
    surprise = F.col("won") - 1 / (1 + F.pow(F.lit(10.0), -F.col("ahead") / SCALE))
    scores = scored.select("day", surprise.alias("surprise"), F.explode("players").alias("p"))
    days = scores.groupBy("p.player", "day").agg((STEP * F.avg(F.col("p.side") * F.col("surprise"))).alias("gain"))
    # One row per day played, so a window over a player stays short however many games they play.
    so_far = START + F.sum("gain").over(Window.partitionBy("player").orderBy("day"))
    rated = days.select("player", "day", "gain", so_far.alias("end")).withColumn("next", F.col("end") - F.col("gain"))
    return rated.join(ratings.select("player", "day", "start"), ["player", "day"]).select(
        "player", "day", F.col("next").alias("start"), "end", F.abs(F.col("next") - F.col("start")).alias("moved"))


def daily_batch_ratings(spark: SparkSession, responses: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Final rating and number of rated games of every player: ``puuid``, ``rating``, ``games``.

    All players start at 1500. A game is scored by how far its result differs from what the teams' mean
    ratings at the start of its day let expect, and a day moves a player by 32 times their mean score.
    """
    named = _stored(rated_entries(responses))
    numbered = lambda name, number: _stored(named.select(name).distinct().select(name, F.monotonically_increasing_id().alias(number)))
    players = numbered("puuid", "player")
    # A null matchId is a game like any other.
    games = numbered("matchId", "game").withColumnRenamed("matchId", "_id")
    entries = _stored(named.join(players, "puuid").join(games, F.col("matchId").eqNullSafe(F.col("_id"))).select(
        "game", "day", "player", F.col("side").cast("byte").alias("side"), "won"))
    ratings = entries.groupBy("player", "day").agg(F.lit(START).alias("start"))
    while True:
        ratings = _stored(_rate(entries, ratings))
        moved = ratings.agg(F.max("moved")).first()[0]
        if moved is None or moved <= settled:
            break
    last = ratings.groupBy("player").agg(F.max_by("end", "day").alias("rating"))
    played = entries.groupBy("player").agg(F.count("*").alias("games"))
    return last.join(played, "player").join(players, "player").select("puuid", "rating", "games")
