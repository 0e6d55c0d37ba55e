"""Whole-game analyses over every participant of the chosen match documents.

Per-game work is done inside the document row with array functions (a game has two teams of
five), so the only shuffles are the final aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import work_root
from matchlake.operators.documents import choose_documents
from matchlake.operators.graph import component_sizes, connected_components


def _documents_with_entries(responses: DataFrame) -> DataFrame:
    docs = choose_documents(responses)
    return docs.select("matchId", F.col("doc.info.participants").alias("parts"))


TEAM_PAIRS_SQL = """
transform(
  array_distinct(transform(filter(parts, p -> p.teamId IS NOT NULL AND p.puuid IS NOT NULL), p -> p.teamId)),
  t -> named_struct(
    'members', array_sort(array_distinct(transform(
        filter(parts, p -> p.teamId = t AND p.puuid IS NOT NULL), p -> p.puuid))),
    'won', exists(filter(parts, p -> p.teamId = t), p -> coalesce(p.win, false))))
"""

PAIRS_OF_TEAM_SQL = """
flatten(transform(teams, team ->
  CASE WHEN size(team.members) < 2 THEN array()
  ELSE flatten(transform(sequence(1, size(team.members) - 1), i ->
         transform(slice(team.members, i + 1, size(team.members) - i), b ->
           named_struct('a', element_at(team.members, i), 'b', b, 'won', team.won))))
  END))
"""


def teammate_pairs(responses: DataFrame) -> DataFrame:
    """One row per (matchId, teammate pair) with ``won``: whether that team won in that game.

    Pairs are built from each team's sorted distinct members inside the document, so a game gives
    at most ten pairs per team and nothing crosses the network before aggregation. A pair that
    somehow appears in both teams of a game is one row, won if either team won.
    """
    docs = _documents_with_entries(responses).select("matchId", F.expr(TEAM_PAIRS_SQL).alias("teams"))
    pairs = docs.select("matchId", F.explode(F.expr(PAIRS_OF_TEAM_SQL)).alias("pair"))
    per_game = pairs.select("matchId", "pair.a", "pair.b", "pair.won")
    return per_game.groupBy("matchId", "a", "b").agg(F.bool_or("won").alias("won"))


def frequent_teammates(responses: DataFrame, min_games: int = 2) -> DataFrame:
    """Pairs of players who shared a team in at least ``min_games`` games, and wins together."""
    per_game = teammate_pairs(responses)
    totals = per_game.groupBy(F.col("a").alias("puuid_a"), F.col("b").alias("puuid_b")).agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))
    return totals.filter(F.col("games") >= min_games)


LANE_ROWS_SQL = """
flatten(transform(
  filter(parts, p -> p.teamId = 100 AND p.teamPosition IS NOT NULL AND p.teamPosition <> ''
         AND size(filter(parts, q -> q.teamId = 100 AND q.teamPosition = p.teamPosition)) = 1
         AND size(filter(parts, q -> q.teamId = 200 AND q.teamPosition = p.teamPosition)) = 1),
  p -> transform(filter(parts, q -> q.teamId = 200 AND q.teamPosition = p.teamPosition), q -> array(
         named_struct('position', p.teamPosition, 'championName', p.championName,
                      'opponent', q.championName, 'win', p.win),
         named_struct('position', p.teamPosition, 'championName', q.championName,
                      'opponent', p.championName, 'win', q.win)))))
"""


def lane_matchups(responses: DataFrame) -> DataFrame:
    """Head-to-head results of champions facing each other in the same team position."""
    docs = _documents_with_entries(responses)
    rows = docs.select(F.explode(F.flatten(F.expr(LANE_ROWS_SQL))).alias("r")).select("r.*")
    rows = rows.filter(F.col("championName").isNotNull() & F.col("opponent").isNotNull())
    games = F.count("*")
    wins = F.count_if(F.coalesce(F.col("win"), F.lit(False)))
    return rows.groupBy("position", "championName", "opponent").agg(
        games.alias("games"), wins.alias("wins"), (wins / games).cast("double").alias("win_rate"))


def coplay_graph(spark: SparkSession, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every participant puuid) and star edges linking each player to the smallest puuid
    of the same document; a star per game connects exactly what all its pairs would.

    The (player, game root) rows are materialised once, so the documents are parsed once even
    though nodes and edges are both read again after the component rounds.
    """
    docs = _documents_with_entries(responses).select(
        F.array_distinct(F.filter(F.transform("parts", lambda p: p["puuid"]), lambda x: x.isNotNull()))
        .alias("members"))
    work_root(spark)
    members = (docs.select(F.array_min("members").alias("root"), F.explode("members").alias("node"))
               .checkpoint(eager=True))
    nodes = members.select("node")
    edges = members.filter(F.col("node") != F.col("root")).select(F.col("node").alias("src"),
                                                                  F.col("root").alias("dst"))
    return nodes, edges


def coplay_components(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Each player with the smallest puuid of its co-play community and the community's size."""
    nodes, edges = coplay_graph(spark, responses)
    labels = connected_components(spark, nodes, edges).checkpoint(eager=True)
    return component_sizes(labels).select(F.col("node").alias("puuid"), "component", "component_size")
