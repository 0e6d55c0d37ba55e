"""Runnable jobs over a folder of tables laid out as ``{tables_dir}/{name}.parquet``.

Each function takes a session and the folder, reads the tables it needs with their declared
schemas, and returns its result as a DataFrame with fixed columns. Jobs that write (exports,
quarantines, models, stream sinks) put their files in a fresh folder under the session's
``spark.checkpoint.dir``. The load stages, upserts and loader streams append to or replace store
tables, so they also take a writable :class:`~matchlake.sources.store.Store` holding ``player``,
``match_id`` and ``match_fact``; the raw inputs still come from the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import fresh_dir
from matchlake.operators.incremental import pending_pairs
from matchlake.plans import builds, games, ingest, listings, maintenance, matches, models, players, ratings, reports, sittings, stats
from matchlake.sources.store import Store, read_tables
from matchlake.streaming import jobs as streams


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_tables(spark, tables_dir).scan(spark, name)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "match_fact")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "match_response")


# Advice to players.

def champion_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of items that players of each champion often end games with, and how often they win."""
    return builds.champion_item_sets(_facts(spark, tables_dir))


def champion_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten champions for each player that the player has not played yet, best first."""
    return builds.champion_recommendations(spark, _facts(spark, tables_dir)).rows


def losing_streak_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate by the number of games lost in a row just before, in the same sitting."""
    return sittings.losing_streak_win_rates(_responses(spark, tables_dir))


def daily_batch_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rating of every player, updated once per UTC day from that day's games."""
    return ratings.daily_batch_ratings(spark, _responses(spark, tables_dir))


def player_coaching_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each player should improve in each position."""
    return stats.player_coaching_report(_facts(spark, tables_dir))


def champion_ban_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each patch's games in which each champion was banned."""
    return matches.champion_ban_rates(_responses(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable responses per source, reason and day."""
    return reports.reject_summary(_t(spark, tables_dir, "account_response"), _t(spark, tables_dir, "id_page_response"),
                                  _responses(spark, tables_dir))


# Stored facts: win rates and play statistics.

def champion_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins and win rate per champion over stored facts; exact repeats count once."""
    return stats.champion_win_rates(_facts(spark, tables_dir)).select(
        "championName", "games", "wins", "win_rate")


def champion_patch_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate per champion within each patch, to follow balance changes."""
    return stats.champion_patch_win_rates(_facts(spark, tables_dir)).select(
        "gameVersion", "championName", "games", "wins", "win_rate")


def champion_pick_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each patch's stored games in which each champion was played."""
    return stats.champion_pick_rates(_facts(spark, tables_dir))


def champion_pool_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: games, number of distinct champions and the most played one."""
    return stats.champion_pool_sizes(_facts(spark, tables_dir))


def player_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: games, wins, win rate, summed kills, deaths, assists and KDA."""
    return stats.player_win_rates(_facts(spark, tables_dir)).select(
        "puuid", "games", "wins", "win_rate", "kills", "deaths", "assists", "kda")


def player_champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and champion: win rate and mean kills, deaths, assists and gold."""
    return stats.player_champion_stats(_facts(spark, tables_dir))


def position_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate and mean gold per team position, unassigned positions included."""
    return stats.position_win_rates(_facts(spark, tables_dir)).select(
        "teamPosition", "games", "wins", "win_rate", "avg_gold")


def kda_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 players with the best KDA among those with at least 20 games."""
    return stats.kda_leaderboard(_facts(spark, tables_dir))


def item_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of games holding each item at the end, an item counted once per game."""
    return stats.item_win_rates(_facts(spark, tables_dir))


def keystone_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of each champion with each keystone rune."""
    return stats.keystone_win_rates(_facts(spark, tables_dir))


def summoner_spell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of each summoner-spell pair, whatever the slot order."""
    return stats.summoner_spell_pairs(_facts(spark, tables_dir))


def feat_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate by each team feat state; -1 marks games without feats."""
    return stats.feat_win_rates(_facts(spark, tables_dir)).select(
        "feat", F.col("feat_state").cast("bigint"), "games", "wins", "win_rate")


def objective_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate by how many of each objective the player's team took."""
    return stats.objective_win_rates(_facts(spark, tables_dir)).select(
        "objective", F.col("kills").cast("bigint"), "games", "wins", "win_rate")


def duration_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate by game length in five-minute buckets."""
    return stats.duration_win_rates(_facts(spark, tables_dir))


def surrender_rates_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of games per patch ended by surrender and by early surrender."""
    return stats.surrender_rates_by_patch(_facts(spark, tables_dir))


def vision_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vision score, wards placed and wards killed per team position."""
    return stats.vision_by_position(_facts(spark, tables_dir))


def champion_damage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per champion, the mean split of damage to champions into magic, physical and true."""
    return stats.champion_damage_profile(_facts(spark, tables_dir))


def player_main_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's most played team position and the share of games in it."""
    return stats.player_main_role(_facts(spark, tables_dir))


def approx_distinct_players_by_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per champion from mergeable sketches."""
    return stats.approx_distinct_players_by_champion(_facts(spark, tables_dir))


def approx_damage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of champion damage per position."""
    return stats.approx_damage_quantiles(_facts(spark, tables_dir))


# Raw match documents.

def parse_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every raw match response; unusable rows are quarantined with their reason."""
    checked = matches.match_document_checks(_responses(spark, tables_dir))
    quarantine = fresh_dir(spark, "match-quarantine")
    checked.filter(~F.col("usable")).select("matchId", "fetched_at", "status", "reason").write.parquet(quarantine)
    return checked.select("matchId", "fetched_at", "status", "usable", "doc_match_id", "id_matches",
                          "n_participants", "n_teams", "game_creation")


def flatten_all_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant of every chosen match document as a 93-column fact row."""
    return matches.all_participant_facts(_responses(spark, tables_dir))


def flatten_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact row of every stored (player, match) pair with a document, loaded or not."""
    return matches.attributed_facts(_t(spark, tables_dir, "match_id"), _responses(spark, tables_dir))


def missing_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pairs whose document lacks the player and so can never produce a fact."""
    return matches.missing_participants(_t(spark, tables_dir, "match_id"), _responses(spark, tables_dir))


def team_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant with its team's feats and objective counts, defaults applied."""
    return matches.team_outcomes(_responses(spark, tables_dir))


def rune_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant's rune page as eleven positional columns."""
    return matches.rune_pages(_responses(spark, tables_dir))


def patch_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's full game version and the two-part patch the facts store."""
    return matches.patch_versions(_responses(spark, tables_dir))


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents fetched more than a week after their game ended, with the delay."""
    return matches.late_documents(_responses(spark, tables_dir))


def daily_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fetched matches per UTC day of game creation."""
    return matches.daily_match_counts(_responses(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending pairs, fetched and usable matches, facts a load would add and pairs it would leave."""
    return matches.load_summary(_t(spark, tables_dir, "match_id"), _facts(spark, tables_dir),
                                _responses(spark, tables_dir))


def pending_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (puuid, matchId) pairs without a fact yet, repeats kept as repeated work."""
    return pending_pairs(_t(spark, tables_dir, "match_id"), _facts(spark, tables_dir))


def pending_match_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 93-column fact rows a match load would append now, without writing them."""
    pending = pending_pairs(_t(spark, tables_dir, "match_id"), _facts(spark, tables_dir))
    return ingest.facts_from_outcomes(ingest.pair_outcomes(pending, _responses(spark, tables_dir)))


def frequent_teammates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of players who shared a team in two or more games, with wins together."""
    return games.frequent_teammates(_responses(spark, tables_dir))


def lane_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head results of champions facing each other in the same position."""
    return games.lane_matchups(_responses(spark, tables_dir))


def coplay_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's co-play community (players linked through shared games) and its size."""
    return games.coplay_components(spark, _responses(spark, tables_dir))


# Players and listings.

def player_identity_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case-insensitive identity key of every player request."""
    return players.player_identity_keys(_t(spark, tables_dir, "player_request"))


def new_player_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose name is not stored, once per key, before any lookup is made."""
    return players.new_requests(_t(spark, tables_dir, "player_request"), _t(spark, tables_dir, "player"))


def route_player_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's routing region from its platform, americas when unknown."""
    return players.request_regions(_t(spark, tables_dir, "player_request"),
                                   _t(spark, tables_dir, "platform_region"))


def parse_account_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful account lookups as rows spelled as the service spells them."""
    return players.parsed_accounts(_t(spark, tables_dir, "account_response"))


def tracked_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracked accounts and how many names each is stored under."""
    return players.tracked_players(_t(spark, tables_dir, "player"))


def player_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts stored under two or more names, with the sorted names."""
    return players.player_renames(_t(spark, tables_dir, "player"))


def untracked_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-list owners that are not stored players."""
    return players.untracked_owners(_t(spark, tables_dir, "match_id"), _t(spark, tables_dir, "player"))


def ranked_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful ranked listing pages with the number of IDs each lists."""
    return listings.ranked_listing_pages(_t(spark, tables_dir, "id_page_response"))


def explode_id_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match ID listed on each successful ranked page."""
    return listings.exploded_id_pages(_t(spark, tables_dir, "id_page_response"))


def match_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single owner of each match listed by tracked players, and how many list it."""
    return listings.match_owners(_t(spark, tables_dir, "id_page_response"), _t(spark, tables_dir, "player"))


def new_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed (player, match) pairs whose match is stored under no player yet."""
    return listings.new_listed_pairs(_t(spark, tables_dir, "id_page_response"), _t(spark, tables_dir, "match_id"))


def shared_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches stored more than once in the work list, which would load twice."""
    return listings.shared_match_ids(_t(spark, tables_dir, "match_id"))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked player: pages read, IDs listed, whether the listing ended, first failure."""
    return listings.listing_coverage(_t(spark, tables_dir, "player"), _t(spark, tables_dir, "id_page_response"))


# Store reports and checks.

def inspect_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each store table exists and its row count, with an untruncated preview."""
    return reports.inspect_store(spark, read_tables(spark, tables_dir))


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable raw response of the three sources with its status and reason."""
    return reports.response_rejects(_t(spark, tables_dir, "account_response"),
                                    _t(spark, tables_dir, "id_page_response"), _responses(spark, tables_dir))


def fetch_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses, attempts and retried requests per source and status."""
    return reports.fetch_attempt_stats(_t(spark, tables_dir, "account_response"),
                                       _t(spark, tables_dir, "id_page_response"), _responses(spark, tables_dir))


def build_fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request paths the loaders would send next, one per new name, player and match."""
    return reports.fetch_requests(_t(spark, tables_dir, "player_request"), _t(spark, tables_dir, "player"),
                                  _t(spark, tables_dir, "match_id"), _facts(spark, tables_dir))


def pending_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner with pending work: pairs still lacking facts and all stored pairs."""
    return reports.pending_by_player(_t(spark, tables_dir, "match_id"), _facts(spark, tables_dir))


def orphan_match_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact pairs missing from the work list, a referential check."""
    return reports.orphan_match_facts(_facts(spark, tables_dir), _t(spark, tables_dir, "match_id"))


def validate_match_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows breaking a basic rule, quarantined with the first rule they break."""
    return maintenance.validate_match_facts(spark, _facts(spark, tables_dir), fresh_dir(spark, "fact-quarantine"))


def export_facts_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table written as a folder partitioned by patch; rows per patch."""
    return maintenance.export_by_patch(spark, _facts(spark, tables_dir), fresh_dir(spark, "facts-by-patch"))


# Models.

def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out win probabilities from a model fitted on the other games."""
    scored, _ = models.win_probability(spark, _facts(spark, tables_dir), fresh_dir(spark, "win-probability"))
    return scored


def champion_role_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champions grouped into play-style clusters by position mix and damage profile."""
    return models.champion_role_clusters(_facts(spark, tables_dir))


# Streams over the given tables.

def stream_daily_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily match counts kept current as raw documents land, late ones included."""
    run = fresh_dir(spark, "stream-daily-counts")
    return streams.stream_daily_match_counts(spark, tables_dir, f"{run}/checkpoint", f"{run}/sink",
                                             file_glob="match_response.parquet")


def stream_champion_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion win rates kept current as fact rows are appended."""
    run = fresh_dir(spark, "stream-champion-rates")
    return streams.stream_champion_win_rates(spark, tables_dir, f"{run}/checkpoint", f"{run}/sink",
                                             file_glob="match_fact.parquet")


# Load stages against a writable store that holds the three store tables.

def register_players(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Register new names from the stored lookups and append them to the store."""
    return ingest.register_players(spark, store, _t(spark, tables_dir, "player_request"),
                                   _t(spark, tables_dir, "account_response")).rows


def discover_match_ids(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Append newly listed ranked match IDs of tracked players, once each."""
    return ingest.discover_match_ids(spark, store, _t(spark, tables_dir, "id_page_response")).rows


def load_match_facts(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Flatten and append the facts of every pending pair with a document."""
    return ingest.load_match_facts(spark, store, _responses(spark, tables_dir)).rows


def refresh_store(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Run the player, match-ID and fact stages in order; rows written per stage."""
    raw = ingest.RawResponses(_t(spark, tables_dir, "account_response"),
                              _t(spark, tables_dir, "id_page_response"), _responses(spark, tables_dir))
    return ingest.refresh_store(spark, store, _t(spark, tables_dir, "player_request"), raw)


def upsert_players(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Replace the player table with one current name per account."""
    merged = players.merged_players(store.scan_or_empty(spark, "player"), _t(spark, tables_dir, "account_response"))
    return maintenance.upsert_players(spark, store, merged)


def upsert_match_facts(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Replace stored facts of every pair rebuilt from the documents, adding new pairs."""
    rebuilt = matches.attributed_facts(store.scan_or_empty(spark, "match_id"), _responses(spark, tables_dir))
    return maintenance.upsert_match_facts(spark, store, rebuilt)


def dedupe_match_facts(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """The store's fact table rewritten with one row per (puuid, matchId)."""
    return maintenance.dedupe_match_facts(spark, store)


def stream_match_ids(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Append newly listed match IDs from a stream of listing pages, once each."""
    run = fresh_dir(spark, "stream-match-ids")
    return streams.stream_match_ids(spark, store, tables_dir, f"{run}/checkpoint", f"{run}/sink",
                                    file_glob="id_page_response.parquet")


def stream_player_registrations(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Register new names from a stream of requests, once each."""
    run = fresh_dir(spark, "stream-registrations")
    return streams.stream_player_registrations(
        spark, store, _t(spark, tables_dir, "account_response"), tables_dir, f"{run}/checkpoint",
        f"{run}/sink", file_glob="player_request.parquet")


def stream_match_facts(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Append facts for pending pairs as match documents stream in, once each."""
    run = fresh_dir(spark, "stream-match-facts")
    return streams.stream_match_facts(spark, store, tables_dir, f"{run}/checkpoint", f"{run}/sink",
                                      file_glob="match_response.parquet")
