"""Each query with a fixed result equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from matchlake import jobs
from matchlake.plans import listings, maintenance, matches, players, reports, stats
from tests.conftest import duckdb_rows, normalised, spark_rows

CASES = [
    (jobs.champion_win_rates, stats.CHAMPION_WIN_RATES_SQL),
    (jobs.champion_patch_win_rates, stats.CHAMPION_PATCH_WIN_RATES_SQL),
    (jobs.champion_pick_rates, stats.CHAMPION_PICK_RATES_SQL),
    (jobs.champion_pool_sizes, stats.CHAMPION_POOL_SIZES_SQL),
    (jobs.player_win_rates, stats.PLAYER_WIN_RATES_SQL),
    (jobs.player_champion_stats, stats.PLAYER_CHAMPION_STATS_SQL),
    (jobs.position_win_rates, stats.POSITION_WIN_RATES_SQL),
    (jobs.kda_leaderboard, stats.KDA_LEADERBOARD_SQL),
    (jobs.item_win_rates, stats.ITEM_WIN_RATES_SQL),
    (jobs.keystone_win_rates, stats.KEYSTONE_WIN_RATES_SQL),
    (jobs.summoner_spell_pairs, stats.SUMMONER_SPELL_PAIRS_SQL),
    (jobs.feat_win_rates, stats.FEAT_WIN_RATES_SQL),
    (jobs.objective_win_rates, stats.OBJECTIVE_WIN_RATES_SQL),
    (jobs.duration_win_rates, stats.DURATION_WIN_RATES_SQL),
    (jobs.surrender_rates_by_patch, stats.SURRENDER_RATES_BY_PATCH_SQL),
    (jobs.vision_by_position, stats.VISION_BY_POSITION_SQL),
    (jobs.champion_damage_profile, stats.CHAMPION_DAMAGE_PROFILE_SQL),
    (jobs.player_main_role, stats.PLAYER_MAIN_ROLE_SQL),
    (jobs.route_player_region, players.ROUTE_PLAYER_REGION_SQL),
    (jobs.parse_account_responses, players.PARSE_ACCOUNT_RESPONSES_SQL),
    (jobs.tracked_players, players.TRACKED_PLAYERS_SQL),
    (jobs.player_renames, players.PLAYER_RENAMES_SQL),
    (jobs.untracked_owners, players.UNTRACKED_OWNERS_SQL),
    (jobs.ranked_listing_pages, listings.RANKED_LISTING_PAGES_SQL),
    (jobs.explode_id_pages, listings.EXPLODE_ID_PAGES_SQL),
    (jobs.match_owner, listings.MATCH_OWNER_SQL),
    (jobs.new_match_ids, listings.NEW_MATCH_IDS_SQL),
    (jobs.shared_match_ids, listings.SHARED_MATCH_IDS_SQL),
    (jobs.fetch_attempt_stats, reports.FETCH_ATTEMPT_STATS_SQL),
    (jobs.pending_matches, reports.PENDING_MATCHES_SQL),
    (jobs.pending_by_player, reports.PENDING_BY_PLAYER_SQL),
    (jobs.orphan_match_facts, reports.ORPHAN_MATCH_FACTS_SQL),
    (jobs.daily_match_counts, matches.DAILY_MATCH_COUNTS_SQL),
    (jobs.stream_daily_match_counts, matches.DAILY_MATCH_COUNTS_SQL),
    (jobs.stream_champion_win_rates, stats.CHAMPION_WIN_RATES_SQL),
    (jobs.patch_versions, matches.PATCH_VERSIONS_SQL),
    (jobs.late_documents, matches.LATE_DOCUMENTS_SQL),
    (jobs.missing_participants, matches.MISSING_PARTICIPANTS_SQL),
    (jobs.parse_match_documents, matches.PARSE_MATCH_DOCUMENTS_SQL),
    (jobs.load_summary, matches.LOAD_SUMMARY_SQL),
    (jobs.export_facts_by_patch, maintenance.EXPORT_FACTS_BY_PATCH_SQL),
    (jobs.validate_match_facts, maintenance.VALIDATE_MATCH_FACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_equals_reference_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    result = job(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, sql)
    assert result.columns == columns
    assert normalised(spark_rows(result)) == normalised(expected)
