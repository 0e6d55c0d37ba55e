"""One small hand-built case per branch of the loading rules, and checks on the physical plans.

All player names, IDs and documents below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from matchlake.functions.keys import patch_version, path_segment, player_key
from matchlake.operators.documents import choose_documents, facts_for_pairs
from matchlake.operators.incremental import assign_owner, new_player_requests, pending_pairs, unseen_ids
from matchlake.plans import ingest, stats
from matchlake.schemas import MATCH_RESPONSE_SCHEMA, PLAYER_REQUEST_SCHEMA, PLAYER_SCHEMA
from matchlake.sources.store import Store


def participant(puuid, team_id, **extra):
    p = {"puuid": puuid, "teamId": team_id, "championName": f"C-{puuid}", "kills": 1, "win": team_id == 100,
         "longestTimeSpentLiving": 600.0,
         "perks": {"statPerks": {"offense": 1, "flex": 2, "defense": 3},
                   "styles": [{"style": 10, "selections": [{"perk": 11}, {"perk": 12}, {"perk": 13}, {"perk": 14}]},
                              {"style": 20, "selections": [{"perk": 21}, {"perk": 22}]}]}}
    p.update(extra)
    return p


def team(feats=True, atakhan=True, base=1):
    t = {"teamId": 0, "objectives": {k: {"kills": base + i} for i, k in enumerate(
        ["atakhan", "baron", "champion", "dragon", "horde", "inhibitor", "riftHerald", "tower"])}}
    if feats is True:
        t["feats"] = {k: {"featState": base} for k in ("EPIC_MONSTER_KILL", "FIRST_BLOOD", "FIRST_TURRET")}
    elif isinstance(feats, dict):
        t["feats"] = feats
    if atakhan is False:
        del t["objectives"]["atakhan"]
    elif atakhan is None:
        t["objectives"]["atakhan"]["kills"] = None
    return t


def document(match_id, parts, teams, version="15.18.710.2811"):
    return json.dumps({"metadata": {"matchId": match_id},
                       "info": {"gameDuration": 1800, "gameVersion": version, "participants": parts,
                                "teams": teams}})


def responses(spark, rows):
    from datetime import datetime, timedelta
    start = datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(m, s, b, 1, start + timedelta(seconds=i)) for i, (m, s, b) in enumerate(rows)], MATCH_RESPONSE_SCHEMA)


def facts(spark, pairs, rows):
    docs = choose_documents(responses(spark, rows))
    return facts_for_pairs(spark.createDataFrame(pairs, "puuid STRING, matchId STRING"), docs).collect()


def test_identity_key_is_case_insensitive_but_keeps_spaces_and_sharp_s(spark):
    df = spark.createDataFrame([("aLPHA", "na1"), ("Alpha ", "NA1"), ("Straße", "1"), ("STRASSE", "1"), (None, "x")],
                               "gameName STRING, tagLine STRING")
    keys = [r[0] for r in df.select(player_key("gameName", "tagLine")).collect()]
    assert keys == ["ALPHA#NA1", "ALPHA #NA1", "STRASSE#1", "STRASSE#1", None]


def test_known_name_gets_no_lookup(spark):
    from datetime import datetime
    stored = spark.createDataFrame([("Alpha", "NA1", "p1")], PLAYER_SCHEMA)
    requests = spark.createDataFrame([(1, "aLPHA", "na1", None, datetime(2025, 1, 1)),
                                      (2, "Alpha ", "NA1", None, datetime(2025, 1, 2))], PLAYER_REQUEST_SCHEMA)
    assert [r.player_key for r in new_player_requests(requests, stored).collect()] == ["ALPHA #NA1"]


def test_pending_pairs_keep_left_repeats_and_match_nulls(spark):
    left = spark.createDataFrame([("p", "1"), ("p", "1"), ("p", "2"), ("p", "2"), (None, "3")],
                                 "puuid STRING, matchId STRING")
    right = spark.createDataFrame([("p", "1"), (None, "3")], "puuid STRING, matchId STRING")
    assert sorted(tuple(r) for r in pending_pairs(left, right).collect()) == [("p", "2"), ("p", "2")]


def test_id_stored_under_another_player_is_dropped_and_owner_is_smallest(spark):
    listed = spark.createDataFrame([("b", "M1"), ("a", "M1"), ("a", "M2"), ("c", "M3")], "puuid STRING, matchId STRING")
    stored = spark.createDataFrame([("z", "M3")], "puuid STRING, matchId STRING")
    owners = {r.matchId: (r.owner, r.listers) for r in assign_owner(unseen_ids(listed, stored)).collect()}
    assert owners == {"M1": ("a", 2), "M2": ("a", 1)}


def test_team_is_chosen_by_position_for_team_ids(spark):
    parts = [participant("p100", 100), participant("p200", 200), participant("p300", 300), participant("pnull", None)]
    doc = document("M1", parts, [team(base=1), team(base=5)])
    rows = {r.puuid: r for r in facts(spark, [(p["puuid"], "M1") for p in parts], [("M1", 200, doc)])}
    assert rows["p100"].teamBaronKills == 2 and rows["p200"].teamBaronKills == 6
    assert rows["p300"].teamBaronKills == 2 and rows["pnull"].teamBaronKills == 2


def test_feats_default_only_when_absent_and_objectives_all_zero_without_atakhan(spark):
    parts = [participant("a", 100), participant("b", 200)]
    partial = {"EPIC_MONSTER_KILL": {"featState": 1}, "FIRST_BLOOD": {"featState": 0}}
    doc = document("M1", parts, [team(feats=False, atakhan=False), team(feats=partial, atakhan=None)])
    rows = {r.puuid: r for r in facts(spark, [("a", "M1"), ("b", "M1")], [("M1", 200, doc)])}
    a, b = rows["a"], rows["b"]
    assert (a.featEpicMonsterKill, a.featFirstBlood, a.featFirstTurret) == (-1, -1, -1)
    assert (b.featEpicMonsterKill, b.featFirstBlood, b.featFirstTurret) == (1, 0, None)
    assert a.teamBaronKills == 0 and a.teamTowerKills == 0 and b.teamTowerKills == 0


def test_missing_teams_give_defaults(spark):
    doc = document("M1", [participant("a", 100)], [])
    row = facts(spark, [("a", "M1")], [("M1", 200, doc)])[0]
    assert (row.featFirstBlood, row.teamChampionKills) == (-1, 0)


def test_short_rune_arrays_give_nulls(spark):
    p = participant("a", 100)
    p["perks"]["styles"][0]["selections"] = p["perks"]["styles"][0]["selections"][:3]
    p["perks"]["styles"] = p["perks"]["styles"][:1]
    row = facts(spark, [("a", "M1")], [("M1", 200, document("M1", [p], []))])[0]
    assert (row.runeStylePrimaryThird, row.runeStylePrimaryFourth, row.runeStyleSecondary) == (13, None, None)


def test_player_absent_gives_no_fact_and_twice_gives_two(spark):
    doc = document("M1", [participant("a", 100), participant("a", 100)], [])
    assert len(facts(spark, [("a", "M1")], [("M1", 200, doc)])) == 2
    assert facts(spark, [("zzz", "M1")], [("M1", 200, doc)]) == []


def test_earliest_usable_response_is_chosen(spark):
    good = document("M1", [participant("a", 100)], [], version="15.1.1")
    later = document("M1", [participant("a", 100)], [], version="15.2.1")
    rows = [("M1", 429, ""), ("M1", 200, good[:50]), ("M1", 200, good), ("M1", 200, later)]
    assert facts(spark, [("a", "M1")], rows)[0].gameVersion == "15.1"


def test_patch_version_cuts_to_two_parts(spark):
    df = spark.createDataFrame([("15.18.710.2811",), ("15.10.1",), ("15",), ("",), (None,)], "v STRING")
    assert [r[0] for r in df.select(patch_version("v")).collect()] == ["15.18", "15.10", "15", "", None]


def test_path_segment_percent_encodes(spark):
    df = spark.createDataFrame([("a b/é~*+",)], "v STRING")
    assert df.select(path_segment("v")).collect()[0][0] == "a%20b%2F%C3%A9~%2A%2B"


def test_load_continues_past_a_failed_document(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    pairs = [("a", f"M{i}") for i in range(65)]
    store.append(spark.createDataFrame(pairs, "puuid STRING, matchId STRING"), "match_id")
    rows = [(m, 404 if i == 44 else 200, document(m, [participant("a", 100)], []))
            for i, (_, m) in enumerate(pairs)]
    result = ingest.load_match_facts(spark, store, responses(spark, rows))
    assert result.written == 64
    rejects = store.scan(spark, "rejects").collect()
    assert [(r.request_key, r.reason) for r in rejects] == [("M44", "no_document")]


def test_load_finds_its_pairs_once_and_keeps_odd_ones(spark, tmp_path, monkeypatch):
    store, files, outcomes = Store(str(tmp_path / "store")), [], ingest.pair_outcomes
    monkeypatch.setattr(ingest, "pair_outcomes", lambda pairs, docs: files.extend(pairs.inputFiles()) or outcomes(pairs, docs))
    pairs = [("a", "M1"), ("a", "M1"), ("b", "M1"), (None, "M1"), ("a", None), ("a", "M2")]
    store.append(spark.createDataFrame(pairs, "puuid STRING, matchId STRING"), "match_id")
    rows = responses(spark, [("M1", 200, document("M1", [participant("a", 100), participant(None, 200)], []))])
    result = ingest.load_match_facts(spark, store, rows)
    assert [(r.puuid, r.matchId) for r in result.rows.collect()] == [("a", "M1")] * 2
    rejects = store.scan(spark, "rejects").collect()
    assert sorted((str(r.puuid), str(r.request_key), r.reason) for r in rejects) == [
        ("None", "M1", "missing_participant"), ("a", "M2", "no_document"), ("a", "None", "no_document"), ("b", "M1", "missing_participant")]
    assert files == []  # the two uses of the pairs do not read the store's tables again


def test_fact_match_id_is_the_requested_one(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    store.append(spark.createDataFrame([("a", "AM1_1")], "puuid STRING, matchId STRING"), "match_id")
    doc = document("am1_1", [participant("a", 100)], [])
    first = ingest.load_match_facts(spark, store, responses(spark, [("AM1_1", 200, doc)]))
    assert [r.matchId for r in first.rows.collect()] == ["AM1_1"]
    assert ingest.load_match_facts(spark, store, responses(spark, [("AM1_1", 200, doc)])).written == 0


def test_missing_destination_means_everything_is_pending(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    store.append(spark.createDataFrame([("a", "M1")], "puuid STRING, matchId STRING"), "match_id")
    doc = document("M1", [participant("a", 100)], [])
    assert ingest.load_match_facts(spark, store, responses(spark, [("M1", 200, doc)])).written == 1


def test_corrupt_destination_raises(spark, tmp_path):
    (tmp_path / "store" / "match_fact").mkdir(parents=True)
    (tmp_path / "store" / "match_fact" / "part-0.parquet").write_bytes(b"not parquet")
    store = Store(str(tmp_path / "store"))
    with pytest.raises(Exception):
        store.scan_or_empty(spark, "match_fact").collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_plan_parses_once_and_runs_no_python(spark):
    doc = document("M1", [participant("a", 100)], [team()])
    pairs = spark.createDataFrame([("a", "M1")], "puuid STRING, matchId STRING")
    df = facts_for_pairs(pairs, choose_documents(responses(spark, [("M1", 200, doc)])))
    plan = _plan(df)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pending_pairs_read_only_key_columns_of_facts(spark, data_root):
    from matchlake.sources.store import read_tables

    tables = read_tables(spark, f"{data_root}/sf0.01")
    df = pending_pairs(tables.scan(spark, "match_id"), tables.scan(spark, "match_fact"))
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    fact_scans = [line for line in plan.splitlines() if "match_fact" in line]
    assert fact_scans and all("championName" not in line for line in fact_scans)


def test_win_rates_shuffle_only_measure_columns(spark, data_root):
    from matchlake.sources.store import read_tables

    df = stats.champion_win_rates(read_tables(spark, f"{data_root}/sf0.01").scan(spark, "match_fact"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("goldEarned" not in line for line in exchanges)


def test_row_fingerprint_tells_null_positions_apart(spark):
    from matchlake.schemas import FACT_SCHEMA, FACT_COLUMN_NAMES

    base = [None] * len(FACT_COLUMN_NAMES)
    one, two = list(base), list(base)
    one[0], one[1], one[6] = "m", "p", 5
    two[0], two[1], two[7] = "m", "p", 5
    df = spark.createDataFrame([tuple(one), tuple(two)], FACT_SCHEMA)
    assert stats.distinct_facts(df, ["matchId"]).count() == 2
    assert df.select(*stats.row_fingerprint()).distinct().count() == 2
