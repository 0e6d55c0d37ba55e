"""Queries whose results SQL cannot state well (Unicode keys, nested documents, pairs, graphs)
compared with the plain-Python versions in :mod:`tests.brute`."""

from __future__ import annotations

from collections import Counter, defaultdict
from urllib.parse import quote

import pytest

from matchlake import jobs
from matchlake.plans import ingest
from matchlake.sources.store import STORE_TABLES, Store, read_tables
from tests import brute

SCALES = ["sf0.01", "odd"]


def _multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_player_identity_key(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = Counter((r["request_id"], brute.key(r["gameName"], r["tagLine"]))
                       for r in brute.rows(d, "player_request"))
    assert _multiset(jobs.player_identity_key(spark, d)) == expected


def _new_keys(d):
    stored = {brute.key(p["gameName"], p["tagLine"]) for p in brute.rows(d, "player")}
    first = {}
    for r in brute.rows(d, "player_request"):
        k = brute.key(r["gameName"], r["tagLine"])
        if k is None or k in stored:
            continue
        rank = (r["requested_at"], r["request_id"])
        if k not in first or rank < first[k][0]:
            first[k] = (rank, r)
    return {k: v[1] for k, v in first.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_new_player_requests(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = Counter((k, r["request_id"], r["gameName"], r["tagLine"]) for k, r in _new_keys(d).items())
    assert _multiset(jobs.new_player_requests(spark, d)) == expected


def _latest_lookup(d):
    latest = {}
    for r in brute.rows(d, "account_response"):
        k = brute.key(r["gameName"], r["tagLine"])
        if k is None:
            continue
        rank = (-r["fetched_at"].timestamp(), r["body"] or "")
        if k not in latest or rank < latest[k][0]:
            latest[k] = (rank, r)
    out = {}
    for k, (_, r) in latest.items():
        body = brute.load_json(r["body"])
        ok = (r["status"] == 200 and isinstance(body, dict)
              and all(body.get(f) is not None for f in ("puuid", "gameName", "tagLine")))
        out[k] = (r, body if ok else None)
    return out


def _staged_store(spark, d, tmp_path) -> Store:
    store = Store(str(tmp_path / "store"))
    for name in STORE_TABLES:
        store.append(read_tables(spark, d).scan(spark, name), name)
    return store


@pytest.mark.parametrize("scale", SCALES)
def test_register_players_appends_new_accounts_once(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    lookups = _latest_lookup(d)
    expected = Counter()
    for k in _new_keys(d):
        if k in lookups and lookups[k][1] is not None:
            body = lookups[k][1]
            expected[(k, body["gameName"], body["tagLine"], body["puuid"])] += 1
    store = _staged_store(spark, d, tmp_path)
    stored = {(p["gameName"], p["tagLine"], p["puuid"]) for p in brute.rows(d, "player")}
    before = store.scan(spark, "player").count()
    added = ingest.register_players(spark, store, read_tables(spark, d).scan(spark, "player_request"),
                                    read_tables(spark, d).scan(spark, "account_response"))
    assert _multiset(added.rows) == expected
    assert added.written == sum(expected.values())
    assert store.scan(spark, "player").count() == before + sum(expected.values())
    assert {tuple(r) for r in store.scan(spark, "player").collect()} == stored | {k[1:] for k in expected}
    rejects = store.scan_or_empty(spark, "rejects").filter("stage = 'account'").count()
    assert rejects == len(_new_keys(d)) - sum(expected.values())
    again = ingest.register_players(spark, store, read_tables(spark, d).scan(spark, "player_request"),
                                    read_tables(spark, d).scan(spark, "account_response"))
    assert again.written == 0


def enc(value: str) -> str:
    return quote(value, safe="")


@pytest.mark.parametrize("scale", SCALES)
def test_build_fetch_requests(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = Counter()
    for k, r in _new_keys(d).items():
        expected[("account", k, f"/riot/account/v1/accounts/by-riot-id/{enc(r['gameName'])}/{enc(r['tagLine'])}")] += 1
    for puuid in {p["puuid"] for p in brute.rows(d, "player") if p["puuid"] is not None}:
        expected[("ids", puuid, f"/lol/match/v5/matches/by-puuid/{enc(puuid)}/ids?queue=420&type=ranked&start=0&count=100")] += 1
    for m in {m for _, m in brute.pending(d) if m is not None}:
        expected[("match", m, f"/lol/match/v5/matches/{enc(m)}")] += 1
    assert _multiset(jobs.build_fetch_requests(spark, d)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_response_rejects(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = Counter()
    for source, table, shape, key in [
        ("account", "account_response", dict, lambda r: brute.key(r["gameName"], r["tagLine"])),
        ("ids", "id_page_response", list, lambda r: f"{r['puuid']}@{r['start']}"),
        ("match", "match_response", dict, lambda r: r["matchId"]),
    ]:
        for r in brute.rows(d, table):
            if r["status"] != 200:
                reason = "status"
            elif not isinstance(brute.load_json(r["body"]), shape):
                reason = "body"
            else:
                continue
            expected[(source, key(r), r["status"], reason, r["fetched_at"].replace(tzinfo=None))] += 1
    got = Counter((s, k, st, rs, f.replace(tzinfo=None)) for s, k, st, rs, f in
                  jobs.response_rejects(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_listing_coverage(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pages = defaultdict(list)
    for r in brute.rows(d, "id_page_response"):
        if r["queue"] == 420 and r["type"] == "ranked":
            pages[r["puuid"]].append(r)
    expected = set()
    for puuid in {p["puuid"] for p in brute.rows(d, "player") if p["puuid"] is not None}:
        mine = pages.get(puuid, [])
        ids = set()
        ok_starts, empty_starts = set(), set()
        for r in mine:
            body = brute.load_json(r["body"])
            if r["status"] == 200 and isinstance(body, list):
                ids.update(x for x in body if x is not None)
                ok_starts.add(r["start"])
                if not body:
                    empty_starts.add(r["start"])
        complete = False
        if empty_starts:
            end = min(empty_starts)
            size = max(r["count"] for r in mine)
            complete = all(s in ok_starts for s in range(0, end, size))
        failures = sorted((r["start"], r["fetched_at"], r["status"]) for r in mine if r["status"] != 200)
        expected.add((puuid, len(mine), len(ids), complete, failures[0][2] if failures else None))
    assert set(tuple(r) for r in jobs.listing_coverage(spark, d).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_pending_match_facts_flatten_all_columns(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = Counter(brute.facts_for(brute.pending(d), brute.documents(d)))
    assert _multiset(jobs.pending_match_facts(spark, d)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_match_documents(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pairs = {(m["puuid"], m["matchId"]) for m in brute.rows(d, "match_id") if m["matchId"] is not None}
    expected = Counter(brute.facts_for(sorted(pairs, key=str), brute.documents(d)))
    assert _multiset(jobs.flatten_match_documents(spark, d)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_all_participants_and_team_outcomes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    docs = brute.documents(d)
    facts, teams, runes = Counter(), Counter(), Counter()
    for match_id, entry in docs.items():
        for p in brute.participants(entry["doc"]):
            facts[brute.fact_row(match_id, entry["doc"], p)] += 1
            t = brute.team_values(entry["doc"], p)
            teams[(match_id, p.get("puuid"), p.get("teamId"), t["team_index"],
                   *[t[c] for c, _ in brute.FEAT_COLUMNS], *[t[c] for c, _ in brute.OBJECTIVE_COLUMNS])] += 1
            runes[(match_id, p.get("puuid"), *brute.runes(p).values())] += 1
    assert _multiset(jobs.flatten_all_participants(spark, d)) == facts
    assert _multiset(jobs.team_outcomes(spark, d)) == teams
    assert _multiset(jobs.rune_pages(spark, d)) == runes


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_teammates(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = {(a, b, g, w) for (a, b), (g, w) in brute.teammates(brute.documents(d)).items()}
    assert set(tuple(r) for r in jobs.frequent_teammates(spark, d).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_lane_matchups(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = {(*k, g, w, w / g) for k, (g, w) in brute.lane_rows(brute.documents(d)).items()}
    got = {(p, c, o, g, w, round(r, 12)) for p, c, o, g, w, r in jobs.lane_matchups(spark, d).collect()}
    assert got == {(p, c, o, g, w, round(r, 12)) for p, c, o, g, w, r in expected}


@pytest.mark.parametrize("scale", SCALES)
def test_coplay_components(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = {(x, c, n) for x, (c, n) in brute.components(brute.documents(d)).items()}
    assert set(tuple(r) for r in jobs.coplay_components(spark, d).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_measures_within_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    facts = brute.rows(d, "match_fact")
    players = defaultdict(set)
    for f in facts:
        if f["championName"] is not None and f["puuid"] is not None:
            players[f["championName"]].add(f["puuid"])
    got = dict(jobs.approx_distinct_players_by_champion(spark, d).collect())
    assert set(got) == {f["championName"] for f in facts if f["championName"] is not None}
    for champion, exact in players.items():
        allowed = 5 if len(exact) < 100 else 0.05 * len(exact)
        assert abs(got[champion] - len(exact)) <= allowed
    damage = defaultdict(list)
    for f in facts:
        if f["totalDamageDealtToChampions"] is not None:
            damage[f["teamPosition"]].append(f["totalDamageDealtToChampions"])
    for position, n, *quantiles in jobs.approx_damage_quantiles(spark, d).collect():
        values = sorted(damage[position])
        assert n == len(values)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
