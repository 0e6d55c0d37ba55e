"""Analyses that advise players, compared with plain-Python versions of their definitions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import combinations
from statistics import mean, pvariance

import pytest

from matchlake import jobs
from matchlake.plans import builds
from matchlake.plans.sittings import losing_streak_win_rates, losses_before
from matchlake.plans.stats import COACHING_METRICS
from matchlake.schemas import MATCH_RESPONSE_SCHEMA
from tests import brute
from tests.conftest import normalised, spark_rows

SCALES = ["sf0.01", "odd"]


def distinct_facts(tables_dir):
    return [dict(r) for r in {tuple(sorted(r.items(), key=lambda x: x[0])) for r in brute.rows(tables_dir, "match_fact")}]


@pytest.mark.parametrize("scale", SCALES)
def test_item_sets(spark, data_root, scale):
    total, games, wins = Counter(), Counter(), Counter()
    for fact in distinct_facts(f"{data_root}/{scale}"):
        if fact["win"] is None or fact["championName"] is None:
            continue
        total[fact["championName"]] += 1
        held = sorted({fact[f"item{i}"] for i in range(7)} - {None, 0})
        for size in range(2, 8):
            for items in combinations(held, size):
                games[fact["championName"], items] += 1
                wins[fact["championName"], items] += fact["win"]
    want = [(c, items, n, wins[c, items], wins[c, items] / n) for (c, items), n in games.items() if n >= 2 and n * 100 >= total[c]]
    assert want and normalised(spark_rows(jobs.champion_item_sets(spark, f"{data_root}/{scale}"))) == normalised(want)


def plain_losses(games, longest=3_600_000):
    out, by_player = {}, defaultdict(list)
    for puuid, match_id, begun, ended, won in games:
        by_player[puuid].append((begun, match_id, ended, won))
    for puuid, own in by_player.items():
        lost, before = 0, None
        for begun, match_id, ended, won in sorted(own):
            lost = lost + 1 if before and not before[1] and begun - before[0] <= longest else 0
            out[puuid, match_id], before = lost, (ended, won)
    return out


def test_losses_run_on_over_days_without_sorting_all_games(spark):
    hour, day = 3_600_000, 86_400_000
    games = [("a", f"m{i:03}", i * hour, i * hour + hour // 2, i % 60 == 0) for i in range(200)]  # runs over several days
    games += [("b", f"m{i:03}", i * 2 * hour, i * 2 * hour + hour // 2, False) for i in range(30)]  # a break before each
    games += [("c", "m1", day - 5, day + 5, False), ("c", "m2", day - 5, day + 9, False), ("c", "m3", day, day + 1, False),
              ("c", "m4", 2 * day, 2 * day + 1, True), ("c", "m5", 2 * day + 1, 2 * day + 2, False)]
    table = spark.createDataFrame(games, "puuid string, matchId string, begun long, ended long, won boolean")
    got = {(r["puuid"], r["matchId"]): r["losses_before"] for r in losses_before(table).collect()}
    assert got == plain_losses(games) and max(got.values()) == 59


@pytest.mark.parametrize("scale", SCALES)
def test_losing_streaks(spark, data_root, scale):
    games = []
    for match_id, found in brute.documents(f"{data_root}/{scale}").items():
        info, found = found["doc"].get("info") or {}, {}
        if info.get("gameStartTimestamp") is None or info.get("gameEndTimestamp") is None:
            continue
        for p in info.get("participants") or []:
            if p.get("puuid") is not None and p.get("win") is not None:
                found[p["puuid"]] = found.get(p["puuid"], False) or p["win"]
        games += [(puuid, match_id, info["gameStartTimestamp"], info["gameEndTimestamp"], won) for puuid, won in found.items()]
    lost, count, wins = plain_losses(games), Counter(), Counter()
    for puuid, match_id, _, _, won in games:
        count[lost[puuid, match_id]] += 1
        wins[lost[puuid, match_id]] += won
    want = [(n, count[n], wins[n], wins[n] / count[n]) for n in count]
    assert normalised(spark_rows(jobs.losing_streak_win_rates(spark, f"{data_root}/{scale}"))) == normalised(want)


def test_losing_streaks_parse_each_document_once(spark):
    def game(match_id, begun, *players, ended=True):
        info = {"gameStartTimestamp": begun, "participants": [{"puuid": p, "win": win} for p, win in players]}
        return match_id, 200, json.dumps({"info": info | ({"gameEndTimestamp": begun + 1000} if ended else {})}), 1, datetime(2025, 1, 1)

    midnight = 86_400_000
    rows = [game("m1", midnight - 5000, ("a", False), ("b", True), (None, False)), game("m2", midnight - 3000, ("a", False), ("a", False), ("b", None)),
            game("m3", midnight + 5, ("a", False), ("b", False)), game("m4", midnight + 9, ("a", True), ended=False), game(None, midnight + 5000, ("a", True))]
    games = losing_streak_win_rates(spark.createDataFrame(rows + rows[:2], MATCH_RESPONSE_SCHEMA))
    assert sorted(map(tuple, games.collect())) == [(0, 3, 1, 1 / 3), (1, 1, 0, 0.0), (2, 1, 0, 0.0), (3, 1, 1, 1.0)]
    plan = games._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0].splitlines()
    assert sum("Generate explode" in line for line in plan) == 1
    assert not [line for line in plan if "Filter" in line and "from_json" in line]


@pytest.mark.parametrize("scale", SCALES)
def test_coaching_report(spark, data_root, scale):
    level, own = defaultdict(lambda: ([], [])), defaultdict(list)
    for fact in distinct_facts(f"{data_root}/{scale}"):
        if fact["win"] is None or not fact["teamPosition"] or not (fact["gameDuration"] or 0) > 0:
            continue
        for metric in COACHING_METRICS:
            if fact[metric] is not None:
                value = fact[metric] * 60 / fact["gameDuration"]
                level[fact["teamPosition"], metric][fact["win"]].append(value)
                own[fact["puuid"], fact["teamPosition"], metric].append(value)
    want = {}
    for key, values in own.items():
        lost, won = level[key[1:]]
        averages = mean(values), mean(won) if won else None, mean(lost) if lost else None
        spread = pvariance(won + lost)
        room = (averages[1] - averages[0]) * (averages[1] - averages[2]) / spread if won and lost and spread else None
        want[key] = (len(values), *averages, room)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.player_coaching_report(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-6, abs=1e-9), key


@pytest.mark.parametrize("scale", SCALES)
def test_ban_rates(spark, data_root, scale):
    games, bans = Counter(), Counter()
    for found in brute.documents(f"{data_root}/{scale}").values():
        info = found["doc"].get("info") or {}
        if info.get("gameVersion") is None:
            continue
        patch = ".".join(info["gameVersion"].split(".")[:2])
        games[patch] += 1
        for champion in {b.get("championId") for t in info.get("teams") or [] for b in t.get("bans") or []}:
            bans[patch, champion] += 1
    want = [(p, c, n, games[p], n / games[p]) for (p, c), n in bans.items() if c is not None and c > 0]
    assert normalised(spark_rows(jobs.champion_ban_rates(spark, f"{data_root}/{scale}"))) == normalised(want)


@pytest.mark.parametrize("scale", SCALES)
def test_reject_summary_adds_up(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = jobs.reject_summary(spark, tables_dir).collect()
    assert sum(r["rejects"] for r in got) == jobs.response_rejects(spark, tables_dir).count()
    days = Counter(("match", r["fetched_at"].astimezone(timezone.utc).date() if r["fetched_at"].tzinfo else r["fetched_at"].date())
                   for r in brute.rows(tables_dir, "match_response"))
    assert all(r["responses"] == days["match", r["day"]] for r in got if r["source"] == "match")


def test_recommendations_are_new_and_as_good_as_popularity(spark, data_root):
    facts = brute.rows(f"{data_root}/sf0.1", "match_fact")
    found = builds.champion_recommendations(spark, jobs._facts(spark, f"{data_root}/sf0.1"))
    train, games, hidden = defaultdict(set), Counter(), defaultdict(set)
    for f in facts:
        if f["championName"] is not None and f["matchId"][-1] not in "01":
            train[f["puuid"]].add(f["championName"])
            games[f["championName"]] += 1
    for f in facts:
        if f["championName"] is not None and f["matchId"][-1] in "01" and f["puuid"] in train:
            hidden[f["puuid"]] |= {f["championName"]} - train[f["puuid"]]
    got = defaultdict(dict)
    for row in found.rows.collect():
        got[row["puuid"]][row["rank"]] = row["championName"]
    assert got.keys() == {p for p, pool in train.items() if len(pool) < len(games)}
    for puuid, ranks in got.items():
        assert sorted(ranks) == list(range(1, min(10, len(games) - len(train[puuid])) + 1))
        assert len(set(ranks.values())) == len(ranks) and not set(ranks.values()) & train[puuid]
    tested = [p for p, new in hidden.items() if new]
    assert found.hit_share == pytest.approx(mean(bool(set(got[p].values()) & hidden[p]) for p in tested))
    popular = mean(bool(set(sorted(games.keys() - train[p], key=lambda c: (-games[c], c))[:10]) & hidden[p]) for p in tested)
    assert found.popular_hit_share == pytest.approx(popular) and found.hit_share >= 0.9 * popular
    assert spark.read.parquet(f"{found.model}/lifts").count() and spark.read.parquet(f"{found.model}/quality").count() == 1
