"""Daily team ratings, compared with a version that goes through the days one by one."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

import pytest

from matchlake import jobs
from matchlake.plans import ratings
from matchlake.plans.ratings import daily_batch_ratings
from tests import brute

DAY = 86_400_000


def day_by_day(documents):
    days = defaultdict(list)
    for doc in documents:
        info = doc.get("info") or {}
        parts = info.get("participants") or []
        ids = {p.get("puuid") for p in parts} - {None}
        teams = Counter(p.get("teamId") for p in parts)
        if info.get("gameCreation") is not None and len(parts) == len(ids) == 10 and teams == {100: 5, 200: 5}:
            days[info["gameCreation"] // DAY].append(parts)
    rating, games = defaultdict(lambda: 1500.0), Counter()
    for _, played in sorted(days.items()):
        scores = defaultdict(list)
        for parts in played:
            a, b = (mean(rating[p["puuid"]] for p in parts if p["teamId"] == team) for team in (100, 200))
            result = any(p.get("win") for p in parts if p["teamId"] == 100) - 1 / (1 + 10 ** ((b - a) / 400))
            for p in parts:
                scores[p["puuid"]].append(result if p["teamId"] == 100 else -result)
        for puuid, found in scores.items():
            rating[puuid] += 32 * mean(found)
            games[puuid] += len(found)
    return {puuid: (rating[puuid], n) for puuid, n in games.items()}


def check(result, want):
    rows = result.collect()
    got = {r["puuid"]: (r["rating"], r["games"]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for puuid, (rating, games) in want.items():
        assert got[puuid] == (pytest.approx(rating, abs=1e-7), games)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_going_day_by_day(spark, data_root, scale):
    want = day_by_day(found["doc"] for found in brute.documents(f"{data_root}/{scale}").values())
    assert want
    check(jobs.daily_batch_ratings(spark, f"{data_root}/{scale}"), want)


def test_long_chains_and_games_that_are_not_rated(spark):
    def game(created, players, left=5, win=True):
        return {"info": {"gameCreation": created, "participants": [
            {"puuid": p, "teamId": 100 if i < left else 200, "win": win == (i < left)} for i, p in enumerate(players)]}}

    names = [f"p{i}" for i in range(14)]
    # The same players meet on 120 days, and the first ones keep winning, also before 1970.
    docs = [game((d - 3) * DAY + 7, [names[(i * (d % 3 + 1) + i // 7) % 14] for i in range(10)], win=d % 5 != 0) for d in range(120)]
    docs += [game(None, names[:10]), game(5, names[:9]), game(5, names[:10], left=4), game(5, [None, *names[:9]]), game(5, [names[0]] * 10)]
    rows = [(f"m{i}", 200, json.dumps(doc), 1, datetime(2024, 1, 1)) for i, doc in enumerate(docs)]
    table = spark.createDataFrame(rows, "matchId string, status int, body string, attempts int, fetched_at timestamp")
    want = day_by_day(docs)
    assert max(n for _, n in want.values()) >= 60
    check(daily_batch_ratings(spark, table), want)
    assert daily_batch_ratings(spark, table.limit(0)).count() == 0


def test_passes_move_numbers_and_no_names(spark, data_root, monkeypatch):
    seen, rate = [], ratings._rate
    monkeypatch.setattr(ratings, "_rate", lambda *tables: seen.extend(tables) or rate(*tables))
    assert jobs.daily_batch_ratings(spark, f"{data_root}/sf0.001").count()
    assert seen and not [kind for table in seen for _, kind in table.dtypes if kind == "string"]
