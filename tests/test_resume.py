"""A fetch that stops and goes on. Names, IDs and answers are made up for the tests."""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from matchlake.plans import resume
from matchlake.plans.listings import listing_coverage
from matchlake.plans.reports import response_rejects
from matchlake.plans.resume import ResumableFetch, due_listings, fetch_and_load
from matchlake.schemas import (
    ACCOUNT_RESPONSE_SCHEMA,
    ID_PAGE_RESPONSE_SCHEMA,
    MATCH_RESPONSE_SCHEMA,
    PLAYER_REQUEST_SCHEMA,
    PLAYER_SCHEMA,
)
from matchlake.sources.http import ServiceClient, match_path
from matchlake.sources.store import Store
from tests.test_edge_cases import document, participant, team

DAY = datetime(2025, 1, 1)
BASE = "https://service.test"


@dataclass(frozen=True)
class Service:
    """Two accounts; the first has 250 listed matches, of which three are documents. It writes each
    request to ``calls`` and refuses the key from ``refuse_from`` on."""

    calls: str
    refuse: str = "nothing"

    def open(self, urls):
        return self

    def get(self, url, headers, timeout):
        with open(self.calls, "a") as out:
            out.write(url + "\n")
        if re.search(self.refuse, url):
            return 401, "", {}
        if found := re.search("by-riot-id/(.*)/(.*)", url):
            name = found[1].lower()
            return (200, json.dumps({"puuid": f"p-{name}", "gameName": name.title(), "tagLine": "EU"}), {}) if name != "gone" else (404, "{}", {})
        if found := re.search("by-puuid/(.*)/ids.*start=([0-9]+)", url):
            ids = [f"AM1_{i}" for i in range(250 if found[1] == "p-ann" else 0)]
            return 200, json.dumps(ids[int(found[2]):int(found[2]) + 100]), {}
        number = int(url.rpartition("_")[2])
        if number == 3:
            return 429, "", {}
        parts = [participant("p-ann", 100), participant("x", 200)]
        return (200, document(f"AM1_{number}", parts, [team(), team()]), {}) if number < 3 else (503, "busy", {})


def fetch_with(spark, folder, refuse="nothing"):
    client = ServiceClient("test-key", Service(f"{folder}/calls", refuse), BASE, 0, 2, max_attempts=3, sleep=lambda s: None)
    return ResumableFetch(spark, Store(f"{folder}/landing"), client, batch=100, most_pages=1)


def calls(folder):
    with open(f"{folder}/calls") as lines:
        found = lines.read().split()
    open(f"{folder}/calls", "w").close()
    return found


def test_stopped_fetch_keeps_its_answers_and_sends_only_the_rest(spark, tmp_path):
    requests = spark.createDataFrame([(i, n, "EU", None, DAY) for i, n in enumerate(["ann", "ANN", "ben", "gone"])], PLAYER_REQUEST_SCHEMA)
    store = Store(f"{tmp_path}/store")
    with pytest.raises(PythonException, match="401"):
        fetch_and_load(fetch_with(spark, tmp_path, refuse="start=200"), store, requests)
    first = calls(tmp_path)
    assert sum("by-riot-id" in c for c in first) == 3 and store.scan(spark, "player").count() == 2
    report = fetch_and_load(fetch_with(spark, tmp_path), store, requests).collect()
    second = calls(tmp_path)
    assert [c.rpartition("/")[2] for c in second if "by-riot-id/gone" in c] == ["EU"]
    assert not [c for c in second if "by-riot-id/ann" in c.lower() or "start=0" in c and "p-ann" in c]
    assert [tuple(r) for r in report] == [("players", 1, 1, 0, 0), ("match_ids", 2, 0, 0, 250), ("matches", 250, 246, 1, 3)]
    rejects = store.scan(spark, "rejects")
    assert rejects.where("stage = 'match' and status = 503").count() == 246
    again = fetch_and_load(fetch_with(spark, tmp_path), store, requests).collect()
    assert [r["written_rows"] for r in again] == [0, 0, 0] and again[1]["requests"] == 0
    assert len(set(calls(tmp_path))) == 1 + 247


def test_first_missing_page_of_each_listing(spark):
    players = spark.createDataFrame([("n", "t", p) for p in ["none", "gap", "done", "failed", "junk", "odd", "short", "gap"]], PLAYER_SCHEMA)
    pages = [("gap", 0, 200, '["a"]'), ("gap", 0, 200, '["a"]'), ("gap", 200, 200, "[]"), ("done", 0, 200, '["a"]'), ("done", 100, 200, "[]"),
             ("failed", 0, 200, '["a"]'), ("failed", 100, 500, "[]"), ("junk", 0, 200, "[] junk"), ("odd", 50, 200, "[]"),
             ("short", 0, 200, '["a"]'), ("short", 100, 200, '["b"]'), ("stranger", 0, 200, '["a"]')]
    table = spark.createDataFrame([(p, s, 100, 420, "ranked", status, body, 1, DAY) for p, s, status, body in pages], ID_PAGE_RESPONSE_SCHEMA)
    table = table.unionByName(spark.createDataFrame([("none", 0, 100, 440, "ranked", 200, "[]", 1, DAY)], ID_PAGE_RESPONSE_SCHEMA))
    got = {r["puuid"]: r["start"] for r in due_listings(players, table).collect()}
    assert got == {"none": 0, "gap": 100, "failed": 100, "junk": 0, "odd": 0, "short": 200}


def test_listing_is_complete_only_without_a_missing_page(spark):
    cases = {"whole": ([(0, 200, '["a"]'), (100, 200, "[]")], True), "no first": ([(100, 200, "[]")], False),
             "failed between": ([(0, 200, '["a"]'), (50, 500, ""), (100, 200, "[]")], True),
             "gap": ([(0, 200, '["a"]'), (200, 200, '["b"]'), (300, 200, "[]")], False), "junk": ([(0, 200, "[] junk")], False),
             "odd empty": ([(0, 200, '["a"]'), (150, 200, "[]")], False), "empty": ([(0, 200, "[]")], True)}
    players = spark.createDataFrame([("n", "t", p) for p in cases], PLAYER_SCHEMA)
    pages = spark.createDataFrame([(p, s, 200, 420, "ranked", status, body, 1, DAY) for p, (rows, _) in cases.items()
                                   for s, status, body in rows], ID_PAGE_RESPONSE_SCHEMA)
    got = {r["puuid"]: r["complete"] for r in listing_coverage(players, pages).collect()}
    assert got == {p: complete for p, (_, complete) in cases.items()}
    empty = spark.createDataFrame([], MATCH_RESPONSE_SCHEMA)
    rejected = response_rejects(spark.createDataFrame([], ACCOUNT_RESPONSE_SCHEMA), pages, empty).collect()
    assert sorted((r["request_key"], r["reason"]) for r in rejected) == [("failed between@50", "status"), ("junk@0", "body")]


def test_long_listing_skips_landed_pages_without_reading_all_of_them_again(spark, tmp_path, monkeypatch):
    reads, landed = [], ResumableFetch.landed
    monkeypatch.setattr(ResumableFetch, "landed", lambda self, name: reads.append(name) or landed(self, name))
    fetch = fetch_with(spark, tmp_path)
    pages = [("p-ann", 100, 200, '["a"]'), ("p-ann", 100, 200, '["a"]'), ("p-ann", 200, 500, None), ("p-ann", 50, 200, "[]")]
    fetch.landing.append(spark.createDataFrame([(p, s, 100, 420, "ranked", status, body, 1, DAY) for p, s, status, body in pages],
                                               ID_PAGE_RESPONSE_SCHEMA), "id_page_response")
    players = [("Ann", "EU", "p-ann"), ("Ann", "NA", "p-ann"), ("Ben", "EU", "p-ben"), ("Gone", "EU", None)]
    fetch.listings(spark.createDataFrame(players, PLAYER_SCHEMA))
    sent = [re.search("by-puuid/(.*)/ids.*start=([0-9]+)", url).groups() for url in calls(tmp_path)]
    assert sorted(sent) == [("p-ann", "0"), ("p-ann", "200"), ("p-ann", "300"), ("p-ben", "0")]
    assert reads.count("id_page_response") == 2  # one more for each turn would grow with the longest listing


def test_resumed_fetch_finds_what_is_due_once(spark, tmp_path, monkeypatch):
    found = []
    for name in ("due_accounts", "due_listings", "due_matches"):
        monkeypatch.setattr(resume, name, lambda *args, f=getattr(resume, name): found.append(f.__name__) or f(*args))
    fetch = fetch_with(spark, tmp_path)
    fetch.landing.append(spark.createDataFrame([("AM1_1", 200, "{}", 1, DAY), ("AM1_2", 200, "[]", 1, DAY)], MATCH_RESPONSE_SCHEMA), "match_response")
    requests = spark.createDataFrame([(i, n, "EU", None, DAY) for i, n in enumerate(["ann", "ben", "BEN", None])], PLAYER_REQUEST_SCHEMA)
    players = spark.createDataFrame([("Ann", "EU", "p-ann"), ("Ann", "EU", "p-ann"), ("Gone", "EU", None)], PLAYER_SCHEMA)
    pairs = [("p-ann", "AM1_0"), ("p-ann", "AM1_1"), ("p-ann", "AM1_2"), ("p-ann", "AM1_2"), (None, "AM1_5"), ("p-ann", None)]
    pairs = spark.createDataFrame(pairs, "puuid string, matchId string")
    due = resume.resume_fetch(fetch, requests, players, pairs, pairs.where("matchId = 'AM1_0'"))
    assert sorted(map(tuple, due.collect())) == [
        ("account", "BEN#EU", None), ("ids", "p-ann", 0), ("match", "AM1_2", None), ("match", "AM1_5", None)]
    assert sorted(found) == ["due_accounts", "due_listings", "due_matches"]


def test_batches_are_separate_ranges_and_hold_every_request_once(spark, tmp_path):
    fetch = fetch_with(spark, tmp_path)
    due = spark.range(950).selectExpr("concat('AM1_', id) AS matchId")
    batches = [[row.matchId for row in part.collect()] for part in fetch._batches(due, match_path("matchId"))]
    places = [[zlib.crc32(f"/lol/match/v5/matches/{name}".encode()) for name in part] for part in batches]
    assert len(batches) == 10 and sorted(sum(batches, [])) == sorted(f"AM1_{i}" for i in range(950))
    assert all(max(before) < min(after) for before, after in zip(places, places[1:]))
    assert list(fetch._batches(due.limit(0), match_path("matchId"))) == []
