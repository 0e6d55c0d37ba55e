"""The fetch source against an in-process scripted service: retries, paging, errors, budget."""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

import pytest
from pyspark.errors import PythonException

from matchlake.sources.http import (
    PART_CHARS,
    RAW_RESPONSE_SCHEMA,
    ServiceClient,
    _frames,
    fetch_id_pages,
    fetch_matches,
    fetch_paths,
    route_responses,
)

BASE = "https://service.test"


@dataclass(frozen=True)
class ScriptedTransport:
    """Answers each URL from a fixed script of (status, body) replies, in order; the last
    reply repeats. The replies are made up for the tests."""

    script: dict = field(default_factory=dict)
    default: tuple = (404, '{"status": {"status_code": 404}}')

    def open(self, urls):
        return ScriptedSession({u: list(r) for u, r in self.script.items()}, self.default)


class ScriptedSession:
    def __init__(self, script, default):
        self.script, self.default, self.calls = script, default, []

    def get(self, url, headers, timeout):
        assert set(headers) == {"X-Riot-Token"} and headers["X-Riot-Token"]
        self.calls.append(url)
        replies = self.script.get(url)
        if not replies:
            return self.default[0], self.default[1], {}
        status, body = replies.pop(0) if len(replies) > 1 else replies[0]
        return status, body, {}


def client(script, **kw) -> ServiceClient:
    return ServiceClient(api_key="test-key", transport=ScriptedTransport(script), base_url=BASE,
                         requests_per_second=0, partitions=2, sleep=lambda s: None, **kw)


def test_throttled_request_is_retried_until_it_succeeds(spark):
    url = BASE + "/lol/match/v5/matches/AM1_1"
    script = {url: [(429, ""), (429, ""), (200, '{"metadata": {}}')]}
    pending = spark.createDataFrame([("p", "AM1_1")], "puuid STRING, matchId STRING")
    row = fetch_matches(pending, client(script)).collect()[0]
    assert (row.status, row.attempts, row.body) == (200, 3, '{"metadata": {}}')


def test_throttling_stops_after_max_attempts(spark):
    url = BASE + "/lol/match/v5/matches/AM1_1"
    pending = spark.createDataFrame([("p", "AM1_1")], "puuid STRING, matchId STRING")
    row = fetch_matches(pending, client({url: [(429, "")]}, max_attempts=4)).collect()[0]
    assert (row.status, row.attempts) == (429, 4)


def test_failed_lookup_is_a_rejected_row(spark):
    requests = spark.createDataFrame([("match", "AM1_9", "/lol/match/v5/matches/AM1_9")],
                                     "kind STRING, request_key STRING, path STRING")
    ok, rejected = route_responses(fetch_paths(requests, client({})))
    assert ok.count() == 0 and rejected.collect()[0].status == 404


def _pages(puuid, n, page=100):
    ids = [f"AM1_{i}" for i in range(n)]
    script = {}
    start = 0
    while True:
        chunk = ids[start:start + page]
        url = f"{BASE}/lol/match/v5/matches/by-puuid/{puuid}/ids?queue=420&type=ranked&start={start}&count={page}"
        script[url] = [(200, json.dumps(chunk))]
        if not chunk:
            return script
        start += page


@pytest.mark.parametrize("n,requests", [(0, 1), (1, 2), (100, 2), (101, 3), (250, 4)])
def test_listing_reads_until_an_empty_page(spark, n, requests):
    players = spark.createDataFrame([("p1",)], "puuid STRING")
    pages = fetch_id_pages(players, client(_pages("p1", n))).collect()
    assert len(pages) == requests
    assert sum(len(json.loads(p.body)) for p in pages) == n
    assert [p.start for p in sorted(pages, key=lambda p: p.start)] == [100 * i for i in range(requests)]


def test_failed_page_ends_only_that_players_listing(spark):
    script = _pages("p1", 150)
    second = f"{BASE}/lol/match/v5/matches/by-puuid/p1/ids?queue=420&type=ranked&start=100&count=100"
    script[second] = [(500, '{"status": {"status_code": 500}}')]
    script.update(_pages("p2", 5))
    players = spark.createDataFrame([("p1",), ("p2",)], "puuid STRING")
    pages = fetch_id_pages(players, client(script)).collect()
    p1 = sorted((p.start, p.status) for p in pages if p.puuid == "p1")
    assert p1 == [(0, 200), (100, 500)]
    assert sorted(p.start for p in pages if p.puuid == "p2") == [0, 100]


def test_bad_key_fails_the_job(spark):
    url = BASE + "/lol/match/v5/matches/AM1_1"
    pending = spark.createDataFrame([("p", "AM1_1")], "puuid STRING, matchId STRING")
    with pytest.raises(PythonException, match="check the API key"):
        fetch_matches(pending, client({url: [(403, "")]})).collect()


def test_pacing_keeps_each_partition_within_its_share(monkeypatch):
    from matchlake.sources import http

    clock = [0.0]
    monkeypatch.setattr(http.time, "monotonic", lambda: clock[0])

    def sleep(seconds):
        clock[0] += seconds

    c = ServiceClient(api_key="test-key", transport=ScriptedTransport({}), base_url=BASE,
                      requests_per_second=10.0, partitions=4, sleep=sleep)
    pacer = http._Pacer(c)
    sent = []
    for _ in range(5):
        pacer.wait()
        sent.append(clock[0])
    gaps = [b - a for a, b in zip(sent, sent[1:])]
    assert all(abs(g - 0.4) < 1e-9 for g in gaps)


def test_api_key_appears_in_no_row_or_plan(spark):
    secret = "made-up-test-key-5b1e"  # made up for the test, not a real credential
    c = ServiceClient(api_key=secret, transport=ScriptedTransport({}), base_url=BASE, requests_per_second=0,
                      partitions=2, sleep=lambda s: None)
    pending = spark.createDataFrame([("p", "AM1_1"), ("q", "AM1_2")], "puuid STRING, matchId STRING")
    fetched = fetch_matches(pending, c)
    assert all(secret not in str(v) for row in fetched.collect() for v in row)
    assert secret not in fetched._jdf.queryExecution().toString()


@pytest.mark.parametrize("page", [3, 100, 250])
def test_listed_ids_do_not_depend_on_page_size(spark, page):
    players = spark.createDataFrame([("p1",)], "puuid STRING")
    pages = fetch_id_pages(players, client(_pages("p1", 250, page=page)), page_size=page).collect()
    ids = [i for p in sorted(pages, key=lambda p: p.start) for i in json.loads(p.body)]
    assert ids == [f"AM1_{i}" for i in range(250)]
    assert len(pages) == -(-250 // page) + 1


def test_answers_leave_a_task_in_small_parts():
    columns = RAW_RESPONSE_SCHEMA.fieldNames()
    answers = (("match", str(i), f"/{i}", 200, "x" * 100_000, 1, None) for i in range(100))
    parts = list(_frames(answers, columns, body=4))
    assert [key for part in parts for key in part["request_key"]] == [str(i) for i in range(100)]
    assert max(part["body"].str.len().sum() for part in parts) <= PART_CHARS + 100_000


def test_tasks_send_separate_ranges_in_order(spark):
    requests = spark.range(200).selectExpr("'match' AS kind", "string(id) AS request_key", "concat('/', id) AS path")
    sent = [zlib.crc32(row.path.encode()) for row in fetch_paths(requests, client({})).collect()]
    assert len(sent) == 200 and sent == sorted(sent)
