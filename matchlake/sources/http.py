"""Fetching from the remote match service on the executors, under one shared rate limit.

Requests are rows of a DataFrame; ``mapInPandas`` sends them from a fixed number of partitions,
each holding one transport session and an equal share of the request budget, so the whole job
never exceeds ``requests_per_second``. A throttled response (429) or a broken connection is retried
after the service's ``Retry-After`` (or ``throttle_wait_s``) up to ``max_attempts``; every final response,
good or bad, lands as one raw row with its status, body and number of attempts. 401 and 403 end
the job at once, since a bad key fails every request. Tasks pass answers on in small parts, so their
memory does not depend on the number of requests.

Because a task may be retried after an executor is lost, a request can be sent more than once
(at-least-once). Land the raw rows in a table and derive everything else from that table, so no
later action sends them again. The API key lives only in the client object, never in a column,
URL or Spark setting.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from itertools import islice
from typing import Protocol
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import path_segment
from matchlake.schemas import (
    ACCOUNT_RESPONSE_SCHEMA,
    ID_PAGE_RESPONSE_SCHEMA,
    MATCH_RESPONSE_SCHEMA,
    struct_of,
)

RAW_RESPONSE_SCHEMA = struct_of([
    ("kind", "string"), ("request_key", "string"), ("path", "string"), ("status", "int"),
    ("body", "string"), ("attempts", "int"), ("fetched_at", "timestamp"),
])


# A task passes its answers on whenever it has this much text.
PART_CHARS = 1_000_000


class Session(Protocol):
    """One partition's connection to the service."""

    def get(self, url: str, headers: dict[str, str], timeout: float) -> tuple[int, str, dict[str, str]]:
        """Send one GET; return status, body text and response headers."""


class Transport(Protocol):
    """Opens sessions; picklable, so it travels to executors inside the client."""

    def open(self, urls: list[str]) -> Session:
        """Open a session for some of a partition's requests. ``urls`` lists the URLs it will send, or
        for paged listings the URL each player's pages start with, in the order of ``send_order``."""


class UrllibSession:
    """GET requests through ``urllib``; HTTP errors come back as statuses, not exceptions."""

    def get(self, url: str, headers: dict[str, str], timeout: float) -> tuple[int, str, dict[str, str]]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8"), dict(response.headers)
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), dict(err.headers or {})


@dataclass(frozen=True)
class UrllibTransport:
    """HTTPS through the standard library; one session object per partition."""

    def open(self, urls: list[str]) -> Session:
        return UrllibSession()


class FatalStatus(RuntimeError):
    """The service rejected the credentials; no further request can succeed."""


@dataclass(frozen=True)
class ServiceClient:
    """Everything a task needs to call the service. Picklable; the key stays inside it."""

    api_key: str
    transport: Transport = field(default_factory=UrllibTransport)
    base_url: str = "https://americas.api.riotgames.com"
    requests_per_second: float = 20.0
    partitions: int = 4
    throttle_wait_s: float = 30.0
    max_attempts: int = 10
    timeout_s: float = 10.0
    sleep: Callable[[float], None] = time.sleep

    def headers(self) -> dict[str, str]:
        return {"X-Riot-Token": self.api_key}


class _Pacer:
    """Spaces requests so one partition stays within its share of the budget."""

    def __init__(self, client: ServiceClient):
        self.interval = client.partitions / client.requests_per_second if client.requests_per_second else 0.0
        self.sleep = client.sleep
        self.next_at = 0.0

    def wait(self) -> None:
        now = time.monotonic()
        if self.next_at > now:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def _retry_wait(headers: dict[str, str] | None, default: float) -> float:
    """Seconds to wait by ``Retry-After``, which names seconds or a date."""
    value = ((headers or {}).get("Retry-After") or "").strip()
    try:
        return max(0.0, float(value))
    except ValueError:
        pass
    try:
        until = parsedate_to_datetime(value)
    except ValueError:
        return default
    return max(0.0, (until.replace(tzinfo=until.tzinfo or timezone.utc) - _now()).total_seconds())


def _call(client: ServiceClient, session: Session, pacer: _Pacer, url: str) -> tuple[int | None, str, int]:
    attempts = 0
    while True:
        attempts += 1
        pacer.wait()
        try:
            status, body, headers = session.get(url, client.headers(), client.timeout_s)
        except (OSError, HTTPException) as err:
            status, body, headers = None, f'{{"error": "{type(err).__name__}"}}', {}
        if status in (401, 403):
            raise FatalStatus(f"service answered {status}; check the API key")
        if status in (None, 429) and attempts < client.max_attempts:
            client.sleep(_retry_wait(headers, client.throttle_wait_s))
            continue
        return status, body, attempts


def _now() -> datetime:
    """The current instant, time-zone aware, so Spark stores it correctly whatever the session zone."""
    return datetime.now(timezone.utc)


def send_order(path: Column) -> Column:
    """The number by which requests are dealt to batches and tasks, and sorted in a task.

    It spreads them evenly. A transport that looks its answers up in a store sorted the same way
    reads each part of that store once, not once for every task.
    """
    return F.crc32(path.cast("binary"))


def _dealt(requests: DataFrame, client: ServiceClient, path: Column) -> DataFrame:
    ordered = requests.withColumn("_order", send_order(path))
    return ordered.repartitionByRange(client.partitions, "_order").sortWithinPartitions("_order").drop("_order")


def _frames(answers: Iterator[tuple], columns: list[str], body: int) -> Iterator[pd.DataFrame]:
    """Data frames of consecutive answers with about ``PART_CHARS`` characters of text each."""
    part, chars = [], 0
    whole = [name for name in ("start", "count", "queue", "status", "attempts") if name in columns]
    for answer in answers:
        part.append(answer)
        chars += len(answer[body]) + 200
        if chars >= PART_CHARS:
            yield pd.DataFrame(part, columns=columns).astype(dict.fromkeys(whole, "Int32"))
            part, chars = [], 0
    if part:
        yield pd.DataFrame(part, columns=columns).astype(dict.fromkeys(whole, "Int32"))


def fetch_paths(requests: DataFrame, client: ServiceClient) -> DataFrame:
    """Send one GET per row of ``requests`` (``kind``, ``request_key``, ``path``).

    Returns one raw row per request: ``kind, request_key, path, status, body, attempts,
    fetched_at``. Rows are spread over ``client.partitions`` partitions by ``send_order``.
    """
    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        pacer = _Pacer(client)
        for todo in batches:
            session = client.transport.open([client.base_url + p for p in todo["path"]])
            for kind, key, path in zip(todo["kind"], todo["request_key"], todo["path"]):
                status, body, attempts = _call(client, session, pacer, client.base_url + path)
                yield kind, key, path, status, body, attempts, _now()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(answers(batches), RAW_RESPONSE_SCHEMA.fieldNames(), body=4)

    spread = _dealt(requests.select("kind", "request_key", "path"), client, F.col("path"))
    return spread.mapInPandas(run, RAW_RESPONSE_SCHEMA)


def account_path() -> Column:
    return F.concat(F.lit("/riot/account/v1/accounts/by-riot-id/"), path_segment("gameName"), F.lit("/"), path_segment("tagLine"))


def match_path(match_id: str) -> Column:
    return F.concat(F.lit("/lol/match/v5/matches/"), path_segment(match_id))


def listing_path(puuid: str) -> Column:
    """The path of a player's listing, without the part that names a page."""
    return F.concat(F.lit("/lol/match/v5/matches/by-puuid/"), path_segment(puuid), F.lit("/ids"))


def account_requests(new_requests: DataFrame) -> DataFrame:
    """Lookup paths for requested names (``player_key``, ``gameName``, ``tagLine`` as typed)."""
    return new_requests.select(
        F.lit("account").alias("kind"), F.col("player_key").alias("request_key"),
        account_path().alias("path"))


def fetch_accounts(new_requests: DataFrame, client: ServiceClient) -> DataFrame:
    """Account lookups for new names, in the ``account_response`` table's shape."""
    keyed = new_requests.select("player_key", "request_id", "gameName", "tagLine")
    raw = fetch_paths(account_requests(keyed), client)
    joined = raw.join(keyed.withColumnRenamed("player_key", "request_key"), "request_key")
    return joined.select(*ACCOUNT_RESPONSE_SCHEMA.fieldNames())


def fetch_matches(pending: DataFrame, client: ServiceClient) -> DataFrame:
    """One document request per distinct pending ``matchId``, in ``match_response`` shape."""
    ids = pending.select("matchId").filter(F.col("matchId").isNotNull()).distinct()
    paths = ids.select(F.lit("match").alias("kind"), F.col("matchId").alias("request_key"),
                       match_path("matchId").alias("path"))
    raw = fetch_paths(paths, client)
    return raw.select(F.col("request_key").alias("matchId"), "status", "body", "attempts", "fetched_at")


def fetch_id_pages(players: DataFrame, client: ServiceClient, page_size: int = 100, queue: int = 420,
                   match_type: str = "ranked") -> DataFrame:
    """Page through each tracked player's ranked listing: starts 0, page_size, ... until an empty
    page. A short page does not stop the listing; an error ends that player's listing only.

    Pages of one player are sequential by nature (the end is only known by reading it), so one
    task walks one player's pages; players are spread over the partitions.
    """
    first = players.select("puuid", F.lit(0).alias("start")).filter(F.col("puuid").isNotNull()).distinct()
    return continue_listings(first, client, page_size, queue, match_type)


def continue_listings(due: DataFrame, client: ServiceClient, page_size: int = 100, queue: int = 420,
                      match_type: str = "ranked", most_pages: int | None = None) -> DataFrame:
    """Page through the listing of each row's ``puuid`` from its ``start`` on, like ``fetch_id_pages``,
    but for at most ``most_pages`` pages each."""
    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        pacer = _Pacer(client)
        for batch in batches:
            session = client.transport.open(
                [f"{client.base_url}/lol/match/v5/matches/by-puuid/{_quote(p)}/ids" for p in batch["puuid"]])
            for puuid, start in zip(batch["puuid"], batch["start"]):
                pages = _walk_listing(client, session, pacer, puuid, int(start), page_size, queue, match_type)
                yield from islice(pages, most_pages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(answers(batches), ID_PAGE_RESPONSE_SCHEMA.fieldNames(), body=6)

    return _dealt(due.select("puuid", "start"), client, listing_path("puuid")).mapInPandas(run, ID_PAGE_RESPONSE_SCHEMA)


def _walk_listing(client: ServiceClient, session: Session, pacer: _Pacer, puuid: str, start: int, page_size: int,
                  queue: int, match_type: str) -> Iterator[tuple]:
    while True:
        path = (f"/lol/match/v5/matches/by-puuid/{_quote(puuid)}/ids"
                f"?queue={queue}&type={match_type}&start={start}&count={page_size}")
        status, body, attempts = _call(client, session, pacer, client.base_url + path)
        yield puuid, start, page_size, queue, match_type, status, body, attempts, _now()
        if status != 200:
            return
        try:
            ids = json.loads(body)
        except ValueError:
            return
        if not isinstance(ids, list) or not ids:
            return
        start += page_size


def _quote(value: str) -> str:
    return quote(value, safe="")


def route_responses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw responses into accepted (status exactly 200) and rejected rows."""
    ok = F.col("status").eqNullSafe(200)
    return raw.filter(ok), raw.filter(~ok)


__all__ = [
    "MATCH_RESPONSE_SCHEMA", "RAW_RESPONSE_SCHEMA", "ServiceClient", "FatalStatus", "fetch_paths",
    "fetch_accounts", "fetch_matches", "fetch_id_pages", "route_responses", "UrllibTransport",
]
