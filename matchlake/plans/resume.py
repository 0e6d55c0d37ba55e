"""Fetching that commits its answers in batches and goes on where it stopped.

What is still due follows from the answers that have landed: a request is due until it has a usable
one. Each batch of answers is appended to the landing tables before the next batch is sent, so a
job that is stopped, throttled or refused loses one batch at most, and the next call sends only the
rest. A log of the requests keeps one that failed from being sent again by the same call.

Use a new landing folder to ask the service again for what it has answered before, such as listings
that have grown since.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import fresh_dir, work_root
from matchlake.functions.keys import player_key
from matchlake.functions.payloads import account_is_complete, is_json_array, is_json_object, json_array_length, parse_account
from matchlake.operators.incremental import new_player_requests, pending_pairs, ranked_pages
from matchlake.plans import ingest
from matchlake.schemas import ID_PAGE_RESPONSE_SCHEMA
from matchlake.sources.http import (
    ServiceClient,
    account_path,
    continue_listings,
    fetch_accounts,
    fetch_matches,
    listing_path,
    match_path,
    send_order,
)
from matchlake.sources.store import Store

LOG = "request_log"


def usable_answer(kind: str) -> Column:
    """Whether a raw row answers its request: status 200 and a body of the expected shape."""
    shape = {"account": account_is_complete(parse_account("body")), "ids": is_json_array("body"),
             "match": is_json_object("body")}[kind]
    return F.col("status").eqNullSafe(200) & F.coalesce(shape, F.lit(False))


def due_accounts(requests: DataFrame, players: DataFrame, answers: DataFrame) -> DataFrame:
    """New names (as in ``new_player_requests``) whose lookup has no usable answer."""
    done = answers.where(usable_answer("account")).select(player_key("gameName", "tagLine").alias("player_key"))
    return new_player_requests(requests, players).join(done, "player_key", "left_anti")


def usable_pages(pages: DataFrame, page_size: int = 100) -> DataFrame:
    """The listing pages with a usable answer: ``puuid``, ``start`` and whether they are ``empty``."""
    read = ranked_pages(pages).where(usable_answer("ids") & (F.col("start") >= 0) & (F.col("start") % page_size == 0))
    return read.select("puuid", "start", (json_array_length("body") == 0).alias("empty"))


def next_pages(begun: DataFrame, read: DataFrame, page_size: int = 100) -> DataFrame:
    """Where each listing in ``begun`` (``puuid``, ``start``) goes on, given its usable pages from
    ``start`` on; those that were read up to an empty page are left out.

    The first gap is the smallest page that is not there but follows one that is, found by grouping
    single pages, so no player's pages are gathered and a player with very many is spread over all tasks.
    """
    def page(start: Column, there: bool, empty: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(there).alias("there"), empty.alias("empty"))

    start, none = F.col("start"), F.lit(False)
    each = read.select("puuid", F.inline(F.array(page(start, True, F.col("empty")), page(start + page_size, False, none))))
    each = each.unionByName(begun.select("puuid", "start", none.alias("there"), none.alias("empty")))
    each = each.groupBy("puuid", "start").agg(F.max("there").alias("there"), F.max("empty").alias("empty"))
    ends = each.groupBy("puuid").agg(F.min(F.when(~F.col("there"), F.col("start"))).alias("start"),
                                     F.min(F.when(F.col("empty"), F.col("start"))).alias("end"))
    open_ends = ends.where("end is null or start < end").select("puuid", F.col("start").cast("int").alias("start"))
    return open_ends.join(begun, "puuid", "left_semi")


def due_listings(players: DataFrame, pages: DataFrame, page_size: int = 100) -> DataFrame:
    """The first page of each player's listing without a usable answer: ``puuid``, ``start``.

    Players whose listing was read up to an empty page have none.
    """
    known = players.select("puuid", F.lit(0).alias("start")).where("puuid is not null").distinct()
    return next_pages(known, usable_pages(pages, page_size), page_size)


def due_matches(match_ids: DataFrame, facts: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct pending ``matchId`` without a usable document."""
    wanted = pending_pairs(match_ids, facts).select("matchId").where("matchId is not null").distinct()
    return wanted.join(answers.where(usable_answer("match")).select("matchId"), "matchId", "left_anti")


@dataclass(frozen=True)
class ResumableFetch:
    """One call that sends what is due and lands the answers in ``landing``.

    ``accounts``, ``listings`` and ``matches`` each find once what is due, send it and return it.

    ``batch`` bounds the requests between two commits; a listing counts as one request there and is
    read for ``most_pages`` pages at a time.
    """

    spark: SparkSession
    landing: Store
    client: ServiceClient
    batch: int = 5000
    page_size: int = 100
    most_pages: int = 50
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def landed(self, name: str) -> DataFrame:
        return self.landing.scan_or_empty(self.spark, name)

    def log(self) -> DataFrame:
        """The requests of this call."""
        return self.landed(LOG).where(F.col("run") == self.run)

    def _commit(self, answers: DataFrame, name: str, kind: str, key: Column, start: Column) -> str:
        """Land the answers and log their requests; return the folder that holds just these answers."""
        # Reading the answers again must not send the requests again.
        path = fresh_dir(self.spark, f"{kind}-answers")
        answers.write.parquet(path)
        answers = self.spark.read.schema(answers.schema).parquet(path)
        self.landing.append(answers, name)
        self.landing.append(answers.select(
            F.lit(self.run).alias("run"), F.lit(kind).alias("kind"), key.alias("request_key"),
            start.cast("int").alias("start"), "status", usable_answer(kind).alias("usable"), "fetched_at"), LOG)
        return path

    def _found(self, rows: DataFrame) -> DataFrame:
        """The rows as they are now, kept so that later uses neither search for them again nor see new answers."""
        work_root(self.spark)
        return rows.checkpoint()

    def _batches(self, due: DataFrame, path: Column):
        # Sorted, so each batch reads its own part of the file and its own part of the answers.
        folder = fresh_dir(self.spark, "due")
        due.withColumn("place", send_order(path)).sort("place").write.parquet(folder)
        due = self.spark.read.parquet(folder)
        parts = -(-due.count() // self.batch)
        edges = [-(-part * 2**32 // parts) for part in range(parts + 1)] if parts else []
        for first, end in zip(edges, edges[1:]):
            yield due.where((F.col("place") >= first) & (F.col("place") < end)).drop("place")

    def accounts(self, requests: DataFrame, players: DataFrame) -> DataFrame:
        """Look up every new name that is due."""
        due = self._found(due_accounts(requests, players, self.landed("account_response")))
        for part in self._batches(due, account_path()):
            self._commit(fetch_accounts(part, self.client), "account_response", "account",
                         player_key("gameName", "tagLine"), F.lit(None))
        return due

    def listings(self, players: DataFrame) -> DataFrame:
        """Read every listing on to its end, or to a page that fails.

        Where a very long listing goes on follows from the pages just read and those that had landed
        beyond them, so the landed pages are not all read again for each of its parts.
        """
        first = self._found(due_listings(players, self.landed("id_page_response"), self.page_size))
        failed = self.log().where("kind = 'ids' and not usable").select(F.col("request_key").alias("puuid"))
        due, read = first.join(failed, "puuid", "left_anti"), None
        while sent := [self._commit(continue_listings(part, self.client, self.page_size, most_pages=self.most_pages),
                                    "id_page_response", "ids", F.col("puuid"), F.col("start"))
                       for part in self._batches(due, listing_path("puuid"))]:
            answers = self.spark.read.schema(ID_PAGE_RESPONSE_SCHEMA).parquet(*sent)
            done = answers.where(~usable_answer("ids") | (json_array_length("body") == 0)).select("puuid")
            due = self._found(due.join(done, "puuid", "left_anti"))
            if due.isEmpty():
                break
            if read is None:
                read = usable_pages(self.landed("id_page_response"), self.page_size)
            else:
                read = read.unionByName(usable_pages(answers, self.page_size))
            begun = due.select("puuid", F.col("start").alias("begun"))
            read = self._found(read.join(begun, "puuid").where("start >= begun").drop("begun"))
            due = self._found(next_pages(due, read, self.page_size))
        return first

    def matches(self, match_ids: DataFrame, facts: DataFrame) -> DataFrame:
        """Fetch every pending document that is due."""
        due = self._found(due_matches(match_ids, facts, self.landed("match_response")))
        for part in self._batches(due, match_path("matchId")):
            self._commit(fetch_matches(part, self.client), "match_response", "match", F.col("matchId"), F.lit(None))
        return due


def resume_fetch(fetch: ResumableFetch, requests: DataFrame, players: DataFrame, match_ids: DataFrame,
                 facts: DataFrame) -> DataFrame:
    """Send every request without a usable answer; return those that were due at the start.

    Columns: ``kind``, ``request_key`` and ``start``, the page at which a listing goes on.
    """
    none = F.lit(None).cast("int").alias("start")
    accounts = fetch.accounts(requests, players).select(
        F.lit("account").alias("kind"), F.col("player_key").alias("request_key"), none)
    listings = fetch.listings(players).select(F.lit("ids").alias("kind"), F.col("puuid").alias("request_key"), "start")
    matches = fetch.matches(match_ids, facts).select(F.lit("match").alias("kind"), F.col("matchId").alias("request_key"), none)
    return accounts.unionByName(listings).unionByName(matches)


def fetch_and_load(fetch: ResumableFetch, store: Store, requests: DataFrame) -> DataFrame:
    """Take requested names to stored facts: accounts, then listings, then documents, each stored
    before the next is fetched.

    Returns a row per stage: ``requests`` sent by this call, those that ``failed`` or were
    ``left_open`` (throttled or unreachable to the last), and ``written_rows``. Requests that failed are in
    the store's ``rejects`` with their status. A second call appends nothing.
    """
    spark, written = fetch.spark, {}

    def stored(name: str) -> DataFrame:
        return store.scan_or_empty(spark, name)

    fetch.accounts(requests, stored("player"))
    written["players"] = ingest.register_players(spark, store, requests, fetch.landed("account_response")).written
    fetch.listings(stored("player"))
    written["match_ids"] = ingest.discover_match_ids(spark, store, fetch.landed("id_page_response")).written
    fetch.matches(stored("match_id"), stored("match_fact"))
    written["matches"] = ingest.load_match_facts(spark, store, fetch.landed("match_response")).written
    no_answer = F.col("status").isNull() | (F.col("status") == 429)
    counts = {row["kind"]: row for row in fetch.log().groupBy("kind").agg(
        F.count("*").alias("n"), F.count_if(~F.col("usable") & ~no_answer).alias("failed"),
        F.count_if(no_answer).alias("open")).collect()}
    rows = []
    for (stage, appended), kind in zip(written.items(), ("account", "ids", "match")):
        found = counts.get(kind)
        rows.append((stage, *((found["n"], found["failed"], found["open"]) if found else (0, 0, 0)), appended))
    return spark.createDataFrame(rows, "stage STRING, requests BIGINT, failed BIGINT, left_open BIGINT, written_rows BIGINT")
