"""Load stages, store reports, exports, streams and models: reruns, restarts and round trips."""

from __future__ import annotations

from collections import Counter

import pytest

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import ingest, listings, maintenance, matches, reports, stats
from matchlake.plans.players import merged_players
from matchlake.schemas import FACT_COLUMN_NAMES, FACT_SCHEMA
from matchlake.sources.store import STORE_TABLES, Store, read_tables
from matchlake.streaming import jobs as streams
from tests import brute
from tests.conftest import duckdb_rows, normalised, spark_rows


def staged(spark, d, tmp_path, name="store") -> Store:
    store = Store(str(tmp_path / name))
    for table in STORE_TABLES:
        store.append(read_tables(spark, d).scan(spark, table), table)
    return store


def test_discover_match_ids_then_rerun_appends_nothing(spark, sf001, tmp_path):
    store = staged(spark, sf001, tmp_path)
    pages = read_tables(spark, sf001).scan(spark, "id_page_response")
    first = ingest.discover_match_ids(spark, store, pages)
    _, expected = duckdb_rows(sf001, listings.DISCOVER_MATCH_IDS_SQL)
    assert normalised(spark_rows(first.rows)) == normalised(expected)
    assert first.written == len(expected)
    rejects = store.scan(spark, "rejects").filter("stage = 'ids'").count()
    tracked = {p["puuid"] for p in brute.rows(sf001, "player")}
    assert rejects == sum(1 for r in brute.rows(sf001, "id_page_response")
                          if r["puuid"] in tracked and r["status"] != 200)
    assert ingest.discover_match_ids(spark, store, pages).written == 0


def test_discover_in_batches_gives_the_same_ids(spark, sf001, tmp_path):
    pages = read_tables(spark, sf001).scan(spark, "id_page_response")
    one = ingest.discover_match_ids(spark, staged(spark, sf001, tmp_path, "a"), pages)
    many = ingest.discover_match_ids(spark, staged(spark, sf001, tmp_path, "b"), pages, n_batches=4)
    assert sorted(x.matchId for x in one.rows.collect()) == sorted(x.matchId for x in many.rows.collect())


def test_load_match_facts_then_rerun_appends_nothing(spark, sf001, tmp_path):
    store = staged(spark, sf001, tmp_path)
    responses = read_tables(spark, sf001).scan(spark, "match_response")
    first = ingest.load_match_facts(spark, store, responses)
    expected = Counter(brute.facts_for(brute.pending(sf001), brute.documents(sf001)))
    assert Counter(tuple(r) for r in first.rows.collect()) == expected
    assert first.written == sum(expected.values())
    summary = jobs.load_summary(spark, sf001).collect()[0]
    assert summary["facts"] == first.written
    unresolved = store.scan(spark, "rejects").filter("stage = 'match'").count()
    assert unresolved == summary["unresolved_pairs"]
    assert ingest.load_match_facts(spark, store, responses).written == 0


def test_batched_fact_load_equals_one_batch(spark, sf001, tmp_path):
    responses = read_tables(spark, sf001).scan(spark, "match_response")
    one = ingest.load_match_facts(spark, staged(spark, sf001, tmp_path, "a"), responses)
    many = ingest.load_match_facts(spark, staged(spark, sf001, tmp_path, "b"), responses, n_batches=3)
    assert Counter(tuple(r) for r in one.rows.collect()) == Counter(tuple(r) for r in many.rows.collect())
    assert one.written == many.written


def test_refresh_store_second_run_writes_nothing(spark, sf001, tmp_path):
    store = staged(spark, sf001, tmp_path)
    first = dict(jobs.refresh_store(spark, sf001, store).collect())
    assert set(first) == {"players", "match_ids", "matches"}
    assert first["matches"] > 0
    second = dict(jobs.refresh_store(spark, sf001, store).collect())
    assert second == {"players": 0, "match_ids": 0, "matches": 0}


def test_inspect_store_tells_missing_empty_and_filled(spark, sf001, tmp_path):
    store = Store(str(tmp_path / "partial"))
    store.append(read_tables(spark, sf001).scan(spark, "player"), "player")
    (tmp_path / "partial" / "match_id").mkdir()
    rows = {r.table_name: (r.table_exists, r.row_count)
            for r in reports.inspect_store(spark, store, show_preview=False).collect()}
    assert rows["player"] == (True, len(brute.rows(sf001, "player")))
    assert rows["match_id"] == (True, 0)
    assert rows["match_fact"] == (False, None)


def test_export_by_patch_round_trip(spark, sf001, tmp_path):
    facts = read_tables(spark, sf001).scan(spark, "match_fact")
    out = str(tmp_path / "export")
    report = maintenance.export_by_patch(spark, facts, out)
    back = maintenance.read_export(spark, out)
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
    assert sum(r.rows for r in report.collect()) == facts.count()


def test_dedupe_keeps_one_row_per_pair(spark, data_root, tmp_path):
    facts = read_tables(spark, f"{data_root}/odd").scan(spark, "match_fact")
    store = Store(str(tmp_path / "store"))
    store.append(facts, "match_fact")
    out = maintenance.dedupe_match_facts(spark, store)
    assert Store(store.root).scan(spark, "match_fact").count() == out.count()
    pairs = facts.select("puuid", "matchId").distinct().count()
    assert out.count() == pairs
    assert out.groupBy("puuid", "matchId").count().filter("count > 1").count() == 0
    assert out.exceptAll(facts).count() == 0


def test_upsert_players_keeps_newest_lookup_name(spark, sf001, tmp_path):
    store = staged(spark, sf001, tmp_path)
    merged = merged_players(store.scan(spark, "player"), read_tables(spark, sf001).scan(spark, "account_response"))
    result = maintenance.upsert_players(spark, store, merged)
    newest = {}
    for r in brute.rows(sf001, "account_response"):
        body = brute.load_json(r["body"])
        if r["status"] == 200 and isinstance(body, dict) and all(body.get(f) for f in ("puuid", "gameName", "tagLine")):
            rank = (-r["fetched_at"].timestamp(), r["body"])
            if body["puuid"] not in newest or rank < newest[body["puuid"]][0]:
                newest[body["puuid"]] = (rank, (body["gameName"], body["tagLine"]))
    stored = {}
    for p in brute.rows(sf001, "player"):
        stored.setdefault(p["puuid"], set()).add((p["gameName"], p["tagLine"]))
    got = {r.puuid: (r.gameName, r.tagLine) for r in result.collect()}
    assert set(got) == set(newest) | set(stored)
    assert result.count() == len(got)
    for puuid, name in got.items():
        assert name == newest[puuid][1] if puuid in newest else name in stored[puuid]


def test_upsert_match_facts_replaces_pairs(spark, sf001, tmp_path):
    store = staged(spark, sf001, tmp_path)
    rebuilt = matches.attributed_facts(store.scan(spark, "match_id"),
                                       read_tables(spark, sf001).scan(spark, "match_response"))
    merged = maintenance.upsert_match_facts(spark, store, rebuilt)
    assert Store(store.root).scan(spark, "match_fact").exceptAll(merged).isEmpty()
    assert Store(store.root).scan(spark, "match_fact").count() == merged.count()
    keys = {(r.puuid, r.matchId) for r in rebuilt.select("puuid", "matchId").collect()}
    kept = [f for f in brute.rows(sf001, "match_fact") if (f["puuid"], f["matchId"]) not in keys]
    assert merged.count() == len(kept) + rebuilt.count()


def _split_by_time(spark, d, name, folder, parts=3, duplicate_first=False):
    """Write a table as several files in fetch-time order, as if it landed in pieces."""
    table = pq.read_table(f"{d}/{name}.parquet")
    order = "fetched_at" if "fetched_at" in table.column_names else None
    rows = table.to_pylist()
    if order:
        rows.sort(key=lambda r: r[order])
    size = -(-len(rows) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    if duplicate_first:
        chunks.append(chunks[0])
    folder.mkdir(parents=True, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), folder / f"part-{i:03d}.parquet")
    return len(chunks)


def test_stream_daily_counts_restart_matches_batch(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    _split_by_time(spark, sf001, "match_response", landing)
    batch = sorted(tuple(r) for r in jobs.daily_match_counts(spark, sf001).collect())
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    first = streams.stream_daily_match_counts(spark, str(landing), ck, sink, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in first.collect()) == batch
    again = streams.stream_daily_match_counts(spark, str(landing), ck, sink, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in again.collect()) == batch


def test_stream_champion_rates_ignore_repeats_across_batches(spark, sf001, tmp_path):
    landing = tmp_path / "facts"
    _split_by_time(spark, sf001, "match_fact", landing, duplicate_first=True)
    batch = sorted(tuple(r) for r in jobs.champion_win_rates(spark, sf001).collect())
    got = streams.stream_champion_win_rates(spark, str(landing), str(tmp_path / "ck"), str(tmp_path / "sink"),
                                            max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.select("championName", "games", "wins", "win_rate").collect()) == batch


def test_stream_match_ids_emits_each_id_once_to_earliest_lister(spark, sf001, tmp_path):
    landing = tmp_path / "pages"
    _split_by_time(spark, sf001, "id_page_response", landing)
    store = staged(spark, sf001, tmp_path)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    got = streams.stream_match_ids(spark, store, str(landing), ck, sink, max_files_per_trigger=1)
    tracked = {p["puuid"] for p in brute.rows(sf001, "player")}
    stored = {m["matchId"] for m in brute.rows(sf001, "match_id")}
    first = {}
    for r in brute.rows(sf001, "id_page_response"):
        body = brute.load_json(r["body"])
        if (r["puuid"] in tracked and r["status"] == 200 and r["queue"] == 420 and r["type"] == "ranked"
                and isinstance(body, list) and all(x is None or isinstance(x, str) for x in body)):
            for m in body:
                if m is not None and m not in stored:
                    rank = (r["fetched_at"], r["puuid"])
                    if m not in first or rank < first[m][0]:
                        first[m] = (rank, r["puuid"])
    expected = sorted((v[1], m) for m, v in first.items())
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert store.scan(spark, "match_id").count() == len(brute.rows(sf001, "match_id")) + len(expected)
    rerun = streams.stream_match_ids(spark, store, str(landing), ck, sink, max_files_per_trigger=1)
    assert rerun.count() == len(expected)


def test_stream_match_facts_appends_each_pending_fact_once(spark, sf001, tmp_path):
    landing = tmp_path / "docs"
    _split_by_time(spark, sf001, "match_response", landing)
    store = staged(spark, sf001, tmp_path)
    got = streams.stream_match_facts(spark, store, str(landing), str(tmp_path / "ck"), str(tmp_path / "sink"),
                                     max_files_per_trigger=1)
    expected = Counter(brute.facts_for(brute.pending(sf001), brute.documents(sf001)))
    assert Counter(tuple(r) for r in got.select(*FACT_COLUMN_NAMES).collect()) == expected


def test_stream_player_registrations_match_batch(spark, sf001, tmp_path):
    landing = tmp_path / "requests"
    table = pq.read_table(f"{sf001}/player_request.parquet")
    landing.mkdir()
    pq.write_table(table, landing / "part-000.parquet")
    store = staged(spark, sf001, tmp_path)
    got = streams.stream_player_registrations(spark, store, read_tables(spark, sf001).scan(spark, "account_response"),
                                              str(landing), str(tmp_path / "ck"), str(tmp_path / "sink"))
    batch = jobs.register_players(spark, sf001, staged(spark, sf001, tmp_path, "other"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def test_distinct_facts_counts_exact_repeats_once(spark):
    rows = [tuple([f"m{i % 3}", "p"] + [None] * (len(FACT_COLUMN_NAMES) - 2)) for i in range(6)]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    assert stats.distinct_facts(df, ["matchId"]).count() == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unresolved_pairs_are_missing_documents_or_missing_players(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    summary = jobs.load_summary(spark, d).collect()[0]
    pending = jobs.pending_matches(spark, d)
    with_docs = matches.choose_documents(read_tables(spark, d).scan(spark, "match_response")).select("matchId")
    no_doc = pending.join(with_docs, "matchId", "left_anti").count()
    missing = jobs.missing_participants(spark, d).select(F.col("puuid").alias("mp"), F.col("matchId").alias("mm"))
    lacking = pending.join(missing, pending["puuid"].eqNullSafe(missing["mp"])
                           & pending["matchId"].eqNullSafe(missing["mm"])).count()
    assert summary["unresolved_pairs"] == no_doc + lacking
    assert summary["pending_pairs"] == pending.count()
    assert summary["facts"] == jobs.pending_match_facts(spark, d).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queries_agree_with_each_other(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    tables = read_tables(spark, d)
    stored = {r.matchId for r in tables.scan(spark, "match_id").select("matchId").collect()}
    owners = {(r.owner, r.matchId) for r in jobs.match_owner(spark, d).collect() if r.matchId not in stored}
    discovered = ingest.discover_match_ids(spark, staged(spark, d, tmp_path), tables.scan(spark, "id_page_response"))
    assert {(r.puuid, r.matchId) for r in discovered.rows.collect()} == owners
    responses = sum(r.responses for r in jobs.fetch_attempt_stats(spark, d).collect())
    assert responses == sum(tables.scan(spark, t).count()
                            for t in ("account_response", "id_page_response", "match_response"))
    entries = jobs.flatten_all_participants(spark, d).count()
    assert jobs.team_outcomes(spark, d).count() == entries == jobs.rune_pages(spark, d).count()
    pending = Counter(tuple(r) for r in jobs.pending_match_facts(spark, d).collect())
    attributed = Counter(tuple(r) for r in jobs.flatten_match_documents(spark, d).collect())
    assert all(attributed[row] >= 1 for row in pending)


def test_interrupted_then_resumed_load_equals_clean_load(spark, sf001, tmp_path):
    responses = read_tables(spark, sf001).scan(spark, "match_response")
    clean = staged(spark, sf001, tmp_path, "clean")
    ingest.load_match_facts(spark, clean, responses)
    resumed = staged(spark, sf001, tmp_path, "resumed")
    first_half = responses.filter(F.pmod(F.xxhash64("matchId"), F.lit(2)) == 0)
    ingest.load_match_facts(spark, resumed, first_half)
    ingest.load_match_facts(spark, resumed, responses)
    def rows(store):
        return Counter(tuple(r) for r in store.scan(spark, "match_fact").collect())

    assert rows(resumed) == rows(clean)


@pytest.mark.parametrize("job", ["champion_win_rates", "frequent_teammates", "listing_coverage", "coplay_components"])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, getattr(jobs, job)(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, getattr(jobs, job)(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_inspect_store_preview_is_untruncated(spark, sf001, capsys):
    reports.inspect_store(spark, read_tables(spark, sf001), preview_rows=20, show_preview=True)
    out = capsys.readouterr().out
    assert "only showing top 20 rows" in out
    assert any(len(p["puuid"]) > 20 and p["puuid"] in out for p in brute.rows(sf001, "player"))


@pytest.mark.parametrize("job", ["daily_match_counts", "late_documents", "parse_match_documents"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, job):
    def instants(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = getattr(jobs, job)(spark, sf001)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=str)

    try:
        assert instants("UTC") == instants("Asia/Tokyo")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
