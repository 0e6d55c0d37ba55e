"""Reruns, batching, folder tables and bodies that only look right."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.functions.payloads import account_is_complete, is_json_object, parse_account
from matchlake.operators.incremental import route_region
from matchlake.plans import ingest, maintenance, players
from matchlake.schemas import FACT_COLUMN_NAMES
from matchlake.sources.store import Store
from matchlake.streaming import jobs as streams

TABLES = ("player", "match_id", "match_fact")


def _store(spark, tables_dir, folder) -> Store:
    store = Store(str(folder))
    for name in TABLES:
        store.append(spark.read.parquet(f"{tables_dir}/{name}.parquet"), name)
    return store


def test_replaced_table_is_read_by_every_store_and_survives_a_failed_write(spark, tmp_path):
    store = Store(str(tmp_path))
    rows = spark.createDataFrame([("a", "1", "p"), ("b", "2", "q")], "gameName string, tagLine string, puuid string")
    store.append(rows, "player")
    store.replace(store.scan(spark, "player").where("puuid = 'p'"), "player")
    store.append(rows.where("puuid = 'q'"), "player")
    broken = store.scan(spark, "player").withColumn(
        "gameName", F.when(F.col("puuid") == "q", F.raise_error(F.lit("made to fail"))).otherwise(F.col("gameName")))
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken, "player")
    assert sorted(r.puuid for r in Store(str(tmp_path)).scan(spark, "player").collect()) == ["p", "q"]
    store.replace(rows.limit(0), "player")
    assert Store(str(tmp_path)).scan_or_empty(spark, "player").isEmpty()


def test_second_refresh_changes_no_table(spark, data_root, tmp_path):
    store = _store(spark, f"{data_root}/odd", tmp_path)

    def sizes():
        return {name: store.scan(spark, name).count() for name in (*TABLES, ingest.REJECTS)}

    jobs.refresh_store(spark, f"{data_root}/odd", store)
    after_first = sizes()
    jobs.refresh_store(spark, f"{data_root}/odd", store)
    assert sizes() == after_first


def test_owners_do_not_depend_on_batches(spark, data_root, tmp_path):
    pages = spark.read.parquet(f"{data_root}/odd/id_page_response.parquet")
    found = [{tuple(r) for r in ingest.discover_match_ids(
        spark, _store(spark, f"{data_root}/odd", tmp_path / str(n)), pages, n_batches=n).rows.collect()} for n in (1, 4)]
    assert found[0] == found[1] and found[0]


def test_streams_read_folder_tables(spark, sf001, tmp_path):
    for name in ("match_response", "match_fact"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_daily_match_counts, jobs.stream_champion_win_rates):
        as_file, as_folder = (sorted(map(tuple, job(spark, path).collect())) for path in (sf001, str(tmp_path)))
        assert as_folder == as_file and as_file


def test_bodies_that_only_look_right(spark):
    # Made-up bodies: text after a value, several values, and numbers in place of names.
    bodies = {'{"info":{}}': True, ' {"a":[1,2]}\n': True, '{"info":{}} junk': False, "{}, {}": False,
              '{}, "x":{}': False, "{}] , [{}": False, "[1]": False, '{"a":': False, "7": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object("body").alias("ok"))
    assert {r["body"]: r["ok"] for r in rows.collect()} == bodies
    accounts = spark.createDataFrame([('{"puuid":"p","gameName":"g","tagLine":"t"}',), ('{"puuid":5,"gameName":"g","tagLine":"t"}',)], "body string")
    assert [r[0] for r in accounts.select(account_is_complete(parse_account("body"))).collect()] == [True, False]


def test_white_space_names_and_versions(spark, sf001, tmp_path):
    regions = spark.createDataFrame([("eu1", "europe")], "platform string, region string")
    asked = spark.createDataFrame([("\tEU1 \n",), (None,)], "platform string")
    assert {r["region"] for r in route_region(asked, regions).collect()} == {"europe", "americas"}
    names = spark.createDataFrame([("a#b", "c", "p"), ("a", "b#c", "p")], "gameName string, tagLine string, puuid string")
    assert [r["names"] for r in players.player_renames(names).collect()] == [["a#b#c"]]
    facts = spark.read.parquet(f"{sf001}/match_fact.parquet").limit(4)
    versions = facts.withColumn("gameVersion", F.element_at(F.array(F.lit(""), F.lit(None), F.lit("15.7\n"), F.lit("15.7")),
                                                            (F.row_number().over(Window.orderBy("matchId")))))
    versions = spark.createDataFrame(versions.collect(), facts.schema)
    maintenance.export_by_patch(spark, versions, f"{tmp_path}/out")
    back = maintenance.read_export(spark, f"{tmp_path}/out")
    assert back.columns == FACT_COLUMN_NAMES
    assert {r["gameVersion"] for r in back.collect()} == {"", None, "15.7\n", "15.7"}
    assert maintenance.fact_violations(versions).where("rule = 'version'").count() == 3


def test_stream_catches_up_on_pairs_stored_after_their_document(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    given = spark.read.parquet(f"{tables_dir}/match_id.parquet")
    early = F.pmod(F.xxhash64("matchId"), F.lit(2)) == 0
    store = Store(str(tmp_path / "store"))
    store.append(given.where(early), "match_id")
    store.append(spark.read.parquet(f"{tables_dir}/match_fact.parquet"), "match_fact")
    expected = jobs.pending_match_facts(spark, tables_dir).select("puuid", "matchId").distinct()

    def run():
        facts = streams.stream_match_facts(spark, store, tables_dir, str(tmp_path / "checkpoint"),
                                           str(tmp_path / "sink"), file_glob="match_response.parquet")
        return {tuple(r) for r in facts.select("puuid", "matchId").collect()}, facts.count()

    first, _ = run()
    store.append(given.where(~early), "match_id")
    second, n = run()
    assert first < second == {tuple(r) for r in expected.collect()}
    assert run() == (second, n)


def test_first_document_of_a_match_is_taken_once_without_python(spark):
    rows = [("a", 2, '{"info": {"gameDuration": 1}}'), ("a", 1, '{"info": {"gameDuration": 3}}'),
            ("a", 1, '{"info": {"gameDuration": 2}}'), ("b", 1, '{"info": {"gameDuration": 4}}')]
    batch = spark.createDataFrame(rows, "matchId string, at int, body string").selectExpr(
        "matchId", "timestamp_seconds(at) AS fetched_at", "body")
    taken = spark.createDataFrame([("b", 0)], streams.TAKEN_SCHEMA)
    first = streams._first_documents(batch, taken)
    assert [(r.matchId, r.doc.info.gameDuration) for r in first.collect()] == [("a", 2)]
    assert "Python" not in first._jdf.queryExecution().executedPlan().toString()
