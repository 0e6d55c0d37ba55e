"""Structured Streaming versions of the loaders and of two live reports.

Every stream reads a folder (or file) of Parquet rows with a declared schema, keeps its progress
and its per-key state (seen match IDs, seen names, earliest day per match, row fingerprints) in
the checkpoint folder, and writes each micro-batch idempotently: each result batch is written
once to ``{sink}/batch_id=N``, and appends to a store table are anti-joined against what the
table already holds, so a batch replayed after a failure adds nothing twice. Streams run with the
``availableNow`` trigger: they process everything that has landed, then stop; rerunning with the
same checkpoint picks up only new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from matchlake.config import work_root
from matchlake.functions.keys import player_key
from matchlake.functions.payloads import is_json_object, parse_match
from matchlake.operators.documents import choose_documents, facts_for_pairs
from matchlake.operators.incremental import listed_ids, pending_pairs
from matchlake.plans.ingest import latest_lookups
from matchlake.plans.matches import utc_day_of_millis
from matchlake.plans.stats import row_fingerprint
from matchlake.schemas import (
    FACT_COLUMN_NAMES,
    FACT_SCHEMA,
    ID_PAGE_RESPONSE_SCHEMA,
    MATCH_RESPONSE_SCHEMA,
    PLAYER_REQUEST_SCHEMA,
    struct_of,
)
from matchlake.sources.store import Store, is_folder, path_exists


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files landing in folder ``path``.

    ``file_glob`` names one table in that folder. A table stored as a folder is streamed itself; a
    single file is streamed from the folder it lies in.
    """
    if file_glob and is_folder(spark, f"{path}/{file_glob}"):
        path, file_glob = f"{path}/{file_glob}", None
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to ``{sink}/batch_id=N`` unless a committed copy is there already.

    A replayed batch finds the earlier attempt's ``_SUCCESS`` marker and writes nothing; an
    attempt that failed before committing left no visible files, so nothing is ever deleted.
    """
    location = f"{sink}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{location}/_SUCCESS"):
        return
    df.write.mode("append").parquet(location)


def _read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def _snapshot(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a static input once, so every micro-batch joins the state at stream start."""
    work_root(spark)
    return df.checkpoint(eager=True)


def _append_new(store: Store, spark: SparkSession, df: DataFrame, name: str, keys: list[str],
                batch_id: int, writer_id: str) -> None:
    """Append a micro-batch to a store table so that a replayed batch appends nothing.

    Delta tables take the batch as an idempotent transaction (``txnAppId``/``txnVersion``); for
    other formats rows whose key is already in the table are dropped first.
    """
    if store.fmt == "delta":
        (df.write.format("delta").mode("append").option("txnAppId", writer_id)
         .option("txnVersion", batch_id).save(store.path(spark, name)))
        return
    current = store.scan_or_empty(spark, name).select(*keys).distinct()
    condition = None
    for key in keys:
        part = df[key].eqNullSafe(current[key])
        condition = part if condition is None else condition & part
    fresh = df.join(current, condition, "left_anti")
    fresh.write.format(store.fmt).mode("append").save(store.path(spark, name))


DAY_SCHEMA = struct_of([("matchId", "string"), ("day", "date")])


def stream_daily_match_counts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                              max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> DataFrame:
    """Matches per UTC day of game creation, kept current as raw match documents land.

    The stream keeps the earliest day of every match in its state (no watermark, so documents
    landing months late still count) and writes each batch's updated (matchId, day) rows.
    """
    rows = read_stream(spark, source, MATCH_RESPONSE_SCHEMA, max_files_per_trigger, file_glob)
    creation = F.from_json("body", "info STRUCT<gameCreation: BIGINT>")["info"]["gameCreation"]
    days = (rows.filter(F.col("status").eqNullSafe(200) & is_json_object("body"))
            .select("matchId", utc_day_of_millis(creation).alias("day"))
            .filter(F.col("day").isNotNull()))
    earliest = days.groupBy("matchId").agg(F.min("day").alias("day"))
    writer = (earliest.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: _write_batch(df, sink, batch_id)))
    _run(writer, checkpoint)
    per_match = _read_sink(spark, sink, DAY_SCHEMA).groupBy("matchId").agg(F.min("day").alias("day"))
    return per_match.groupBy("day").agg(F.count("*").alias("matches"))


CHAMPION_BATCH_SCHEMA = struct_of([("championName", "string"), ("games", "bigint"), ("wins", "bigint"),
                                   ("batch_id", "bigint")])


def stream_champion_win_rates(spark: SparkSession, source: str, checkpoint: str, sink: str,
                              max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> DataFrame:
    """Champion win rates over a fact table read as a stream.

    Exact repeats of a fact row are dropped across batches by a 128-bit row fingerprint held in
    the stream's state, which is far smaller than the rows themselves. The per-champion totals are
    bounded by the number of champions, so each batch rewrites the whole result.
    """
    facts = read_stream(spark, source, FACT_SCHEMA, max_files_per_trigger, file_glob)
    keyed = facts.select("championName", "win", *row_fingerprint())
    unique = keyed.dropDuplicates(["_fp1", "_fp2"])
    totals = (unique.filter(F.col("win").isNotNull() & F.col("championName").isNotNull())
              .groupBy("championName").agg(F.count("*").alias("games"), F.count_if("win").alias("wins")))
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: _write_batch(df, sink, batch_id)))
    _run(writer, checkpoint)
    batches = _read_sink(spark, sink, CHAMPION_BATCH_SCHEMA)
    latest = batches.join(batches.agg(F.max("batch_id").alias("batch_id")), "batch_id")
    return latest.select("championName", "games", "wins",
                         (F.col("wins") / F.col("games")).cast("double").alias("win_rate"))


OWNER_SCHEMA = struct_of([("puuid", "string"), ("matchId", "string")])


def _first_listing(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a match ID once, owned by its earliest-fetched listing (ties: smallest puuid)."""
    if state.exists:
        return
    best = None
    for frame in batches:
        row = frame.sort_values(["fetched_at", "puuid"], kind="mergesort").iloc[0]
        candidate = (row["fetched_at"], row["puuid"])
        best = candidate if best is None or candidate < best else best
    state.update((True,))
    yield pd.DataFrame({"puuid": [best[1]], "matchId": [key[0]]})


def stream_match_ids(spark: SparkSession, store: Store, source: str, checkpoint: str, sink: str,
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Append newly listed ranked match IDs from listing pages as they land.

    Tracked players and stored IDs are read once at start (stream-static joins). Each match ID's
    emitted flag lives in the stream state, so it is emitted once across batches and restarts.
    """
    players = _snapshot(spark, store.scan_or_empty(spark, "player").select("puuid")
                        .filter(F.col("puuid").isNotNull()).distinct())
    stored = _snapshot(spark, store.scan_or_empty(spark, "match_id").select("matchId")
                       .filter(F.col("matchId").isNotNull()).distinct())
    pages = read_stream(spark, source, ID_PAGE_RESPONSE_SCHEMA, max_files_per_trigger, file_glob)
    listed = listed_ids(pages.join(players, "puuid", "left_semi"))
    fresh = listed.join(stored, "matchId", "left_anti").select("matchId", "puuid", "fetched_at")
    owners = fresh.groupBy("matchId").applyInPandasWithState(
        _first_listing, OWNER_SCHEMA, "emitted BOOLEAN", "append", GroupStateTimeout.NoTimeout)

    def commit(df: DataFrame, batch_id: int) -> None:
        df.persist()
        _write_batch(df, sink, batch_id)
        _append_new(store, spark, df, "match_id", ["matchId"], batch_id, checkpoint)
        df.unpersist()

    _run(owners.writeStream.outputMode("append").foreachBatch(commit), checkpoint)
    return _read_sink(spark, sink, OWNER_SCHEMA)


REGISTRATION_SCHEMA = struct_of([("request_key", "string"), ("gameName", "string"), ("tagLine", "string"),
                                 ("puuid", "string")])


def stream_player_registrations(spark: SparkSession, store: Store, account_responses: DataFrame,
                                source: str, checkpoint: str, sink: str,
                                max_files_per_trigger: int | None = None,
                                file_glob: str | None = None) -> DataFrame:
    """Register new player names from a stream of requests, each key once.

    Stored names and the account lookups are read once at start. Seen keys live in the stream's
    deduplication state; a key's outcome is its latest lookup, so any request of it gives the same.
    """
    stored = _snapshot(spark, store.scan_or_empty(spark, "player")
                       .select(player_key("gameName", "tagLine").alias("request_key"))
                       .filter(F.col("request_key").isNotNull()).distinct())
    lookups = _snapshot(spark, latest_lookups(account_responses).filter(F.col("ok")).select(
        "request_key", "gameName", "tagLine", "puuid"))
    requests = read_stream(spark, source, PLAYER_REQUEST_SCHEMA, max_files_per_trigger, file_glob)
    keys = (requests.select(player_key("gameName", "tagLine").alias("request_key"))
            .filter(F.col("request_key").isNotNull())
            .join(stored, "request_key", "left_anti")
            .dropDuplicates(["request_key"]))
    registered = keys.join(lookups, "request_key")

    def commit(df: DataFrame, batch_id: int) -> None:
        df.persist()
        _write_batch(df, sink, batch_id)
        current = store.scan_or_empty(spark, "player").select(
            player_key("gameName", "tagLine").alias("_key")).distinct()
        fresh = df.join(current, df["request_key"] == current["_key"], "left_anti")
        fresh.select("gameName", "tagLine", "puuid").write.format(store.fmt).mode("append").save(
            store.path(spark, "player"))
        df.unpersist()

    _run(registered.writeStream.outputMode("append").foreachBatch(commit), checkpoint)
    return _read_sink(spark, sink, REGISTRATION_SCHEMA)


TAKEN_SCHEMA = struct_of([("matchId", "string"), ("batch_id", "bigint")])


def _first_documents(df: DataFrame, taken: DataFrame) -> DataFrame:
    """Each match's earliest document of a micro-batch (ties: smallest body), unless one was taken before.

    The pick is a ``min`` aggregate, so documents stay in Spark and are never gathered for a match.
    """
    first = F.min(F.struct(F.col("fetched_at").isNull().alias("late"), "fetched_at", "body")).alias("_first")
    fresh = df.join(taken.select("matchId"), "matchId", "left_anti")
    return fresh.groupBy("matchId").agg(first).select("matchId", parse_match("_first.body").alias("doc"))


def _catch_up_facts(spark: SparkSession, store: Store, responses: DataFrame, sink: str) -> None:
    """Append facts of pairs that were stored after the stream had read their document.

    Their documents are read again from the source; only those of pending matches are parsed.
    """
    pending = _snapshot(spark, pending_pairs(store.scan_or_empty(spark, "match_id"),
                                             store.scan_or_empty(spark, "match_fact")))
    wanted = responses.join(pending.select("matchId"), "matchId", "left_semi")
    facts = _snapshot(spark, facts_for_pairs(pending, choose_documents(wanted)).select(*FACT_COLUMN_NAMES))
    if not facts.isEmpty():
        facts.write.parquet(f"{sink}/batch_id=late-{uuid.uuid4().hex[:12]}")
        store.append(facts, "match_fact")


def stream_match_facts(spark: SparkSession, store: Store, source: str, checkpoint: str, sink: str,
                       max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Flatten match documents as they land and append facts for pending pairs exactly once.

    Pending pairs are computed once at start from the store. Each match's first usable document
    is taken once (the checkpoint folder lists the matches taken); its facts are appended to ``match_fact``
    guarded by (puuid, matchId), and each batch's facts are also written to the sink. A run that
    continues an earlier one ends by catching up on pairs stored since their document was read.
    """
    continued = path_exists(spark, checkpoint)
    pending = pending_pairs(store.scan_or_empty(spark, "match_id"), store.scan_or_empty(spark, "match_fact"))
    pending = _snapshot(spark, pending)
    wanted = pending.select("matchId").filter(F.col("matchId").isNotNull()).distinct()
    rows = read_stream(spark, source, MATCH_RESPONSE_SCHEMA, max_files_per_trigger, file_glob)
    usable = (rows.filter(F.col("status").eqNullSafe(200) & is_json_object("body"))
              .join(wanted, "matchId", "left_semi").select("matchId", "fetched_at", "body"))
    listed = f"{checkpoint}/taken"

    def commit(df: DataFrame, batch_id: int) -> None:
        # A replayed batch takes its own matches again.
        taken = _read_sink(spark, listed, TAKEN_SCHEMA).where(F.col("batch_id") < batch_id)
        facts = facts_for_pairs(pending, _first_documents(df, taken)).select(*FACT_COLUMN_NAMES).persist()
        _write_batch(facts, sink, batch_id)
        _append_new(store, spark, facts, "match_fact", ["puuid", "matchId"], batch_id, checkpoint)
        facts.unpersist()
        _write_batch(df.select("matchId").distinct(), listed, batch_id)

    _run(usable.writeStream.outputMode("append").foreachBatch(commit), checkpoint)
    if continued:
        location = f"{source}/{file_glob}" if file_glob else source
        _catch_up_facts(spark, store, spark.read.schema(MATCH_RESPONSE_SCHEMA).parquet(location), sink)
    return _read_sink(spark, sink, FACT_SCHEMA)
