"""Rewrites, merges, exports and checks of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.stats import row_fingerprint
from matchlake.schemas import FACT_COLUMN_NAMES, FACT_SCHEMA, PLAYER_SCHEMA
from matchlake.sources.store import Store

FEAT_FIELDS = ("featEpicMonsterKill", "featFirstBlood", "featFirstTurret")


def one_fact_per_pair(facts: DataFrame) -> DataFrame:
    """One row per (puuid, matchId): the most complete one (fewest nulls, then smallest
    fingerprint, so the choice is repeatable). ``min_by`` is combined map-side."""
    nulls = sum((F.col(c).isNull().cast("int") for c in FACT_COLUMN_NAMES), F.lit(0))
    fp = row_fingerprint()
    ranked = facts.select(F.struct(*FACT_COLUMN_NAMES).alias("row"), "puuid", "matchId",
                          F.struct(nulls.alias("n"), fp[0], fp[1]).alias("order"))
    best = ranked.groupBy("puuid", "matchId").agg(F.min_by("row", "order").alias("row"))
    return best.select("row.*")


def dedupe_match_facts(spark: SparkSession, store: Store) -> DataFrame:
    """Rewrite the store's fact table with one row per (puuid, matchId)."""
    return store.replace(one_fact_per_pair(store.scan_or_empty(spark, "match_fact")), "match_fact")


def merge_facts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored facts with every pair present in ``rebuilt`` replaced by the rebuilt rows."""
    keys = rebuilt.select(F.col("puuid").alias("_rp"), F.col("matchId").alias("_rm")).distinct()
    condition = F.col("puuid").eqNullSafe(F.col("_rp")) & F.col("matchId").eqNullSafe(F.col("_rm"))
    kept = stored.join(keys, condition, "left_anti")
    return kept.select(*FACT_COLUMN_NAMES).unionByName(rebuilt.select(*FACT_COLUMN_NAMES))


def upsert_match_facts(spark: SparkSession, store: Store, rebuilt: DataFrame) -> DataFrame:
    """Merge rebuilt facts into the store's fact table by (puuid, matchId)."""
    return store.replace(merge_facts(store.scan_or_empty(spark, "match_fact"), rebuilt), "match_fact")


def upsert_players(spark: SparkSession, store: Store, merged: DataFrame) -> DataFrame:
    """Put the merged player table (one current name per account) in place of ``player``."""
    return store.replace(merged.select(*PLAYER_SCHEMA.fieldNames()), "player")


def export_by_patch(spark: SparkSession, facts: DataFrame, out_path: str) -> DataFrame:
    """Write every fact row into a folder partitioned by ``patch``; report rows per patch.

    ``patch`` is a copy of ``gameVersion``, which stays in the files, since a folder name cannot
    tell an empty version from a missing one. A patch is written by eight tasks at most.
    Counts are taken from the written folder, so they are the rows that landed.
    """
    rows = facts.select(*FACT_COLUMN_NAMES, F.col("gameVersion").alias("patch"))
    rows = rows.repartition("patch", F.pmod(F.xxhash64("matchId"), F.lit(8)))
    rows.write.mode("errorifexists").partitionBy("patch").parquet(out_path)
    return read_export(spark, out_path).groupBy("gameVersion").agg(F.count("*").alias("rows"))


def read_export(spark: SparkSession, out_path: str) -> DataFrame:
    """Read an export folder back with the fact table's columns, order and types."""
    return spark.read.schema(FACT_SCHEMA).parquet(out_path).select(*FACT_COLUMN_NAMES)


def _violation_rules() -> list[tuple[str, Column]]:
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    bigints = [f.name for f in FACT_SCHEMA.fields
               if f.dataType.simpleString() == "bigint" and f.name not in FEAT_FIELDS]
    negative = F.lit(False)
    for c in bigints:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    bad_feat = F.lit(False)
    for c in FEAT_FIELDS:
        bad_feat = bad_feat | F.coalesce(~F.col(c).isin(-1, 0, 1, 2), F.lit(False))
    return [
        ("key", blank("matchId") | blank("puuid")),
        ("team", ~F.coalesce(F.col("teamId").isin(100, 200), F.lit(False))),
        ("version", ~F.coalesce(F.col("gameVersion").rlike(r"^[0-9]+\.[0-9]+\z"), F.lit(False))),
        ("negative", negative),
        ("feat", bad_feat),
        ("null_win", F.col("win").isNull()),
    ]


def fact_violations(facts: DataFrame) -> DataFrame:
    """Every fact row that breaks a rule, with the first rule it breaks (all columns kept)."""
    rule = None
    for name, broken in reversed(_violation_rules()):
        rule = F.when(broken, F.lit(name)) if rule is None else F.when(broken, F.lit(name)).otherwise(rule)
    return facts.withColumn("rule", rule).filter(F.col("rule").isNotNull())


def validate_match_facts(spark: SparkSession, facts: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine violating fact rows with their rule; return ``matchId, puuid, rule``."""
    fact_violations(facts).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select("matchId", "puuid", "rule")


# Reference SQL (DuckDB, tables as views) for the export report and the fact rules above.

EXPORT_FACTS_BY_PATCH_SQL = "SELECT gameVersion, count(*) AS rows FROM match_fact GROUP BY gameVersion"


def _validate_sql() -> str:
    bigints = [f.name for f in FACT_SCHEMA.fields
               if f.dataType.simpleString() == "bigint" and f.name not in FEAT_FIELDS]
    negative = " OR ".join(f"coalesce({c} < 0, false)" for c in bigints)
    feat = " OR ".join(f"coalesce({c} NOT IN (-1, 0, 1, 2), false)" for c in FEAT_FIELDS)
    return f"""SELECT matchId, puuid, rule FROM (
  SELECT matchId, puuid, CASE
    WHEN matchId IS NULL OR matchId = '' OR puuid IS NULL OR puuid = '' THEN 'key'
    WHEN NOT coalesce(teamId IN (100, 200), false) THEN 'team'
    WHEN NOT coalesce(regexp_full_match(gameVersion, '[0-9]+\\.[0-9]+'), false) THEN 'version'
    WHEN {negative} THEN 'negative'
    WHEN {feat} THEN 'feat'
    WHEN win IS NULL THEN 'null_win' END AS rule
  FROM match_fact) WHERE rule IS NOT NULL"""


VALIDATE_MATCH_FACTS_SQL = _validate_sql()
