"""From a table of raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, as rows of ``documents``, and its
result is written before the next stage reads it. Only the last one returns sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import benchmark_leaks
from matchlake.llm.packing import pack_sequences
from matchlake.llm.quality import learn_quality, score_quality
from matchlake.llm.repeated_passages import remove_repeated_passages
from matchlake.llm.simhash import simhash_components
from matchlake.llm.tables import labelled_sample, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
PASSAGE_BYTES = 220


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells rows apart also where ids are null or repeated."""
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that score 0.3 or more for quality, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_quality(labelled_sample(docs, labels, "quality", most=1500))
    scored = score_quality(docs.select(F.struct(*COLUMNS).alias("row"), "text"), model, id_column="row")
    return scored.where("score >= 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; exact repeats once."""
    groups = simhash_components(_keyed(docs), id_column="row", shingle_words=3, max_bits=2)
    first = groups.where(F.col("row").eqNullSafe(F.col("component_id"))).select("row")
    return _keyed(docs).join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once and have at least 220 bytes, as 50 words nearly always do.

    Null texts become empty, and repeated rows lose all that they share.
    """
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    cut = remove_repeated_passages(rows, id_column="row", threshold=PASSAGE_BYTES, as_text=True)
    return cut.select("row.doc_id", F.col("kept").alias("text"), "row.lang", "row.source",
                      F.length("kept").cast("long").alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item, neither as it is nor with other values."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = benchmark_leaks(_keyed(docs), benchmark, id_column="row").select("row").distinct()
    return _keyed(docs).join(leaks, "row", "left_anti").select(*COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all documents into full sequences of at most 2,048 tokens."""
    return pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
