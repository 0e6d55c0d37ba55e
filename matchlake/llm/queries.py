"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import benchmark_leaks
from matchlake.llm.fill_in_middle import fill_in_middle, original_text
from matchlake.llm.html_text import extract_text
from matchlake.llm.languages import identify_languages, learn_profiles
from matchlake.llm.neighbours import nearest_neighbours
from matchlake.llm.packing import pack_sequences
from matchlake.llm.personal_data import KINDS, find_personal_data
from matchlake.llm.quality import learn_quality, score_quality
from matchlake.llm.repeated_passages import remove_repeated_passages
from matchlake.llm.sharding import shuffled_shards
from matchlake.llm.simhash import simhash_components
from matchlake.llm.tables import fold_of, labelled_sample
from matchlake.llm.toxicity import classify_toxicity, learn_toxicity
from matchlake.llm.whitening import fit_whitening, grid_values, whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages found more than once, as ``text`` too."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"), threshold=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document by SimHash of three-word shingles within two bits."""
    found = simhash_components(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by n-gram profiles learned from the documents not held out."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold_of(F.col("doc_id")) == 0
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document by a model of the labelled documents not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_quality(labelled_sample(docs, _table(spark, tables_dir, "labels"), "quality", most=1500))
    return score_quality(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, also with other numbers, names or units."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents in a reproducible random order, at most one row apart."""
    placed = shuffled_shards(_table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in full training sequences of at most 2,048 tokens."""
    return pack_sequences(_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are toxic, with the probabilities of abuse in prose, in junk, and of any."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    labels = labels.select(
        "doc_id", "toxic", (F.col("toxic") * F.coalesce("quality", F.lit(1))).alias("toxic_prose"),
        (F.col("toxic") * (1 - F.coalesce("quality", F.lit(1)))).alias("toxic_junk"))
    chain = learn_toxicity(labelled_sample(docs, labels, "toxic", most=4000), ["toxic_prose", "toxic_junk", "toxic"])
    return classify_toxicity(docs, chain).where("toxic >= 0.5")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each web page in the page's layout."""
    return extract_text(_table(spark, tables_dir, "pages"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training form, half of them with their middle at the end, as checksums.

    ``restored_sha256`` is that of the text rebuilt from the output.
    """
    done = fill_in_middle(_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the 16 directions in which all differ most, scaled to variance 1."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", grid_values(F.col("embedding")).alias("x"))
    fitted = fit_whitening(rows, components=16)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    found = find_personal_data(_table(spark, tables_dir, "documents"))
    counts = (F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
