"""Held-out accuracy of the trained models, and their results for odd rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import queries
from matchlake.llm.languages import identify_languages, learn_profiles
from matchlake.llm.quality import learn_quality, score_quality
from matchlake.llm.tables import word_hashes
from matchlake.llm.toxicity import classify_toxicity, learn_toxicity
from tests.llm.conftest import sentence


def test_languages(spark, sf001, odd_docs):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    profiles = learn_profiles(spark.createDataFrame([("one", "xx"), ("drei", "yy"), (None, "zz"), ("a", None)], "text string, lang string"))
    assert set(profiles) == {"xx", "yy"}
    got = {(r["doc_id"], r["lang_pred"]) for r in identify_languages(odd_docs, profiles).collect()}
    assert {(0, "und"), (1, "und"), (2, "und"), (3, "xx")} <= got
    assert identify_languages(odd_docs.limit(0), {}).count() == 0


def test_quality(spark, sf001, odd_docs):
    found = queries.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    model = learn_quality(odd_docs.withColumn("quality", F.col("doc_id") % 2))
    scores = score_quality(odd_docs, model)
    assert scores.where("score between 0 and 1").count() == odd_docs.count()
    one_label = learn_quality(odd_docs.withColumn("quality", F.lit(1)))
    assert score_quality(odd_docs, one_label).where("score > 0.99").count() == odd_docs.count()
    nothing = learn_quality(odd_docs.limit(0).withColumn("quality", F.lit(1)))
    assert score_quality(odd_docs, nothing).where("score = 0.5").count() == odd_docs.count()


def test_toxicity(spark, docs_of, odd_docs):
    # Made-up insults stand for two categories; the second occurs only together with the first.
    texts = [f"word{i} plain{i % 7} talk" + " dolt" * (i % 2) + " vermin" * (i % 4 == 1) for i in range(200)]
    sample = docs_of(texts).withColumn("insult", F.col("doc_id") % 2).withColumn("hate", (F.col("doc_id") % 4 == 1).cast("int"))
    chain = learn_toxicity(sample, ["insult", "hate"])
    got = {r["doc_id"]: (r["insult"] > 0.5, r["hate"] > 0.5) for r in classify_toxicity(
        docs_of(["a new dolt", "Vermin and DOLT!", "plain talk", None]), chain).collect()}
    assert got == {0: (True, False), 1: (True, True), 2: (False, False), 3: (False, False)}
    assert classify_toxicity(odd_docs, chain).count() == odd_docs.count()
    unknown = learn_toxicity(sample.limit(0), ["insult", "hate"])
    assert classify_toxicity(odd_docs, unknown).where("insult = 0.5 and hate = 0.5").count() == odd_docs.count()


def test_every_language_is_learned(spark):
    names = [f"l{i}" for i in range(230)]
    r = random.Random(1)
    own = {name: [sentence(r, 1) for _ in range(6)] for name in names}
    rows = [(name, " ".join(r.choices(own[name], k=30))) for name in names for _ in range(3)]
    assert set(learn_profiles(spark.createDataFrame(rows, "lang string, text string"))) == set(names)


def test_words_are_hashed_whole():
    text = b"internationalization internationalizations internationalizations a"
    data = np.frombuffer(text, np.uint8)
    start, end = (np.array(x) for x in zip(*(m.span() for m in re.finditer(rb"\S+", text))))
    one, other, again, short = word_hashes(data, start, end)
    assert one != other == again != short
