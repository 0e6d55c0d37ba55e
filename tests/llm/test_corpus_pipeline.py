import corpus_pipeline
from pyspark.sql import functions as F

TYPES = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark, sf001):
    text = " ".join(f"word{i}" for i in range(200))
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    docs = spark.createDataFrame([
        (1, text, "en", "a", 5), (1, text, "en", "a", 5), (2, text, None, None, None), (None, None, None, None, None),
        (None, "other words here", "en", "a", 1), (3, f"before {item} after", "en", "a", 1), (4, "", "en", "a", 0)], TYPES)
    kept = {name: stage(spark, docs, sf001) for name, stage in corpus_pipeline.STAGES}
    for name in list(kept)[:-1]:
        assert kept[name].columns == corpus_pipeline.COLUMNS
    ids = {name: sorted(str(r["doc_id"]) for r in df.collect()) for name, df in kept.items()}
    assert ids["near duplicates"] == ["1", "3", "None", "None"]
    assert len(ids["repeated passages"]) == docs.count()
    assert ids["benchmark leaks"] == sorted(["1", "1", "2", "4", "None", "None"])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0
