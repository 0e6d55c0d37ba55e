import zlib

import pytest
from pyspark.sql import functions as F

from matchlake.llm.sharding import permuted, shuffled_shards


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 1009, 4096])
def test_permutation(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, key=3)).collect()]
    assert sorted(places) == list(range(n))
    if n > 100:
        assert places != [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, key=4)).collect()]


def test_shards(odd_docs):
    got = shuffled_shards(odd_docs, shards=3).collect()
    by_shard = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(3)]
    assert sorted(map(len, by_shard)) == [2, 3, 3]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    texts = sorted((len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in odd_docs.collect())
    assert sorted((r["size"], r["text_crc32"]) for r in got) == texts
    assert sorted(map(str, got)) == sorted(map(str, shuffled_shards(odd_docs.repartition(5), shards=3).collect()))
    assert shuffled_shards(odd_docs.limit(0)).count() == 0
