import random
import re

import xxhash

from matchlake.llm.simhash import simhash_components
from tests.llm.conftest import sentence


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_equals_all_pairs(docs_of):
    r = random.Random(1)
    texts = [sentence(r, 150) for _ in range(12)] + [None, "", "A b", "a B", "x"]
    for base in texts[:12]:  # near copies with one word changed, and copies of those
        words = base.split()
        for _ in range(4):
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {row["doc_id"]: row for row in simhash_components(docs_of(texts)).collect()}
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_odd_rows_and_empty_table(odd_docs):
    got = simhash_components(odd_docs)
    assert got.count() == odd_docs.count()
    assert {r["component_id"] for r in got.where("doc_id < 3").collect()} == {0}
    assert simhash_components(odd_docs.limit(0)).count() == 0
