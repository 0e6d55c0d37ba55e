import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm.fill_in_middle import CountedText, Summaries, chunk_edges, fill_in_middle, original_text
from tests.llm.conftest import sentence

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores_the_text(docs_of):
    random_ = random.Random(3)
    long = sentence(random_, 30_000)
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "a b c", "has <S> inside", "<" * 9, "S><P x <", " " * 300_000,
             "x" * 300_000, "é ü 🙂 " * 20_000, long, long, long[7:90_000] + " " + long[:50_000]]
    texts += [sentence(random_, random_.randint(1, 900)).replace("a ", random_.choice(["\t", "  \n", "a é "]))
              for _ in range(150)]
    ids = [*range(len(texts) - 1), None]
    docs = docs_of(texts * 2, ids * 2)
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == 2 * len(texts)
    known = dict(zip(ids, texts))
    for row in got:
        assert tuple(row[1:6]) == plain_version(row["doc_id"], known[row["doc_id"]])
        assert row["back"] == (known[row["doc_id"]] or "")
    assert {row["form"] for row in got} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_token_end_is_found_at_chunk_edges():
    text = (sentence(random.Random(9), 900) + " é  " + "z" * 700 + "\n").encode()
    edges, _ = chunk_edges(np.frombuffer(text, np.uint8), np.array([0]))
    assert len(edges) > 3
    counted = CountedText(text, edges.tolist(), Summaries(most=1000))
    ends = [len("".join(TOKEN.findall(text.decode())[:k]).encode()) for k in range(counted.units + 1)]
    assert [counted.end_of(k) for k in range(counted.units + 1)] == ends
