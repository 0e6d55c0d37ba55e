"""Made-up documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, id string, bucket int, tokens string, place int"


def sentence(random_: random.Random, n: int) -> str:
    return " ".join("".join(random_.choices("abcdefghij", k=random_.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def docs_of(spark):
    """A table of texts whose other columns have names that operators use inside."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "x", 1, None, 2) for i, t in zip(ids, texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """Null, empty, blank, short, repeated and very long texts, and a null id."""
    long = sentence(random.Random(5), 60_000)
    return docs_of([None, "", " \n\t ", "one", "one", "Ünï 🙂 three words", long, "last"], [0, 1, 2, 3, 3, 4, 5, None])
