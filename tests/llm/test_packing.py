import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlake.llm.packing import pack_sequences
from matchlake.llm.tokens import load_encoding, stretches, token_ids
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_ids_are_those_of_the_tokenizer(path):
    tokenizer, encoding, r = Tokenizer.from_file(path), load_encoding(path), random.Random(2)
    parts = [" ", "  ", "\n", "\t ", "a", "don't", "'ll", "É", "½²٣", "\x1c", "\x85", "\xa0", "　", "🙂", "中文", "12,5", "!!", "_", "<|endoftext|>"]
    for text in ["", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(500))]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert token_ids(encoding, text, 1).tolist() == [*expected, 1]
        assert [i for part in stretches(text, 7) for i in encoding.encode(part, allowed_special="all")] == expected


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", " " * 4096 + "b", "\n" * 100_003 + "b", "x \t" + "\t" * 70_000])
def test_ids_of_long_white_space(path, text):
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert token_ids(load_encoding(path), text, 1).tolist() == [*expected, 1]


def test_round_trip(docs_of, odd_docs, path):
    r = random.Random(3)
    docs = docs_of([sentence(r, r.choice((0, 3, 40, 200, 1500))) for _ in range(150)]).unionByName(
        odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).selectExpr("doc_id + 1000 as doc_id", "text", "id", "bucket", "tokens", "place"))
    pieces = pack_sequences(docs, path, longest=512, step_tokens=2048).toPandas()
    encoding = load_encoding(path)
    for row in docs.collect():
        ids, at = token_ids(encoding, row["text"] or "", 1), 0
        for p in pieces[pieces.doc_id == row["doc_id"]].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert zlib.crc32(ids[p.start:at].astype("<u4").tobytes()) == p.ids_crc32
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() == sequence.window.iloc[0] in [1 << i for i in range(10)]
    steps = pieces.groupby(["window", "step"]).length.sum()
    assert (steps <= 2048).all() and (steps.groupby("window").apply(lambda s: (s.iloc[:-1] == 2048).all())).all()


def test_odd_rows_and_empty_table(odd_docs, path):
    assert pack_sequences(odd_docs, path).where("start = 0").count() == odd_docs.count()
    assert pack_sequences(odd_docs.limit(0), path).count() == 0
