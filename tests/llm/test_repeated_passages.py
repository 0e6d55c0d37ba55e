import random

import pytest

from matchlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import sentence


def brute_force(texts, threshold):
    """Maximal runs of bytes covered by a window that also starts somewhere else."""
    starts = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - threshold + 1):
            starts.setdefault(text[at:at + threshold], []).append((i, at))
    covered = [bytearray(len(t)) for t in texts]
    for places in starts.values():
        for i, at in places if len(places) > 1 else []:
            covered[i][at:at + threshold] = b"\1" * threshold
    return [bytes(b for b, cut in zip(t, c) if not cut) for t, c in zip(texts, covered)]


@pytest.mark.parametrize("threshold", [48, 100, 400])
def test_equals_brute_force(docs_of, threshold):
    r = random.Random(threshold)
    shared = [sentence(r, n) for n in (9, 25, 80, 120)]
    texts = [sentence(r, r.randint(0, 90)) + " ".join(r.sample(shared, r.randint(0, 3))) + sentence(r, 20)
             for _ in range(40)]
    texts += ["ab" * 400, "z" * (threshold + 1), "é" * threshold, texts[0], texts[0][:threshold], "", None]
    got = remove_repeated_passages(docs_of(texts), threshold=threshold).collect()
    expected = brute_force([(t or "").encode() for t in texts], threshold)
    assert [bytes(row["kept"]) for row in sorted(got, key=lambda row: row["doc_id"])] == expected


@pytest.mark.parametrize("threshold", [48, 400])
def test_padding_around_a_shorter_repeat_stays(docs_of, threshold):
    r = random.Random(threshold)
    base = sentence(r, 200)
    texts = []
    for at in range(16):  # each place that the string can have in a group of windows
        string, pad = base[at:at + threshold - 15], " " * 15
        texts += [f"{sentence(r, 20)}<{string}>{sentence(r, 20)}", f"{sentence(r, 20)}#{pad}{string}{pad}#{sentence(r, 20)}"]
    for pair in zip(texts[::2], texts[1::2]):
        assert brute_force([t.encode() for t in pair], threshold) == [t.encode() for t in pair]
    got = remove_repeated_passages(docs_of(texts), threshold=threshold).collect()
    expected = brute_force([t.encode() for t in texts], threshold)
    assert [bytes(row["kept"]) for row in sorted(got, key=lambda row: row["doc_id"])] == expected


def test_odd_rows_and_empty_table(odd_docs):
    got = remove_repeated_passages(odd_docs, as_text=True)
    assert got.count() == odd_docs.count()
    assert {(r["doc_id"], r["kept"]) for r in got.collect()} == {(r["doc_id"], r["text"] or "") for r in odd_docs.collect()}
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
