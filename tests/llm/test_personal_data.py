"""All names, addresses and numbers in these texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from matchlake.llm.personal_data import FEATURES, KINDS, find_personal_data, learn_selector, running_totals
from tests.llm.conftest import sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_version(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def card(random_):
    digits = "4" + "".join(random_.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_certain_spans_equal_the_plain_patterns(docs_of):
    random_ = random.Random(6)
    texts = [None, "", "a@b@c.d", "a@b.c_d@e.f.+x@y.z", "é🙂 x@y.example 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "+1 +12 (34) 5678-901. ",
             "a" * 2_000, "1" * 2_000, "+1" + " " * 2_000, "4111 1111-1111 1111 1", "1.1.1.1 " * 3_000]
    texts += ["".join(random_.choices(["@", ".", "+", "-", " ", "(", ")", "_", "a", "é", "1", "23", "255", "4111111111111111"], k=60))
              for _ in range(400)]
    # Long runs, for which the plain patterns take too long.
    runs = {"a" * 300_000: [], "1" * 100_000: [], "0" * 100_000: [], "1 " * 50_000: [], "+1" + " " * 200_000: [],
            "a@b" + ".c" * 50_000: [(0, 0, 100_003)]}
    got = {r["doc_id"]: r for r in find_personal_data(docs_of([*texts, *runs])).collect()}
    assert len(got) == len(texts) + len(runs)
    assert [[tuple(s) for s in got[len(texts) + i]["certain"]] for i in range(len(runs))] == list(runs.values())
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i]["certain"]] == plain_version(text), text and text[:100]
        assert set(got[i]["certain"]) <= set(got[i]["spans"])
    assert find_personal_data(docs_of([])).count() == 0


def test_other_spellings_are_added_and_plain_numbers_are_not(docs_of):
    random_ = random.Random(8)
    def number(k):
        return "".join(random_.choices("23456789", k=k))
    def phone():
        return f"({number(3)}) 555-{number(4)}"
    makers = [lambda: f"+1 {phone()}", lambda: f"{sentence(random_, 1)}.{number(2)}@mail{number(1)}.example.com",
              lambda: f"10.{number(2)}.{number(2)}.1{number(1)}", lambda: card(random_), lambda: f'key = "{number(9)}ab{number(12)}f"',
              lambda: f"order {number(8)}", lambda: f"{number(3)}/{number(3)}/{number(3)}"]
    texts = [f"{sentence(random_, 8)} {random_.choice(makers)()} {sentence(random_, 8)}" for _ in range(1500)]
    loose = [f"words {phone()} here", "write to ann.22 (at) mail7.example.com now"]
    clean = ["build 20250107123 of x", "sums of 12345678 and 7", "look at the end dot then go"]
    got = {r["doc_id"]: [KINDS[s["kind"]] for s in r["spans"]] for r in find_personal_data(docs_of(loose + clean + texts)).collect()}
    assert [got[i] for i in range(5)] == [["phone"], ["email"], [], [], []]


def test_running_totals_over_block_edges(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    table = spark.createDataFrame([(n, list(range(n))) for n in sizes], "n int, v array<int>")
    for row in table.select("n", running_totals(F.col("v")).alias("t")).collect():
        assert row["t"] == [i * (i + 1) // 2 for i in range(row["n"])]


def test_selector_learns_from_every_candidate(spark):
    # Each kind has one candidate with the fewest digits and one with the most.
    rows = spark.range(24_000).selectExpr(
        "concat('n', id) AS text", "element_at(array('email', 'ip', 'card', 'phone'), int(id % 4) + 1) AS kind", "int(id % 8 < 4) AS label",
        "CASE WHEN id < 4 THEN 1D WHEN id BETWEEN 8 AND 11 THEN 30D ELSE 10D + id % 5 END AS digits",
        *(f"double(id % 8 < 4) AS {name}" for name in FEATURES if name != "digits"))
    selector = learn_selector(rows)
    assert {kind: ranges["digits"] for kind, ranges in selector.ranges.items()} == dict.fromkeys(KINDS, (1.0, 30.0))
    assert selector.least.keys() == set(KINDS)
