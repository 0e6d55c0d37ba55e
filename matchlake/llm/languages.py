"""Language identification with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, with word edges) of a
language by rank. A text is given the language whose profile its own ranking is nearest to by the
out-of-place distance: the sum over its n-grams of how many ranks each lies from its place in the
profile, or the profile's length where it is missing (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import bounded_sample

UNDETERMINED = "und"
STRETCH = 1 << 18
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams of a text, in order, and how often each occurs."""
    letters, text, found = _letter_table(), text.lower(), []
    for at in range(0, len(text), STRETCH):
        # One character before and two after, so that each n-gram starts in exactly one stretch.
        part = ("\n" if at == 0 else "") + text[max(at - 1, 0):at + STRETCH + 1] + "\n"
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.where(letters[code], code, 0).astype(np.uint32)
        if at + STRETCH + 1 < len(text):
            code = code[:-1]
        one, two, three = code[:-2], code[1:-1], code[2:]
        pair = (one * np.uint32(0x9E3779B1) + two) * np.uint32(0x85EBCA6B)
        middle = two != 0
        grams = np.concatenate((two[middle] * np.uint32(0xC2B2AE35), pair[middle],
                                (pair ^ three * np.uint32(0x27D4EB2F))[middle]))
        found.append(np.unique(grams, return_counts=True))
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if len(found) == 1:
        return found[0]
    grams, which = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(which, np.concatenate([c for _, c in found])).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            grams, counts = ngram_counts(text.as_py() or "")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   length: int = 300, most: int = 2000) -> dict[str, np.ndarray]:
    """The ``length`` most frequent n-grams of each language, from about ``most`` texts of each.

    Rows without a language or text teach nothing.
    """
    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    rows = bounded_sample(rows.where("lang is not null and text is not null"), "lang", most)
    counts = (rows.mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    profiles: dict[str, list] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.uint32) for lang, grams in profiles.items()}


class Profiles:
    """Profiles arranged for lookups: the ranks of all their n-grams in each language."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int):
        self.langs, self.length = sorted(profiles), length
        self.grams = np.unique(np.concatenate([profiles[k] for k in self.langs] or [np.zeros(0, np.uint32)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the largest possible."""
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = np.argsort(-counts, kind="stable")[:self.length]
        grams = grams[top]
        place = np.searchsorted(self.grams, grams)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != grams] = len(self.grams)
        ranks = self.ranks[place]
        out_of_place = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(grams))[:, None]))
        distance = out_of_place.sum(axis=0)
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (self.length * len(grams)))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], length: int = 300,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of each text: the id column, ``lang_pred`` and ``score`` from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0. Ties go to the first language
    by name. Every row gets one result, repeated rows and null ids too; other columns are ignored.
    """
    known = Profiles(profiles, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.nearest(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column))
