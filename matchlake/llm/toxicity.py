"""Toxicity categories predicted by a chain of linear classifiers.

The first classifier sees which words a text holds. Each later one also sees the probabilities that
the earlier ones gave, so it learns how categories go together. In training those probabilities
are out of fold: they come from classifiers that have not seen the text, as in use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import written

_WORD = re.compile(r"[^\W\d_]+")


# Letters of a word that mostly stay the same when it is inflected or compounded.
STEM = 5


def distinct_words(text: str) -> set[str]:
    """The words of a text and the stems of longer ones, which end in a hyphen."""
    words = set(_WORD.findall(text.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the bias.

    Both labels weigh the same in all, since toxic texts are few.
    """
    x, y = np.hstack((x, np.ones((len(x), 1), x.dtype))), y.astype(x.dtype)
    positive = min(max(float(y.mean()), 1 / (len(y) + 1)), len(y) / (len(y) + 1))
    share = np.where(y > 0, 0.5 / positive, 0.5 / (1 - positive)).astype(x.dtype) / len(y)
    weight = ahead = np.zeros(x.shape[1], x.dtype)
    # The loss curves by a quarter of the largest eigenvalue at most, which the row lengths bound.
    rate = x.dtype.type(1 / ((share * (x ** 2).sum(axis=1)).sum() / 4 + penalty))
    for step in range(steps):
        slope = x.T @ (share * (_sigmoid(x @ ahead) - y)) + penalty * ahead
        before, weight = weight, ahead - rate * slope
        ahead = weight + step / (step + 3) * (weight - before)
    return weight


@dataclass
class ToxicityChain:
    """Known words and, for each category, weights of the words, earlier categories and a bias."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, text: str) -> list[float]:
        at = [self.words[w] for w in distinct_words(text) & self.words.keys()]
        found: list[float] = []
        for weight in self.weights:
            score = weight[at].sum() + weight[len(self.words):-1] @ np.array(found) + weight[-1]
            found.append(float(_sigmoid(score)))
        return found


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """Weights for each column of ``labels``, in order. Row i belongs to fold i mod ``folds``."""
    weights, fold = [], np.arange(len(x)) % folds
    for y in labels.T:
        weights.append(fit_linear(x, y))
        unseen = np.zeros(len(x))
        for i in range(folds):
            model = fit_linear(x[fold != i], y[fold != i])
            unseen[fold == i] = _sigmoid(x[fold == i] @ model[:-1] + model[-1])
        x = np.hstack((x, unseen[:, None].astype(x.dtype)))
    return weights


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(distinct_words(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("labels"), pa.array(words, pa.list_(pa.string()))],
                                         ["labels", "words"])


def learn_toxicity(sample: DataFrame, categories: list[str], text_column: str = "text",
                   most_words: int = 1000) -> ToxicityChain:
    """Train a chain on a bounded sample of texts with a 0/1 column for each category.

    The words used are the ``most_words`` whose presence differs most between texts with and
    without some category; those that are as frequent in both tell nothing. Rows without a text or a label teach nothing; without any rows, every
    text gets 0.5.
    """
    labels = F.array(*(F.col(c).cast("double") for c in categories))
    rows = sample.select(labels.alias("labels"), F.col(text_column).alias("text")).where(
        "text is not null and not exists(labels, x -> x is null)")
    rows = written(rows.mapInArrow(_words_of_texts, "labels array<double>, words array<string>"), "labelled-words")
    size, *positives = rows.agg(F.count("*"), *(F.sum(F.get("labels", F.lit(i))) for i in range(len(categories)))).first()
    if not size:
        return ToxicityChain(categories, {}, [np.zeros(i + 1) for i in range(len(categories))])
    held = rows.select("labels", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(F.get("labels", F.lit(i))).alias(f"n{i}") for i in range(len(categories))))
    spread = F.sqrt(F.col("n") / size * (1 - F.col("n") / size) + 1 / size)
    apart = [F.abs(F.col(f"n{i}") - F.col("n") * p / size) / (spread * (p * (1 - p / size) + 1) ** 0.5)
             for i, p in enumerate(positives)]
    top = (held.where("n > 2").withColumn("apart", F.greatest(*apart, F.lit(0.0))).where("apart > 1")
           .orderBy(F.desc("apart"), "word").limit(most_words).collect())
    words = {row["word"]: i for i, row in enumerate(top)}
    kept = F.array_intersect("words", F.lit(list(words)) if words else F.array().cast("array<string>"))
    found = sorted((tuple(r["labels"]), sorted(words[w] for w in r["kept"]))
                   for r in rows.select("labels", kept.alias("kept")).collect())
    x = np.zeros((len(found), len(words)), np.float32)
    for i, (_, at) in enumerate(found):
        x[i, at] = 1
    return ToxicityChain(categories, words, fit_chain(x, np.array([y for y, _ in found])))


def classify_toxicity(docs: DataFrame, chain: ToxicityChain, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The id column and the probability of each category for every text.

    Null and empty texts get what the chain says of a text without known words. Every row gets one
    result, repeated rows and null ids too; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([chain.probabilities(t.as_py() or "") for t in batch.column("text")])
            found = found.reshape(len(batch), len(chain.categories))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T.copy())],
                                             ["id", *(f"p{i}" for i in range(len(chain.categories)))])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = "".join(f", p{i} double" for i in range(len(chain.categories)))
    found = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}{columns}")
    return found.select(F.col("id").alias(id_column),
                        *(F.col(f"p{i}").alias(c) for i, c in enumerate(chain.categories)))
