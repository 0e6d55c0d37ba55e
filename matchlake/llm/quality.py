"""Text quality scores from supervised subword embeddings.

A text is the average of learned vectors of its words and character n-grams, which are hashed
into a fixed number of rows, and a softmax layer turns the average into class probabilities. Both
are trained together by stochastic gradient descent on labelled texts. A word that repeats the one
before it is the token "repeated word" instead of itself, so repetition is learned as such.

A trained model needs one number for each hashed row, since averaging and the output layer are
both linear; scoring is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import text_blocks, text_bytes, word_hashes, word_spans

ROWS = 1 << 14
_REPEATED_WORD = 0
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def _buckets(data: np.ndarray, starts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Position and hashed row of each token: 3-grams and 5-grams of bytes, then words.

    No token reaches over one of ``starts``, where texts begin.
    """
    inner = np.append(starts[1:], len(data))
    wide, tokens = data.astype(np.uint32), []
    for size in (3, 5):
        if len(data) < size:
            continue
        value = wide[:len(data) - size + 1].copy()
        for i in range(1, size):
            value = value * np.uint32(0x01000193) ^ wide[i:len(data) - size + 1 + i]
        value = (value * np.uint32(0x9E3779B1)) >> np.uint32(18)
        whole = np.ones(len(data) + size, bool)
        for back in range(1, size):
            whole[inner - back] = False
        at = np.flatnonzero(whole[:len(value)])
        tokens.append((at, np.maximum(value[at], 1)))
    start, end = word_spans(~_SPACE[data], starts)
    if len(start):
        value = word_hashes(data, start, end)
        repeated = np.append(False, value[1:] == value[:-1]) & ~np.isin(start, starts)
        tokens.append((start, np.where(repeated, _REPEATED_WORD, np.maximum(value >> np.uint32(18), 1))))
    return tuple(tokens)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The label and the share of each hashed row among the tokens, for each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for part in range(0, len(batch), 64):
            upto = min(part + 64, len(batch))
            shares = np.zeros((upto - part, ROWS), np.float32)
            for first, last, low, high in text_blocks(data, offsets[part:upto + 1]):
                starts = np.clip(offsets[part + first:part + last], low, high) - low
                for at, row in _buckets(data[low:high], starts):
                    text = first + np.searchsorted(starts, at, "right") - 1
                    np.add.at(shares, (text, row), 1)
            shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
            used = [np.flatnonzero(s) for s in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(part, upto - part), pa.array(used, pa.list_(pa.int32())),
                 pa.array([s[u] for s, u in zip(shares, used)], pa.list_(pa.float32()))],
                ["label", "used", "share"])


def train(labels: np.ndarray, used: list, share: list, width: int = 8, epochs: int = 20,
          rate: float = 0.5, batch: int = 32, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and output layer; return the log-odds of label 1 for each hashed row, and a bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (ROWS, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    truth = np.eye(2, dtype=np.float32)[labels]
    steps = max(1, epochs * -(-len(labels) // batch))
    for step in range(steps):
        if step % -(-len(labels) // batch) == 0:
            order = random.permutation(len(labels))
        chosen = order[step % -(-len(labels) // batch) * batch:][:batch]
        columns, place = np.unique(np.concatenate([used[i] for i in chosen]), return_inverse=True)
        x = np.zeros((len(chosen), len(columns)), np.float32)
        x[np.repeat(np.arange(len(chosen)), [len(used[i]) for i in chosen]), place] = np.concatenate(
            [share[i] for i in chosen])
        hidden = x @ vectors[columns]
        logits = hidden @ output + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - truth[chosen]
        now = rate * (1 - step / steps)
        back = error @ output.T
        output -= now * hidden.T @ error / len(chosen) * 10
        bias -= now * error.mean(axis=0)
        vectors[columns] -= now * 100 * (x.T @ back) / len(chosen)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def learn_quality(sample: DataFrame, text_column: str = "text", label_column: str = "quality"
                  ) -> tuple[np.ndarray, float]:
    """Train on a bounded sample of labelled texts with labels 0 and 1, best in equal parts.

    Rows without a label or text teach nothing. Without both labels, the model scores every text
    as the one there is, or 0.5.
    """
    rows = sample.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    found = (rows.mapInArrow(_feature_rows, "label int, used array<int>, share array<float>").toArrow())
    labels = found.column("label").to_numpy()
    if len(set(labels)) < 2:
        return np.zeros(ROWS, np.float32), float(30 * (2 * labels[0] - 1)) if len(labels) else 0.0
    order = np.lexsort((found.column("share").combine_chunks().value_lengths().to_numpy(), labels))
    used = [found.column("used")[int(i)].values.to_numpy() for i in order]
    share = [found.column("share")[int(i)].values.to_numpy() for i in order]
    return train(labels[order], used, share)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The probability from 0 to 1 that each text has label 1: the id column and ``score``.

    Null and empty texts get the model's bias alone. Every row gets one score, repeated rows and
    null ids too; other columns are ignored.
    """
    weight, bias = model[0].astype(np.float64), model[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for first, last, low, high in text_blocks(data, offsets):
                edges = np.clip(offsets[first:last + 1], low, high) - low
                for at, row in _buckets(data[low:high], edges[:-1]):
                    sums = np.concatenate(([0], np.cumsum(weight[row])))
                    cuts = np.searchsorted(at, edges)
                    total[first:last] += sums[cuts[1:]] - sums[cuts[:-1]]
                    count[first:last] += np.diff(cuts)
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_column))
