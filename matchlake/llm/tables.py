"""Small helpers the corpus operators share: written intermediate tables, bounded samples and
access to the bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.config import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that were running, not the steps
    before, and a table that several later steps read is computed once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: Column, folds: int = 5) -> Column:
    """Fold number of a row from the CRC-32 of its key written as text; null keys are fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def bounded_sample(df: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` different rows for each value of ``by``, chosen by a hash of the whole row.

    Smaller groups are taken whole. The same rows are chosen whatever the partitioning, and a row
    that is repeated many times counts once. ``by`` should have few values, such as labels or languages.
    """
    mark = F.xxhash64(*df.columns)
    sizes = (df.where(F.col(by).isNotNull()).groupBy(by).agg(F.approx_count_distinct(mark).alias("n"))
             .orderBy(by).collect())
    if not sizes:
        return df.limit(0)
    shares = F.create_map(*(F.lit(v) for row in sizes for v in (row[by], most / max(row["n"], 1))))
    return df.where(F.pmod(mark, F.lit(1_000_003)) / 1_000_003.0 < F.element_at(shares, F.col(by))).distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, by: str, most: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``text`` and the label columns of about ``most`` documents for each value of the label ``by``.

    Documents that the fold rule holds out, and those without a text or a label, are never chosen.
    The labels are sampled first, so only a few thousand short rows are sent to every task.
    """
    known = labels.where((fold_of(F.col(id_column)) != 0) & F.col(by).isNotNull())
    chosen = F.broadcast(bounded_sample(known, by, most))
    texts = docs.select(id_column, F.col(text_column).alias("text")).where("text is not null")
    return texts.join(chosen, id_column).drop(id_column)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offset where each row starts.

    Row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null row is empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def row_groups(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``most`` bytes; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


def text_blocks(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18
                ) -> Iterator[tuple[int, int, int, int]]:
    """Ranges (first row, end row, first byte, end byte) to work through the rows in small arrays.

    A row of over ``most`` bytes is cut after spaces, at places that depend on its own text only.
    """
    for first, last in row_groups(offsets, most):
        at, end = int(offsets[first]), int(offsets[last])
        while last == first + 1 and end - at > most:
            spaces = np.flatnonzero(data[at + most:min(end, at + 2 * most)] == 32)
            cut = at + most + int(spaces[0]) + 1 if len(spaces) else min(end, at + 2 * most)
            yield first, last, at, cut
            at = cut
        yield first, last, at, end


def word_spans(member: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values in ``member``; runs also end at ``breaks``."""
    edges = np.diff(member.astype(np.int8), prepend=0, append=0)
    inner = breaks[(breaks > 0) & (breaks < len(member))]
    inner = np.unique(inner[member[inner] & member[inner - 1]])
    return (np.sort(np.concatenate((np.flatnonzero(edges == 1), inner))),
            np.sort(np.concatenate((np.flatnonzero(edges == -1), inner))))


_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """32-bit hashes of whole words, from running sums over all bytes: a word's length costs nothing."""
    power = np.ones((2, len(data) + 1), np.uint64)
    power[0, 1:], power[1, 1:] = _STEP, _STEP_BACK
    power = np.cumprod(power, axis=1, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[0, :-1], out=sums[1:])
    value = (sums[end] - sums[start]) * power[1, start]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(_STEP)
    return (value >> np.uint64(32)).astype(np.uint32)
