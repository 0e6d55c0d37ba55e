"""Hierarchical packing of documents into training sequences of several lengths.

Tiers are powers of two up to the longest window. A document longer than that fills windows of its
own, and what is left of it is routed, like a short document, to the smallest tier that holds it.
The longest tier is packed first, and its gaps are filled with the longest pieces of shorter tiers
that fit. Only when none fits is a piece cut, so every sequence is full and none is padded.

Each task packs the documents it reads as they come and keeps a few windows' worth of them. Full
sequences of one length are then grouped into steps of equal token counts over the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import written
from matchlake.llm.tokens import load_encoding, token_ids

# Tokens gathered before packing, and tokens left for the next round to choose from.
GATHERED, RESERVE = 1 << 21, 1 << 17


class Document(NamedTuple):
    key: object
    ids: np.ndarray


class Piece(NamedTuple):
    document: Document
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(start=self.start + length, length=self.length - length)


class Pool:
    """Pieces by length; bit n of ``lengths`` is set when there is one of length n."""

    def __init__(self, longest: int):
        self._pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.lengths, self.tokens = 0, 0

    def put(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self.lengths |= 1 << piece.length
        self.tokens += piece.length

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def longest_within(self, most: int) -> Piece | None:
        fitting = self.lengths & ((2 << most) - 1)
        return self._take(fitting.bit_length() - 1) if fitting else None

    def shortest_over(self, length: int) -> Piece | None:
        longer = self.lengths >> (length + 1)
        return self._take((longer & -longer).bit_length() + length) if longer else None


def _in_powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Lay the last pieces of a task into windows of the powers of two that sum to their length."""
    left = sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while left:
        gap, row = 1 << (left.bit_length() - 1), []
        left -= gap
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                piece, rest = piece.cut(gap)
                pieces.append(rest)
            row.append(piece)
            gap -= piece.length
        yield row


def pack(pool: Pool, longest: int, keep: int = 0) -> Iterator[list[Piece]]:
    """Full sequences made of the pool's pieces, until at most ``keep`` tokens are left in it."""
    while pool.tokens > keep:
        row = [pool.longest_within(longest)]
        gap = (1 << (row[0].length - 1).bit_length()) - row[0].length
        while gap:
            piece = pool.longest_within(gap)
            if piece is None:
                longer = pool.shortest_over(gap)
                if longer is None:
                    yield from _in_powers(row)
                    return
                piece, rest = longer.cut(gap)
                pool.put(rest)
            row.append(piece)
            gap -= piece.length
        yield row


def _pack_task(path: str, longest: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pool = load_encoding(path), Pool(longest)
        task, sequence, placed = TaskContext.get().partitionId(), 0, {}

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset, size = 0, sum(p.length for p in pieces)
                place = placed[size] = placed.get(size, -1) + 1
                for p in pieces:
                    crc = zlib.crc32(p.document.ids[p.start:p.start + p.length])
                    yield (p.document.key, p.start, p.length, crc, len(p.document.ids),
                           task << 32 | sequence, offset, size, task, place)
                    offset += p.length
                sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "task", "place"])

        found, id_type = [], None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                document = Document(key, token_ids(encoding, text.as_py() or "", end_id))
                whole = len(document.ids) // longest * longest
                found += rows([Piece(document, at, longest)] for at in range(0, whole, longest))
                if whole < len(document.ids):
                    pool.put(Piece(document, whole, len(document.ids) - whole))
                if pool.tokens > GATHERED:
                    found += rows(pack(pool, longest, RESERVE))
                if len(found) > 10_000:
                    yield batch_of(found)
                    found = []
        found += rows(pack(pool, longest))
        if found:
            yield batch_of(found)
    return run


def pack_sequences(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                   step_tokens: int = 1 << 19, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize all documents and lay every token into one full sequence.

    ``longest`` and ``step_tokens`` are powers of two. Returns one row per piece of a document: the
    id column, ``start`` and ``length`` in the document's tokens, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``window`` (its length) and ``step``. A step holds
    ``step_tokens`` tokens in sequences of one length; only the last of each length can hold fewer.

    Each document ends with ``end_id``, so null and empty texts are one token. Repeated rows are
    packed as often as they occur; null ids are kept. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    pieces = written(source.mapInArrow(
        _pack_task(tokenizer_path, longest, end_id),
        f"id {source.schema['id'].dataType.simpleString()}, {columns}, window long, task long, place long"), "pieces")
    before = Window.partitionBy("window").orderBy("task")
    first = pieces.groupBy("window", "task").agg((F.max("place") + 1).alias("n")).select(
        "window", "task", (F.sum("n").over(before) - F.col("n")).alias("first"))
    step = F.floor((F.col("first") + F.col("place")) * F.col("window") / step_tokens).cast("long")
    return (pieces.join(first, ["window", "task"]).withColumn("step", step)
            .select(F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    "offset", "window", "step"))
