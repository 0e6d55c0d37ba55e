"""Near-duplicate documents by SimHash fingerprints and an index of their neighbours.

Two fingerprints that differ in at most two bits differ in at most one bit from some value between
them. So every fingerprint is listed in the index under itself and each value that differs from it
in one bit: 65 entries of 64 bits. Fingerprints that meet in an entry are the matches, and their complete
distance is verified before they are linked.

An entry can hold at most 65 different fingerprints, so it is kept as one 64-bit mask of the bits
in which they differ from it. No bucket grows with the data: thousands of near copies cost 65 rows
per distinct fingerprint, never a pair for each two of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import written
from matchlake.operators.graph import connected_components

SEED = 42
# Long texts are taken in stretches of about this many bytes.
STRETCH = 1 << 21
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``size`` words, lower-cased in ASCII; of all words if there are fewer."""
    digest, words, at, any_full = xxhash.xxh64_intdigest, [], 0, False
    while at < len(text):
        cut = _SPACE.search(text, at + STRETCH)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.array([digest(run, SEED) for run in runs], np.uint64)
            words, any_full = words[len(words) - size + 1:], True
    if words and not any_full:
        yield np.array([digest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes, size: int) -> int:
    """Bit i is set when it is set in more than half of the shingle hashes; 0 without words."""
    ones, total = np.zeros((8, 8), np.int64), 0
    for hashes in shingle_hashes(text, size):
        # Each byte of a lane counts one bit position; 255 rows fit before it could overflow.
        lanes = (hashes >> _SHIFTS) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
        ones += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
        total += len(hashes)
    bits = (2 * ones.T.reshape(64) > total).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            values = [fingerprint(t.as_py() or b"", size) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())],
                                             ["id", "fingerprint"])
    return run


def links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``src, dst`` that connect all distinct fingerprints within ``max_bits`` (0 to 2)."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    bit = F.expr("shiftleft(1L, bit)")
    entries = fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")).select(
        F.when(F.col("bit") < 0, F.col("fingerprint")).otherwise(F.col("fingerprint").bitwiseXOR(bit)).alias("entry"),
        (F.col("bit") < 0).cast("int").alias("itself"),
        F.when(F.col("bit") < 0, F.lit(0).cast("long")).otherwise(bit).alias("flipped"))
    met = (entries.groupBy("entry").agg(F.max("itself").alias("itself"), F.bit_or("flipped").alias("flipped"))
           .where(F.bit_count("flipped") + F.col("itself") > 1))
    lowest = F.col("flipped").bitwiseAND(-F.col("flipped"))
    centre = F.when(F.col("itself") == 1, F.col("entry")).otherwise(F.col("entry").bitwiseXOR(lowest))
    members = met.select(centre.alias("dst"), "entry", "flipped",
                         F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    edges = members.where(F.col("flipped").bitwiseAND(bit) != 0).select(
        F.col("entry").bitwiseXOR(bit).alias("src"), "dst")
    return edges.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, max_bits))


def simhash_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint every text and group those connected by links of at most ``max_bits`` bits.

    Returns one row per input row: the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the group, the row's own included. Null and blank texts have fingerprint 0 and
    are linked like any other. Repeated rows share a group. Null ids are returned and never name a
    group that holds another id. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    prints = written(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                     .mapInArrow(_fingerprints(shingle_words), f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    edges = links(distinct, max_bits)
    groups = connected_components(spark, distinct.select(F.col("fingerprint").alias("node")), edges)
    groups = written(distinct.join(groups, distinct["fingerprint"] == groups["node"])
                     .select("fingerprint", "component", "first_id"), "fingerprint-groups")
    smallest = written(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = written(groups.join(smallest, "component").select("fingerprint", "component_id"), "named-groups")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
