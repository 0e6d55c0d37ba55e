"""Reproducible shuffling into shards with a Feistel permutation over global row numbers.

Every row gets a number from 0 to n - 1. A keyed Feistel network permutes a rectangle of just over
n numbers, and cycle walking leads back into the range whenever it steps outside, so the result is
a permutation of the row numbers. Shard and slot follow from the permuted number alone: nothing is
looked up or moved to know where a row belongs, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import written

ROUNDS = 6
# Longest walk back into the range. The rectangle has fewer than sqrt(n) + 1 numbers too many, so a
# longer one can't happen below about 1,000 rows and has a chance of n ** -16 above.
WALK = 32


def permuted(number: Column, n: int, key: int) -> Column:
    """The place of row ``number`` (0 to ``n`` - 1) in a permutation chosen by ``key``."""
    wide = max(1, math.isqrt(max(n, 1) - 1) + 1)
    high = max(1, -(-n // wide))

    def feistel(x: Column) -> Column:
        halves = F.struct(F.floor(x / wide).cast("long").alias("a"), (x % wide).alias("b"))

        def swap(state: Column, turn: Column) -> Column:
            size = F.when(turn % 2 == 0, F.lit(high)).otherwise(F.lit(wide)).cast("long")
            mixed = F.pmod(F.xxhash64(state["b"], turn, F.lit(key)), size)
            return F.struct(state["b"].alias("a"), ((state["a"] + mixed) % size).alias("b"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, swap,
                           lambda state: state["a"] * wide + state["b"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), feistel(number),
                         lambda x, _: F.when(x < n, x).otherwise(feistel(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("choose another key")).cast("long"))


def numbered(rows: DataFrame, buckets: int = 1 << 14) -> DataFrame:
    """Add ``number``: 0 to n - 1 over all rows, the same for the same rows in any partitioning.

    Rows are numbered inside hash buckets, and each bucket starts where those before it end, so
    no task sorts the whole table. The table of starts has one row for each bucket.
    """
    columns = [F.col(c) for c in rows.columns]
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    starts = rows.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*columns)) - 1
    return (rows.withColumn("place", place).join(F.broadcast(starts), "bucket")
            .withColumn("number", F.col("start") + F.col("place")).drop("bucket", "start", "place"))


def shuffled_shards(docs: DataFrame, shards: int = 16, key: int = 1, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Deal all rows into ``shards`` shards in a random order that ``key`` reproduces.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard from 0 without gaps. Null texts count as empty.
    Repeated rows and null ids get places of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    place = numbered(rows).withColumn("place", permuted(F.col("number"), rows.count(), key))
    return place.select(F.col("id").alias(id_column), "size", "text_crc32",
                        (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("long").alias("slot"))
