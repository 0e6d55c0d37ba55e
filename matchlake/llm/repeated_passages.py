"""Exact removal of passages that repeat anywhere in a corpus, by hashes of selected positions.

A suffix array groups equal substrings by sorting positions by *rank pairs*: two strings of length
``2h`` are equal when the ranks of their first and last ``h`` bytes are. Ranks here are 64-bit
names computed from the pair, so equal strings get equal ranks in every task and no global
numbering has to be sent back. Positions whose rank is unique drop out after each round:

1. Ranks of length ``u`` (the largest power of two up to a third of the threshold) are doubled up
   from single bytes inside the tasks. Only *anchor* positions take part in the first Spark round:
   every window of threshold length picks the smallest rank near its start, so equal windows pick
   the same anchor and one position in about ``u`` is shuffled instead of every byte.
2. The windows that share an anchor are ranked as one longer string (their extent). Spark sorts the
   anchors by this rank pair and compares each with its neighbours. Equal pairs repeat with every
   window in them; anchors that equal no neighbour even in the first rank are unique and drop out.
   The sort also splits groups of any size, since positions decide between equal pairs.
3. Where only the first ranks are equal, which is at the edges of a repeated passage, the windows are
   ranked in short groups by the long string that all windows of a group contain, and what is
   unique drops out. In the groups that are left, a window is that rank, its place in the group and
   the few bytes around the long string, which are compared exactly.

No position is sampled away: each window of the threshold length is decided in round 1, 2 or 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import row_groups, text_bytes, written

# Bytes ranked at a time: arrays of this length stay in a core's cache.
BLOCK = 1 << 17
_BYTE_RANKS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)

# Windows ranked together in the last round.
GROUP = 16

ANCHORS = "doc_key long, core long, extent long, start long, width int, lead int"
COMPARED = ANCHORS + ", whole boolean, copies int, edge boolean"
GROUPS = "doc_key long, shared long, edges binary, low long, first int, last int, copies int"
SPANS = "array<struct<start:long,end:long>>"


def _unit(threshold: int) -> int:
    if threshold < 48:
        raise ValueError("the threshold must be at least 48 bytes")
    return 1 << (threshold // 3).bit_length() - 1


def pair_rank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of the strings whose halves have the ranks ``first`` and ``second``."""
    rank = first * _FIRST
    rank += second
    rank ^= rank >> _SHIFT
    return rank


def ranks(data: np.ndarray, length: int, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ``length`` bytes at each position, and those of length ``keep``."""
    rank, at, kept = _BYTE_RANKS[data], 1, None
    while at < length:
        kept = rank if at == keep else kept
        rank = pair_rank(rank[:-at], rank[at:])
        at *= 2
    return rank, rank if kept is None else kept


def _string_rank(rank: np.ndarray, start: np.ndarray, length, unit: int, longest: int) -> np.ndarray:
    """Rank of the strings at ``start`` with ``length`` bytes, from their ranks of ``unit`` bytes."""
    out = np.asarray(length, np.uint64) + np.zeros(len(start), np.uint64)
    for step in range(0, longest, unit):
        out = pair_rank(out, rank[start + np.minimum(step, length - unit)])
    return out


def _pieces(offsets: np.ndarray, threshold: int) -> Iterator[list[tuple[int, int, int, int]]]:
    """Blocks of (row, offset in the row, first byte, end byte).

    A long row is cut into pieces that overlap by one byte less than the threshold, so each
    window lies in exactly one piece.
    """
    for first, last in row_groups(offsets, BLOCK):
        if last - first > 1 or offsets[last] - offsets[first] <= 2 * BLOCK:
            yield [(row, 0, int(offsets[row]), int(offsets[row + 1])) for row in range(first, last)]
            continue
        low, high = int(offsets[first]), int(offsets[last])
        for at in range(low, high - threshold + 1, BLOCK):
            yield [(first, at - low, at, min(at + BLOCK + threshold - 1, high))]


def _anchors_of(data: np.ndarray, pieces, threshold: int) -> list[np.ndarray]:
    """For each anchor of a block: row, core rank, extent rank, first window, width and lead.

    An anchor's windows start at ``first .. first + width``, and it lies ``lead`` bytes after the
    first of them.
    """
    pieces = [p for p in pieces if p[3] - p[2] >= threshold]
    if not pieces:
        return []
    unit = _unit(threshold)
    low, high = pieces[0][2], pieces[-1][3]
    rank, order = ranks(data[low:high], unit, keep=16)
    place = np.uint64((1 << 19) - 1)
    order = (order * _FIRST) & ~place
    order |= np.arange(len(order), dtype=np.uint64)
    at = 1
    while at < 2 * unit:  # smallest over the next 2 * unit positions, doubled up like the ranks
        order = np.minimum(order[:-at], order[at:])
        at *= 2
    chosen = (order & place).astype(np.int64)
    valid = np.zeros(high - low + 1, bool)
    for _, _, start, end in pieces:
        valid[start - low:end - low - threshold + 1] = True
    windows = np.flatnonzero(valid)
    picked = chosen[windows]
    breaks = np.flatnonzero((np.diff(picked) != 0) | (np.diff(windows) != 1)) + 1
    first = windows[np.concatenate(([0], breaks))]
    last = windows[np.concatenate((breaks - 1, [len(windows) - 1]))]
    starts = np.array([p[2] - low for p in pieces])
    piece = np.searchsorted(starts, first, "right") - 1
    extent = _string_rank(rank, first, last - first + threshold, unit, threshold + 2 * unit)
    shift = np.array([p[1] for p in pieces]) - starts
    return [np.array([p[0] for p in pieces])[piece], rank[chosen[first]].view(np.int64),
            extent.view(np.int64),
            first + shift[piece], (last - first).astype(np.int32), (chosen[first] - first).astype(np.int32)]


def _find_anchors(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_key", "core", "extent", "start", "width", "lead"]
        for batch in batches:
            keys = batch.column("doc_key").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column("text"))
            found = [a for p in _pieces(offsets, threshold) if (a := _anchors_of(data, p, threshold))]
            if found:
                rows, *columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[rows], *columns)], names)
    return run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the sorted anchors that equal a neighbour.

    ``whole``: both ranks are equal. ``edge``: only the first is, so the next round decides. The first and
    the last anchor of a partition have neighbours elsewhere and count as edges, too.
    """
    held = None
    for batch in chain(batches, [None]):
        rows = [b for b in (held and held[0], batch) if b is not None]
        if not rows or not sum(map(len, rows)):
            continue
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        core, extent = (table.column(name).to_numpy() for name in ("core", "extent"))
        core_equal = core[1:] == core[:-1]
        equal = core_equal & (extent[1:] == extent[:-1])
        changes = core_equal & ~equal
        # What is known of the row before the first one: (equal, changes); at the start, nothing.
        equal_before, change_before = held[1:] if held else (False, True)
        if batch is None:
            whole = np.append(equal_before, equal) | np.append(equal, False)
            edge = np.append(change_before, changes) | np.append(changes, True)
        else:  # the last row waits for its next neighbour
            held = (table.slice(len(table) - 1), *((bool(equal[-1]), bool(changes[-1])) if len(equal) else (equal_before, change_before)))
            whole = np.append(equal_before, equal)[:-1] | equal
            edge = np.append(change_before, changes)[:-1] | changes
            table = table.slice(0, len(table) - 1)
        kept = whole | edge
        if kept.any():
            columns = [c.filter(pa.array(kept)) for c in table.columns]
            whole, edge = whole[kept], edge[kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(whole), pa.array(whole.astype(np.int32) + np.int32(1)), pa.array(edge)],
                [*table.schema.names, "whole", "copies", "edge"])


def _group_windows(threshold: int):
    """Split the windows of each listed anchor into groups and rank what a group's windows share.

    Groups are counted back from the anchor, so equal windows fall into the same group at the same
    place. ``edges`` holds the bytes before and after the shared string: window ``i`` of a group
    is the shared string with ``GROUP - 1`` of them, from byte ``i`` on. Two more bytes tell how
    many on each side lie inside the text, since the others are zero.
    """
    unit, shared = _unit(threshold), threshold - GROUP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column("text"))
            probes = batch.column("probes")
            rows = np.repeat(np.arange(len(probes)), np.diff(probes.offsets.to_numpy()))
            start, width, lead, copies = (c.to_numpy() for c in probes.flatten().flatten())
            nearest, farthest = (lead - width) // GROUP, lead // GROUP
            count = farthest - nearest + 1
            probe = np.repeat(np.arange(len(start)), count)
            back = np.arange(len(probe)) - np.repeat(np.cumsum(count) - count, count) + nearest[probe]
            row, start = rows[probe], start[probe]
            low = start + lead[probe] - back * GROUP - (GROUP - 1)
            first = np.maximum(start - low, 0)
            last = np.minimum(start + width[probe] - low, GROUP - 1)
            at = low + offsets[row]
            around = np.concatenate((np.arange(GROUP - 1), np.arange(GROUP - 1) + threshold))
            places = at[:, None] + around
            inside = (places >= offsets[row][:, None]) & (places < offsets[row + 1][:, None])
            edges = np.where(inside, data[np.clip(places, 0, len(data) - 1)], 0).astype(np.uint8)
            held = inside.reshape(len(at), 2, GROUP - 1).sum(axis=2, dtype=np.uint8)
            edges = np.hstack((edges, held))
            rank = np.empty(len(at), np.uint64)
            order = np.argsort(at)
            at, done = at[order] + GROUP - 1, 0
            while done < len(at):  # stretches of text near enough to be ranked together
                upto = int(np.searchsorted(at, at[done] + BLOCK, "left"))
                near = at[done:upto]
                ranked, _ = ranks(data[near[0]:near[-1] + shared], unit)
                rank[order[done:upto]] = _string_rank(ranked, near - near[0], shared, unit, shared)
                done = upto
            ends = np.arange(len(at) + 1, dtype=np.int32) * edges.shape[1]
            edges = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(edges)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array(rank.view(np.int64)), edges, pa.array(low),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(copies[probe])],
                ["doc_key", "shared", "edges", "low", "first", "last", "copies"])
    return run


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching ``[start, end)`` spans into maximal ones."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return start[new], end[np.concatenate((new[1:], [True]))]


def _cut(threshold: int, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            kept, spans = [], []
            for row, runs in enumerate(batch.column("runs")):
                text = data[offsets[row]:offsets[row + 1]]
                cuts = []
                if runs.is_valid and len(runs.values):
                    start, width = (runs.values.field(i).to_numpy() for i in range(2))
                    begins, ends = merge_spans(start, start + width + threshold)
                    cuts = [{"start": int(a), "end": int(b)} for a, b in zip(begins, ends)]
                    keep = np.concatenate(([0], ends)), np.concatenate((begins, [len(text)]))
                    left = b"".join(text[a:b].tobytes() for a, b in zip(*keep))
                else:
                    left = text.tobytes()
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                spans.append(cuts)
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names)
                    if name not in ("text", "runs", "doc_key")]
            names = [n for n in batch.schema.names if n not in ("text", "runs", "doc_key")]
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(np.diff(offsets)), pa.array(spans, span_type),
                 pa.array(kept, pa.string() if as_text else pa.binary())],
                [*names, "n_bytes", "removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             threshold: int = 400, as_text: bool = False) -> DataFrame:
    """Cut out of every text each byte covered by a ``threshold``-byte string that starts elsewhere.

    "Elsewhere" is any other position of any row, the same one included; strings are judged on
    the texts as given, so all copies of a passage go. Returns the id column, ``n_bytes`` of the
    text, ``removed`` (maximal spans of byte positions, in order) and ``kept``: the remaining
    bytes, or with ``as_text`` a string without the characters that a cut went through.

    Null texts count as empty and are returned with empty ``kept``; texts shorter than the
    threshold are kept whole; repeated rows count as copies of each other, also when their ids
    are equal or null. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = source.select(F.xxhash64("id", "text").alias("doc_key"), "id", "text")
    anchors = written(source.select("doc_key", "text").mapInArrow(_find_anchors(threshold), ANCHORS),
                      "anchors")
    order = ["core", "extent", "doc_key", "start"]
    compared = written(anchors.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(_compare_neighbours, COMPARED), "equal-neighbours")
    probes = compared.where("edge").groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "width", "lead", "copies")).alias("probes"))
    texts = source.select("doc_key", "text").join(probes, "doc_key")
    groups = written(texts.mapInArrow(_group_windows(threshold), GROUPS), "window-groups")
    # Two anchors can list parts of one group, which is then still one place.
    groups = groups.withColumn("at", F.xxhash64("doc_key", "low"))
    shared = written(groups.groupBy("shared")
                     .agg((F.min("at") != F.max("at")).alias("repeated"), (F.min("edges") != F.max("edges")).alias("mixed"))
                     .where("repeated").select("shared", "mixed"), "shared-strings")
    place = F.when(F.col("mixed"), F.sequence("first", "last")).otherwise(F.array("first"))
    windows = groups.join(shared, "shared").withColumn("i", F.explode(place)).select(
        "doc_key", "shared", "i", (F.col("low") + F.col("i")).alias("start"), "copies",
        F.when(F.col("mixed"), F.lit(0)).otherwise(F.col("last") - F.col("first")).alias("width"),
        F.when(F.col("mixed"), F.col("edges").substr(F.col("i") + 1, F.lit(GROUP - 1))).alias("edge"))
    windows = written(windows, "windows")
    # The same edge bytes make another string when they are split before and after at another place.
    pairs = written(windows.where("edge is not null").groupBy("shared", "edge", "i")
                    .agg(F.sum("copies").alias("n")).where("n > 1").select("shared", "edge", "i"), "window-pairs")
    single = windows.where("copies = 1")
    edges = (single.where("edge is null").select("doc_key", "start", "width")
             .unionByName(single.join(pairs, ["shared", "edge", "i"]).select("doc_key", "start", "width")))
    found = compared.where("whole").select("doc_key", "start", "width").unionByName(edges)
    runs = found.groupBy("doc_key").agg(F.collect_set(F.struct("start", "width")).alias("runs"))
    id_type = docs.schema[id_column].dataType.simpleString()
    out = source.join(runs, "doc_key", "left").mapInArrow(
        _cut(threshold, as_text),
        f"id {id_type}, n_bytes long, removed {SPANS}, kept {'string' if as_text else 'binary'}")
    return out.withColumnRenamed("id", id_column)
