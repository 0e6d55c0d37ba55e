"""Documents rearranged for fill-in-the-middle training, cut at token boundaries.

A model learns to fill gaps from documents whose middle part is moved to the end. To place the two
cuts, the tokens of the whole text have to be counted first. Corpora hold many copies and near
copies, so counts are kept by content: a rolling hash cuts each text into chunks at places that
depend on the bytes nearby only, and equal chunks of different documents are counted once a task.
A chunk's summary says how many words it holds and whether a word reaches over its edges, which is
all that is needed to add chunks up and to find the one where a cut falls.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import row_groups, text_bytes

# A chunk ends where the hash of the last WINDOW bytes has no bit of EDGE set: every 512 bytes or so.
WINDOW, EDGE, SHORTEST = 16, np.uint32(511 << 20), 64
_BYTE_HASHES = np.random.default_rng(11).integers(1, 2**32, 256, dtype=np.uint32)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MARKERS = "<[PSM]>"


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks end inside the rows of ``data``, and the row of each such place."""
    value, at = _BYTE_HASHES[data], 1
    while at < WINDOW:
        value = value[:-at] * np.uint32(0x9E3779B1) + value[at:]
        at *= 2
    edges = np.flatnonzero((value & EDGE) == 0) + WINDOW
    edges = edges[edges < len(data)]
    row = np.searchsorted(offsets, edges, "right") - 1
    inside = edges - WINDOW >= offsets[row]
    edges, row = edges[inside], row[inside]
    # Runs of one character would end a chunk at every byte.
    apart = (np.diff(edges, prepend=-SHORTEST) >= SHORTEST) | (np.diff(row, prepend=-1) != 0)
    return edges[apart], row[apart]


class Summaries:
    """Summaries of chunks by their content; it forgets all when it holds ``most`` bytes."""

    def __init__(self, most: int = 32 << 20):
        self._most, self._size, self._kept = most, 0, {}

    def of(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Words in a chunk, and whether its first and its last byte belong to one."""
        found = self._kept.get(chunk)
        if found is None:
            found = len(chunk.split()), not _SPACE.match(chunk), not _SPACE.match(chunk[-1:])
            if self._size > self._most:
                self._kept, self._size = {}, 0
            if len(chunk) < self._most:
                self._kept[chunk] = found
                self._size += len(chunk) + 150
        return found


class CountedText:
    """A text with the number of words that have begun by the end of each of its chunks."""

    def __init__(self, text: bytes, edges: list[int], summaries: Summaries):
        self.text, self.starts = text, [0, *edges]
        self.begun, self.open = [], []
        words, in_word = 0, False
        for start, end in zip(self.starts, [*edges, len(text)]):
            if start == end:
                continue
            count, first, last = summaries.of(text[start:end])
            self.open.append(in_word and first)
            words += count - self.open[-1]
            self.begun.append(words)
            in_word = last
        self.words = words
        self.units = words + (len(text) > 0 and not in_word)

    def end_of(self, unit: int) -> int:
        """The byte where token number ``unit`` ends: a word with the space before it, or the space
        at the end of the text."""
        if unit == 0:
            return 0
        if unit > self.words:
            return len(self.text)
        chunk = bisect_left(self.begun, unit)
        before = self.begun[chunk - 1] if chunk else 0
        words = _WORD.finditer(self.text, self.starts[chunk])
        return next(islice(words, unit - before - 1 + self.open[chunk], None)).end()


def _rearranged(text: bytes, first: int, second: int, form: str) -> str:
    prefix, middle, suffix = text[:first].decode(), text[first:second].decode(), text[second:].decode()
    if form == "psm":
        return f"<P>{prefix}<S>{suffix}<M>{middle}"
    return f"<S>{suffix}<P>{prefix}<M>{middle}"


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: those that do not continue another."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = Summaries()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        forms = batch.column("form").to_pylist()
        cuts = [batch.column(name).to_numpy() for name in ("cut_a", "cut_b")]
        for first, last in row_groups(offsets, 1 << 20):
            low, high = int(offsets[first]), int(offsets[last])
            part, begins = data[low:high], offsets[first:last + 1] - low
            edges, rows = chunk_edges(part, begins[:-1]) if high - low > WINDOW else (np.zeros(0, int),) * 2
            groups = np.searchsorted(rows, np.arange(last - first + 1))
            found = []
            for i in range(last - first):
                start, end, form = int(begins[i]), int(begins[i + 1]), forms[first + i]
                inner = (edges[groups[i]:groups[i + 1]] - start).tolist()
                text = CountedText(part[start:end].tobytes(), inner, summaries)
                if form == "plain":
                    found.append((text.units, None, None, text.text.decode()))
                    continue
                a, b = sorted(text.end_of(int(cut[first + i]) % (text.units + 1)) for cut in cuts)
                found.append((text.units, _characters(part[start:start + a]),
                              _characters(part[start + a:start + b]), _rearranged(text.text, a, b, form)))
            units, prefix, middle, output = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, last - first), pa.array(units, pa.int64()),
                 batch.column("form").slice(first, last - first), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of 100 texts into prefix, suffix and middle, each after its marker.

    ``suffix_first`` of 100 such texts begin with the suffix (form ``spm``), the others with the
    prefix (``psm``). A token is a word with the white space before it, or the white space at the end
    of the text. Both cuts lie between tokens and are drawn from ``seed`` and the id alone, so a
    text gets the same form and cuts in every run.

    Returns one row per input row: the id column, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Texts that are null (taken as empty), empty or hold a marker keep their text as it is:
    form ``plain``, with null character counts. Rows with equal or null ids share their draws.
    Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    source = source.withColumn("digest", digest)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when((F.length("text") == 0) | F.col("text").rlike(MARKERS) | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    id_type = docs.schema[id_column].dataType.simpleString()
    done = source.select("id", "text", form.alias("form"), draws[0].alias("cut_a"), draws[1].alias("cut_b")).mapInArrow(
        _transform, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")
    return done.withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, MARKERS, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
