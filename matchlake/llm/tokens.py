"""Token ids of whole texts for a byte-level BPE vocabulary file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at a time. No merge reaches over a space between two words.
STRETCH = 1 << 20
# Merges join equal characters in pairs from the left, so a run may be cut after any power of two.
_LONG_RUN = re.compile(r"(\s)\1{1023}(?=\1)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` file. Ids are in merge order, as ranks must be."""
    tokenizer = Tokenizer.from_file(path)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def stretches(text: str, most: int = STRETCH) -> Iterator[str]:
    """Parts of a long text that have the same ids alone as in the text."""
    at = 0
    while at < len(text):
        cut = _BETWEEN_WORDS.search(text, at + most)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def without_long_runs(text: str) -> Iterator[str]:
    """The text in parts that hold no very long run of one white-space character. On such runs the
    pattern's matcher is slow, and in the end its stack overflows."""
    at = 0
    for run in _LONG_RUN.finditer(text):
        yield text[at:run.end()]
        at = run.end()
    yield text[at:]


def token_ids(encoding: tiktoken.Encoding, text: str, end_id: int) -> np.ndarray:
    """The ids of a text and ``end_id``. The name of a special token in the text is that token."""
    ids = [np.array(encoding.encode(part, allowed_special="all"), "<u4")
           for stretch in stretches(text) for part in without_long_runs(stretch)]
    return np.concatenate([*ids, np.array([end_id], "<u4")])
