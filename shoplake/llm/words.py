"""Word hashing for whole Arrow columns of text.

Most operators on words need only the identity of each word, not its letters.
`hash_words` cuts every text of a column into words and gives each a 64-bit
hash, with array operations over the column's bytes and no loop over words.
Very long texts are worked through in pieces, so that working memory depends
on the piece, not on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses


def byte_set(separators: bytes) -> np.ndarray:
    """A table over the 256 byte values: True where a byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words split at white space, and words of letters and digits (every character
# beyond ASCII counts as a letter).
BETWEEN_SPACES = byte_set(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = byte_set(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lower(table: np.ndarray) -> np.ndarray:
    out = table.copy()
    out[65:91] = table[97:123]
    return out


_BYTE = _lower(mix(np.arange(1, 257, dtype=np.uint64) * _BASE))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(PIECE_BYTES + 1, int(_BASE))
_INVERSES = _powers(PIECE_BYTES + 1, pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of a column of texts, in order; text i has words first[i] to first[i + 1], and word j begins at byte start[j]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray, lower_word_bytes: bool = True) -> Words:
    """Hash the words of each text, with A-Z lower-cased."""
    data, at = text_bytes(texts)
    if lower_word_bytes:
        word_bytes = _lower(word_bytes)
    hashes, begins, lo = [], [], 0
    while lo < len(data):
        hi = _cut(data, at, word_bytes, lo, min(lo + PIECE_BYTES, len(data)))
        found, start = _piece(data[lo:hi], at[np.searchsorted(at, lo) : np.searchsorted(at, hi, "right")] - lo, word_bytes)
        hashes.append(found)
        begins.append(start + lo)
        lo = hi
    begin = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(begin, at), begin)


def _cut(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray, lo: int, hi: int) -> int:
    """The last place in (lo, hi] that no word spans; beyond hi if a word is longer than a piece."""
    if hi == len(data):
        return hi
    begin = int(at[np.searchsorted(at, hi, "right") - 1])
    gaps = np.flatnonzero(~word_bytes[data[max(lo, hi - 4096) : hi]])
    if len(gaps):
        return max(lo, hi - 4096) + int(gaps[-1]) + 1
    if begin > lo:
        return begin
    for at_byte in range(hi, len(data), 4096):
        gaps = np.flatnonzero(~word_bytes[data[at_byte : at_byte + 4096]])
        if len(gaps):
            return at_byte + int(gaps[0]) + 1
    return len(data)


def _piece(data: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = edges[edges < len(data)]  # a text's first byte begins a word whatever stands before it
    first[begins] = inside[begins]
    ends = edges[edges > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _POWERS, _INVERSES
    if len(data) >= len(powers):  # a word longer than a piece
        powers, inverses = _powers(len(data) + 1, int(_BASE)), _powers(len(data) + 1, int(_INVERSES[1]))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start]), start


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about so many bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(text))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most_bytes, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def ngrams(words: Words, n: int) -> Words:
    """Hashes of n consecutive words; a text of fewer words, but not none, has one of all its words."""
    counts = words.counts()
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(words.first[:-1], made) + runs(made)
    size = np.repeat(np.minimum(counts, n), made)
    out = size.astype(np.uint64)
    for k in range(n):
        has = size > k
        out = np.where(has, mix(out * _BASE + words.hashes[np.where(has, start + k, 0)]), out) if len(out) else out
    return Words(out, first)
