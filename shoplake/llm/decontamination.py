"""Find benchmark passages in documents by multi-pattern search (Wu-Manber).

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one shorter pattern. The search moves along a document's words
with a shift table: the last two words under the pattern's end say how far the
next possible match is away, mostly almost a whole pattern. Where the shift is
zero, a table keyed by those two words selects the patterns to compare.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.frames import with_text_columns
from shoplake.llm.words import LETTERS_AND_DIGITS, Words, hash_words, mix, runs

WINDOW_WORDS = 10
PART_BYTES = 2 << 20
LANE_WORDS = 256


class Patterns(NamedTuple):
    """Patterns of one length, sorted by the hash of their last block of words."""

    words: np.ndarray  # one row of word hashes for each pattern
    last_block: np.ndarray
    item: np.ndarray  # index into the names; a pattern that two items share stands there twice
    shift: np.ndarray  # by slot of a block's hash


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Append what each text shares with the benchmark.

    `n_words` counts a text's words, `n_hit` those inside any occurrence,
    `hit_spans` lists the hit word ranges as from, to, from, to, ... and
    `hit_items` the items found, sorted as strings. Words are runs of letters and
    digits, with A-Z lower-cased. Null and empty texts have none. Items with a
    null id or text are left out; texts of a repeated id count as one item.

    A task holds the patterns of one part of the benchmark, about `part_bytes` of
    its text; a larger benchmark is searched part by part.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words"))
             .where("item is not null and words is not null").distinct())
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // part_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
        names, patterns = [r.item for r in rows], compile_patterns([r.words for r in rows], window)

        def search(batch: pa.RecordBatch, names: list[str] = names, patterns: list[Patterns] = patterns,
                   earlier: bool = part > 0) -> list[pa.Array]:
            found = (batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()) if earlier else None
            return _hits(batch.column(text), names, patterns, found)

        docs = with_text_columns(docs, "n_words long, n_hit long, hit_spans array<long>, hit_items array<string>", search, text)
    return docs


def _blocks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _slot(block: np.ndarray, slots: int) -> np.ndarray:
    return (block & np.uint64(slots - 1)).astype(np.int64)


def compile_patterns(items: list[str], window: int) -> list[Patterns]:
    """The search tables of all items, one for each pattern length."""
    words = hash_words(pa.array(items, pa.large_string()), LETTERS_AND_DIGITS)
    counts, tables = words.counts(), []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        chosen = np.flatnonzero((counts >= window) if length == window else (counts == length))
        made = counts[chosen] - length + 1
        start = np.repeat(words.first[chosen], made) + runs(made)
        grid = words.hashes[start[:, None] + np.arange(length)]
        blocks = _blocks(grid[:, :-1], grid[:, 1:]) if length > 1 else grid
        shift = np.full(1 << blocks.size.bit_length() + 3, blocks.shape[1], np.int16)
        for k in range(blocks.shape[1]):
            np.minimum.at(shift, _slot(blocks[:, k], len(shift)), blocks.shape[1] - 1 - k)
        order = np.argsort(blocks[:, -1], kind="stable")
        tables.append(Patterns(grid[order], blocks[order, -1], np.repeat(chosen, made)[order], shift))
    return tables


def find(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence: the index of its first word and of its pattern.

    Texts are cut into lanes, which move forward together, each by its own shifts.
    """
    length = patterns.words.shape[1]
    places = np.maximum(words.counts() - length + 1, 0)  # where a pattern may begin
    lanes = -(-places // LANE_WORDS)
    at = np.repeat(words.first[:-1], lanes) + runs(lanes) * LANE_WORDS
    end = np.minimum(at + LANE_WORDS, np.repeat(words.first[:-1] + places, lanes))
    starts, found = [], []
    while len(at):
        last = words.hashes[at + length - 1]
        block = _blocks(words.hashes[at + length - 2], last) if length > 1 else last
        step = patterns.shift[_slot(block, len(patterns.shift))]
        here = step == 0
        if here.any():
            start, block = at[here], block[here]
            lo, hi = (np.searchsorted(patterns.last_block, block, side) for side in ("left", "right"))
            pattern = np.repeat(lo, hi - lo) + runs(hi - lo)
            start = np.repeat(start, hi - lo)
            same = (words.hashes[start[:, None] + np.arange(length)] == patterns.words[pattern]).all(axis=1)
            starts.append(start[same])
            found.append(pattern[same])
        at = at + np.maximum(step, 1)
        on = at < end
        at, end = at[on], end[on]
    return (np.concatenate(starts), np.concatenate(found)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _hits(texts: pa.Array, names: list[str], tables: list[Patterns], earlier: tuple[list, list] | None) -> list[pa.Array]:
    words = hash_words(texts, LETTERS_AND_DIGITS)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    items = [set(x) for x in earlier[1]] if earlier else [set() for _ in range(len(texts))]
    if earlier:
        for first, spans in zip(words.first.tolist(), earlier[0]):
            edges[[first + x for x in spans[::2]]] += 1
            edges[[first + x for x in spans[1::2]]] -= 1
    for patterns in tables:
        start, pattern = find(words, patterns)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + patterns.words.shape[1], -1)
        owner = np.searchsorted(words.first, start, "right") - 1
        for text, item in np.unique(np.column_stack([owner, patterns.item[pattern]]), axis=0).tolist():
            items[text].add(names[item])
    hit = np.cumsum(edges[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(hit)])
    n_hit = np.diff(total[words.first])
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    for text in np.flatnonzero(n_hit).tolist():
        lo, hi = words.first[text : text + 2]
        spans[text] = np.flatnonzero(np.diff(np.concatenate([[False], hit[lo:hi], [False]]).astype(np.int8))).tolist()
    return [pa.array(words.counts()), pa.array(n_hit), pa.array(spans, pa.list_(pa.int64())),
            pa.array([sorted(x, key=str.encode) for x in items], pa.list_(pa.string()))]
