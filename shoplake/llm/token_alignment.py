"""Alignment of two tokenizers over the same texts.

Two tokenizers cut a text at different places. Where both end a token at the
same byte, the tokens up to there form a group that says the same in both
vocabularies. Such groups carry per-token data (losses, labels, teacher
probabilities) from one tokenizer to the other.

The ends of both token lists are sorted, so finding the common ones is a merge.
It runs by merge path: diagonals over the two lists, each placed by a binary
search, cut the merge into pieces of equal work, whatever the texts look like.
All pieces of a run of texts advance together, one array operation a step.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.frames import stored, with_text_columns

SLICE_BYTES = 1 << 20
SLICE_LINKS = 1 << 20
PIECE = 256  # merge steps of a piece

# How a byte-level tokenizer cuts text before it merges bytes: contractions, then runs of letters, digits, signs and spaces.
BEFORE_MERGING = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BEYOND = np.iinfo(np.int64).max

GROUP_COLUMNS = "n_a long, n_b long, n_groups long, groups string, links array<int>"


class Vocabularies(NamedTuple):
    """A byte-level tokenizer A, a sentence-piece model B, and what their tokens stand for."""

    a_bytes: list[bytes]
    b_bytes: list[bytes]
    b_file: bytes
    pairs: np.ndarray

    def pair_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B id of each pair that can end together, by link number."""
        return self.pairs // len(self.b_bytes), self.pairs % len(self.b_bytes)


def _byte_characters() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: itself where it prints, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printed)]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabularies(byte_level_file: str, sentence_piece_file: str) -> Vocabularies:
    """Read both tokenizer files where the job starts; tasks get their contents, not the paths.

    A's entries must be numbered in the order of their merges, as is usual: then
    the numbers alone say what merges first.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        described = json.load(file)
    with open(sentence_piece_file, "rb") as file:
        b_file = file.read()
    entries, of_character = described["model"]["vocab"], _byte_characters()
    merged = [entries["".join(m.split(" ") if isinstance(m, str) else m)] for m in described["model"]["merges"]]
    if described["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{byte_level_file} is not a byte-level tokenizer with entries in the order of merges")
    added = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
    a_bytes = [b""] * (1 + max(chain(entries.values(), added.values())))
    for entry, number in entries.items():
        if entry not in added:
            a_bytes[number] = bytes(of_character[c] for c in entry)
    model = sentencepiece.SentencePieceProcessor(model_proto=b_file)
    b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.get_piece_size())]
    return Vocabularies(a_bytes, b_bytes, b_file, _possible_pairs(a_bytes, b_bytes))


def _possible_pairs(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """All pairs of ids whose tokens can end at the same byte, sorted, as a_id * len(b_bytes) + b_id.

    The shorter token's bytes must then end the longer one's. A token has no more
    ends than bytes, so the list is bounded by the vocabularies, however large the
    corpus: a few hundred thousand pairs for 50,000 and 32,000 tokens.
    """
    def numbers(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found = defaultdict(list)
        for number, token in enumerate(tokens):
            if token:
                found[token].append(number)
        return found

    a, b, n = numbers(a_bytes), numbers(b_bytes), len(b_bytes)
    pairs = {i * n + j for token, ids in a.items() for k in range(len(token)) for j in b.get(token[k:], ()) for i in ids}
    pairs |= {i * n + j for token, ids in b.items() for k in range(len(token)) for i in a.get(token[k:], ()) for j in ids}
    return np.array(sorted(pairs), np.int64)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in two strictly rising lists at which equal values stand."""
    starts = np.arange(0, len(a) + len(b), piece)
    lo, hi = np.maximum(0, starts - len(b)), np.minimum(starts, len(a))
    ends_a, ends_b = np.append(a, _BEYOND), np.append(b, _BEYOND)
    while (lo < hi).any():  # the fewest of a's values that the merge has taken before each diagonal
        middle = (lo + hi) // 2
        enough = ends_a[middle] > ends_b[np.maximum(starts - middle - 1, 0)]
        lo, hi = np.where((lo < hi) & ~enough, middle + 1, lo), np.where((lo < hi) & enough, middle, hi)
    i, j = lo, starts - lo
    partner = np.full(len(a) + 1, -1)
    for _ in range(min(piece, len(a) + len(b))):
        next_a, next_b = ends_a[i], ends_b[j]
        same = next_a == next_b
        partner[i[same]] = j[same]  # the partner may lie in the next piece
        take_a = next_a <= next_b
        i = np.minimum(i + take_a, len(a))
        j = np.minimum(j + ~take_a, len(b))
    found = np.flatnonzero(partner[:-1] >= 0)
    return found, partner[found]


class _Aligner:
    """Both tokenizers with the tables that turn ids into bytes and text; made once a task."""

    def __init__(self, vocabularies: Vocabularies):
        ranks = {token: number for number, token in enumerate(vocabularies.a_bytes) if token}
        self.a = tiktoken.Encoding("a", pat_str=BEFORE_MERGING, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.b_file)
        self.bytes = [pa.array(v, pa.large_binary()) for v in (vocabularies.a_bytes, vocabularies.b_bytes)]
        self.sizes = [np.array([len(t) for t in v]) for v in (vocabularies.a_bytes, vocabularies.b_bytes)]
        self.pairs, self.n_b = vocabularies.pairs, len(vocabularies.b_bytes)
        self.n_labels = max(len(vocabularies.a_bytes), self.n_b)
        self.labels = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_labels)], pa.large_string())

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts and their number in each text, by A and by B; both are 0 for texts that either changes."""
        spaced = [" " + t for t in texts]
        lists = [[self.a.encode_ordinary(t) if len(t) > 1 else [] for t in spaced], self.b.encode(texts, num_threads=1)]
        wanted, whole, found = [t.encode() for t in spaced], np.array([bool(t) for t in texts], bool), []
        for side, of_text in enumerate(lists):
            counts = np.array([len(x) for x in of_text], np.int64)
            ids = np.fromiter(chain.from_iterable(of_text), np.int64, int(counts.sum()))
            at = np.concatenate([[0], np.cumsum(self.sizes[side][ids])])[np.concatenate([[0], np.cumsum(counts)])]
            joined = _joined(self.bytes[side].take(pa.array(ids)))
            whole &= [joined[x:y] == text for x, y, text in zip(at[:-1], at[1:], wanted)]
            found.append((ids, counts))
        return [(ids[np.repeat(whole, counts)], np.where(whole, counts, 0)) for ids, counts in found]

    def columns(self, texts: pa.Array) -> list[pa.Array]:
        """The values of GROUP_COLUMNS for each text."""
        (a, n_a), (b, n_b) = self.tokens([t or "" for t in texts.to_pylist()])
        at_a, at_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        first_a, first_b = np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)])
        first_group = np.searchsorted(at_a, first_a)
        links = np.searchsorted(self.pairs, a[at_a] * self.n_b + b[at_b]).astype(np.int32)
        labels = np.empty(len(a) + len(b), np.int64)  # A's tokens of a group, then B's
        for ids, ends, other, mark in ((a, at_a, np.concatenate([[0], at_b + 1]), 1), (b, at_b, at_a + 1, 2)):
            group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            place = np.arange(len(ids)) + other[group]
            labels[place] = ids
            labels[place[ends]] += mark * self.n_labels
        written = self.labels.take(pa.array(labels))
        at = np.concatenate([[0], np.cumsum(pc.binary_length(written).to_numpy())])[first_a + first_b]
        joined = _joined(written)
        groups = [bytes(joined[x:max(x, y - 1)]).decode() for x, y in zip(at[:-1], at[1:])]
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(first_group)), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(first_group, pa.int32()), pa.array(links))]


def _joined(values: pa.Array) -> memoryview:
    data = values.buffers()[2]
    return memoryview(data if data is not None else b"").cast("B")


def with_token_groups(spark: SparkSession, docs: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """Tokenize each text both ways and append how the tokens meet.

    New columns: the numbers of tokens `n_a` and `n_b` and of groups `n_groups`;
    the `groups` as `a1,a2|b1;a3|b2,b3`, ids of A and B in order; and `links`, for
    each pair of tokens that end together, its place in `vocabularies.pairs`.
    A reads the text after one space, as B adds one. A text that is null, empty or
    changed by a tokenizer has no tokens: zeros, an empty string and an empty
    list. Input columns with the new names are replaced; rows stay as they are.
    """
    shared = spark.sparkContext.broadcast(vocabularies)
    made: list[_Aligner] = []  # filled in each task's own copy

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        if not made:
            made.append(_Aligner(shared.value))
        return made[0].columns(part.column(text))

    return with_text_columns(docs, GROUP_COLUMNS, compute, text, SLICE_BYTES)


def with_link_counts(spark: SparkSession, grouped: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Append how common each row's links are among all rows, and drop `links`.

    `n_links` counts them; `n_best` counts those whose pair is the most frequent
    one of its B token, ties included; `count_sum` adds up their pairs' frequencies.
    `grouped` is read twice, so pass a stored table.
    """
    counts = np.zeros(len(vocabularies.pairs), np.int64)
    found = grouped.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()  # at most one row a pair
    counts[found.column("link").to_numpy()] = found.column("count").to_numpy()
    b_ids = vocabularies.pair_ids()[1]
    most = np.zeros(len(vocabularies.b_bytes), np.int64)
    np.maximum.at(most, b_ids, counts)
    shared = spark.sparkContext.broadcast((counts, counts == most[b_ids]))

    new = ["n_links", "n_best", "count_sum"]
    kept = [f for f in grouped.schema.fields if f.name.lower() not in {"links", *new}]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, best = shared.value
        for batch in batches:
            at = np.concatenate([[0], np.cumsum(batch.column("links").value_lengths().to_numpy())])
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SLICE_LINKS, "right")) - 1)
                part, of_row = batch.slice(lo, hi - lo), at[lo:hi + 1] - at[lo]
                numbers = part.column("links").flatten().to_numpy()
                sums = [np.concatenate([[0], np.cumsum(values[numbers], dtype=np.int64)])[of_row] for values in (best, frequency)]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(np.diff(x)) for x in (of_row, *sums)],
                                                 [f.name for f in kept] + new)
                lo = hi

    return grouped.mapInArrow(count, StructType([*kept, *(StructField(name, LongType()) for name in new)]))


def aligned_tokens(spark: SparkSession, docs: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """All columns but the text, with the groups and link counts of each row; see the two steps above."""
    groups = stored(spark, with_token_groups(spark, docs, vocabularies, text).drop(text))
    return with_link_counts(spark, groups, vocabularies)
