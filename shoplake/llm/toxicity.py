"""Toxicity from the nearest labelled examples.

Texts and examples are TF-IDF vectors over all their words. A word's weight also
grows with how far toxic examples use it more often than chance would have it:
without that, texts of one topic are near each other whether toxic or not. The
nearest examples by cosine are found exactly with an inverted index. It knows the
greatest weight of each frequent word in each block of examples, so blocks that
cannot hold a near example are skipped. The examples found vote, closer ones more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.frames import sample_ids, with_text_columns
from shoplake.llm.near_duplicates import shingles
from shoplake.llm.words import LETTERS_AND_DIGITS, hash_words, runs, slices

# A word's relevance: by how many standard deviations toxic examples use it more than their share, less what chance
# explains, with a few average texts added so that a single use tells little. No word counts less than the least.
CHANCE = 2.0
AVERAGE_TEXTS = 3
LEAST_RELEVANCE = 0.05
NEIGHBOURS = 15
BLOCK = 256
QUERIES = 128
FREQUENT = 1 / 16  # words in more of the examples than this have a weight for every example, not a list


@dataclass(frozen=True)
class ToxicityIndex:
    """For word i, `example[first[i]:first[i + 1]]` are the examples that have it, and `value` its weights there."""

    words: np.ndarray  # sorted word hashes
    weights: np.ndarray  # what one occurrence of each word counts; the last one is for words of no example
    first: np.ndarray
    example: np.ndarray
    value: np.ndarray
    ids: np.ndarray
    label: np.ndarray
    votes: np.ndarray  # how many labelled texts an example stands for

    @cached_property
    def row(self) -> np.ndarray:
        """The row of each frequent word in `grid`, or -1."""
        often = np.diff(self.first) > FREQUENT * len(self.ids)
        return np.where(often, np.cumsum(often) - 1, -1)

    @cached_property
    def grid(self) -> np.ndarray:
        """The weights of frequent words by word, block and example; the last block is filled up with zeros."""
        out = np.zeros((self.row.max(initial=-1) + 1, -(-len(self.ids) // BLOCK) * BLOCK), np.float32)
        row = np.repeat(self.row, np.diff(self.first))
        out[row[row >= 0], self.example[row >= 0]] = self.value[row >= 0]
        return out.reshape(len(out), out.shape[1] // BLOCK, BLOCK)

    @cached_property
    def block_max(self) -> np.ndarray:
        return self.grid.max(axis=2)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
          sample_rows: int = 8000) -> ToxicityIndex:
    """Index labelled examples (1 toxic, 0 not).

    At most `sample_rows` examples of each label are used, chosen by a hash of the
    id. Null texts, and ids that are null or have contradicting labels, are left out.
    """
    chosen = sample_ids(labels, label, sample_rows, doc_id)
    examples = (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
                .join(F.broadcast(chosen.select("id", "label")), "id").select("id", "label", "text"))
    totals = {r.label: r["count"] for r in labels.select(F.col(label).cast("int").alias("label")).groupBy("label").count().collect()}
    rows = examples.mapInArrow(_counted, "id long, label int, words binary, counts binary").toPandas().sort_values(["id", "words"])

    ids, toxic, n = rows["id"].to_numpy(np.int64, copy=True), rows["label"].to_numpy(np.int64, copy=True), len(rows)
    word, count = np.frombuffer(b"".join(rows["words"]), np.uint64), np.frombuffer(b"".join(rows["counts"]), np.int32)
    owner = np.repeat(np.arange(n, dtype=np.int32), rows["words"].str.len().to_numpy(np.int64) // 8)
    del rows  # each step below needs as much memory again
    words, at = np.unique(word, return_inverse=True)
    at = at.astype(np.int32)
    del word
    used = np.bincount(at, minlength=len(words))
    share = toxic.mean() if n else 0.0
    excess = (np.bincount(at, toxic[owner], len(words)) - used * share) / np.sqrt((used + AVERAGE_TEXTS) * max(share * (1 - share), 1e-9))
    weights = (np.log((n + 1) / (np.append(used, 0) + 1)) + 1) * (np.maximum(np.append(excess, 0) - CHANCE, 0) + LEAST_RELEVANCE)
    value = _unit(owner, count * weights[at], n)

    # Examples with the same strongest word stand together, which makes the block maxima tell more.
    strongest = np.zeros(n, np.int64)
    by_value = np.argsort(value, kind="stable")
    strongest[owner[by_value]] = at[by_value]
    order = np.argsort(strongest, kind="stable")
    place = np.empty(n, np.int32)
    place[order] = np.arange(n)
    by_word = np.lexsort((place[owner], at))
    votes = np.array([totals.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)])
    return ToxicityIndex(words, weights, np.append(0, np.cumsum(used)), place[owner][by_word], value[by_word].astype(np.float32),
                         ids[order], toxic[order], votes[toxic[order]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text, and how often it has them."""
    for batch in batches:
        for part in slices(batch, "text"):
            owner, word, count = shingles(hash_words(part.column("text"), LETTERS_AND_DIGITS), 1)
            ends = np.searchsorted(owner, np.arange(1, part.num_rows))
            packed = [pa.array([x.tobytes() for x in np.split(column, ends)], pa.binary()) for column in (word, count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), *packed], ["id", "label", "words", "counts"])


def _unit(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Scale the values of each owner to a vector of length 1."""
    return value / np.sqrt(np.bincount(owner, value**2, n))[owner]


def nearest(index: ToxicityIndex, texts: pa.Array, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k examples of greatest cosine for each text, and all that are as near as the k-th.

    Returns text, example and cosine. Examples that share no word with a text are not near it.
    """
    n, blocks = len(texts), index.grid.shape[1]
    text, word, count = shingles(hash_words(texts, LETTERS_AND_DIGITS), 1)
    at = np.minimum(np.searchsorted(index.words, word), max(0, len(index.words) - 1))
    known = index.words[at] == word if len(index.words) else np.zeros(len(word), bool)
    value = _unit(text, count * index.weights[np.where(known, at, -1)], n)
    text, at, value = text[known], at[known], value[known]
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    row = index.row[at]
    often, rare = row >= 0, row < 0
    query = np.zeros((n, len(index.grid)), np.float32)
    query[text[often], row[often]] = value[often]
    size = index.first[at[rare] + 1] - index.first[at[rare]]
    entry = np.repeat(index.first[at[rare]], size) + runs(size)
    cosine = np.bincount(np.repeat(text[rare], size) * (blocks * BLOCK) + index.example[entry], np.repeat(value[rare], size) * index.value[entry],
                         n * blocks * BLOCK).astype(np.float32).reshape(n, blocks, BLOCK)

    # Rare words are added up; frequent ones only where a block's greatest weights let it reach the k-th best so far.
    bound = cosine.max(axis=2) + query @ index.block_max
    best, seen = np.zeros((n, k), np.float32), np.zeros((n, blocks), bool)
    for block in np.argsort(-bound.sum(axis=0), kind="stable"):
        open_ = np.flatnonzero(bound[:, block] >= best[:, 0] - 1e-5)
        if len(open_):
            cosine[open_, block] += query[open_] @ index.grid[:, block]
            seen[open_, block] = True
            best[open_] = np.partition(np.hstack([best[open_], cosine[open_, block]]), -k, axis=1)[:, -k:]
    near = seen[:, :, None] & (cosine >= best[:, 0, None, None] - 1e-6) & (cosine > 0)
    text, block, place = np.nonzero(near)
    return text, block * BLOCK + place, cosine[near].astype(float)


def with_toxicity(docs: DataFrame, index: ToxicityIndex, text: str = "text", neighbours: int = NEIGHBOURS, evidence: int = 3) -> DataFrame:
    """Append `score`, from 0 to 1, and `evidence`, the ids of some of the nearest examples.

    Texts that share no word with an example, null and empty ones among them, get
    the share of toxic examples and no evidence.
    """
    total = index.votes.sum()
    prior = float(index.votes[index.label == 1].sum() / total) if total else 0.0

    def judge(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        of, at, cosine = nearest(index, texts, neighbours)
        weight = index.votes[at] / (1.05 - np.minimum(cosine, 1))
        whole, toxic = (np.bincount(of, w, len(texts)) for w in (weight, weight * index.label[at]))
        order = np.lexsort((index.ids[at], -cosine, of))
        found = np.bincount(of, minlength=len(texts))
        shown = index.ids[at[order][runs(found) < evidence]]
        ends = np.append(0, np.cumsum(np.minimum(found, evidence))).astype(np.int32)
        return np.where(whole > 0, toxic / np.where(whole > 0, whole, 1), prior), pa.ListArray.from_arrays(pa.array(ends), pa.array(shown, pa.int64()))

    def score(rows: pa.RecordBatch) -> list[pa.Array]:
        parts = [judge(rows.column(text).slice(i, QUERIES)) for i in range(0, rows.num_rows, QUERIES)]
        return [pa.array(np.concatenate([s for s, _ in parts])), pa.concat_arrays([e for _, e in parts])]

    return with_text_columns(docs, "score double, evidence array<long>", score, text)
