"""Comparing all rows of a bucket with each other, however large the bucket is.

A bucket is dealt to blocks of bounded size, and every two of its blocks meet in
a unit. Units are spread over the tasks, which go through their rows in runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.words import runs

BLOCK_ROWS = 256
RUN_ROWS = 2048
MOST_PAIRS = 1 << 19


def in_units(rows: DataFrame, sizes: DataFrame, key: list[str], row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows to units, sorted by unit within each partition.

    `sizes` has the key and `n`, the number of rows, of each bucket that matters.
    Adds `block`, `low` and `high`: the row's own block and the two that meet.
    """
    blocks = sizes.select(*key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    met = (rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks"))
    unit = [*key, "low", "high"]
    return met.repartition(*unit).sortWithinPartitions(*unit, row_id)


def unit_keys(rows: pa.RecordBatch, key: list[str]) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in (*key, "low", "high")])


def whole_units(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """Join and cut batches so that no unit is split."""
    waiting: list[pa.RecordBatch] = []  # rows of a unit that may go on in the next batch
    last = None
    for batch in batches:
        for part in (batch.slice(i, RUN_ROWS) for i in range(0, batch.num_rows, RUN_ROWS)):
            units = unit_keys(part, key)
            before = np.vstack([units[:1] - 1 if last is None else last, units[:-1]])
            starts = np.flatnonzero((units != before).any(axis=1))
            if len(starts):
                yield from _joined([*waiting, part.slice(0, starts[-1])])
                waiting, part = [], part.slice(starts[-1])
            waiting.append(part)
            last = units[-1:]
    yield from _joined(waiting)


def _joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(p.num_rows for p in parts):
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def pairs(rows: pa.RecordBatch, key: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The index pairs to compare in whole units, a bounded number at a time."""
    units, block = unit_keys(rows, key), rows.column("block").to_numpy()
    first = np.flatnonzero(np.append(True, (units[1:] != units[:-1]).any(axis=1)))
    end = np.repeat(np.append(first[1:], len(units)), np.diff(np.append(first, len(units))))
    partners = end - np.arange(len(units)) - 1
    bounds, lo = np.cumsum(partners), 0
    while lo < len(units):
        hi = max(lo + 1, int(np.searchsorted(bounds, (bounds[lo - 1] if lo else 0) + MOST_PAIRS, "right")))
        a = np.repeat(np.arange(lo, hi), partners[lo:hi])
        b = a + 1 + runs(partners[lo:hi])
        # Rows of one block meet in the unit of that block with itself.
        here = (units[a, -2] == units[a, -1]) | (block[a] != block[b])
        yield a[here], b[here]
        lo = hi


def joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all that the pairs connect the smallest of their labels, also where only labels connect them."""
    names, label_of = np.unique(label, return_inverse=True)
    root = np.arange(len(names))
    x, y = label_of[a], label_of[b]
    while (root[x] != root[y]).any():
        least = np.minimum(root[x], root[y])
        np.minimum.at(root, x, least)
        np.minimum.at(root, y, least)
        root = root[root]
    return names[root[label_of]]


def matrix(rows: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(rows.num_rows, -1)
