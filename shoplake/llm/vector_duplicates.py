"""Near-duplicate embeddings by randomly rotated binary codes.

Each vector is rotated at random and kept as one sign bit for each dimension,
with a correction factor: the cosine between the vector and its code. One vector's
code and factor and the other's finely rounded coordinates give an unbiased estimate
of their cosine with a known spread; only pairs whose estimate comes near the
threshold are computed in full.

Which vectors meet at all is decided by tables of short codes, from further
random directions. Their number is chosen so that a pair right at the threshold
is missed by all of them with a probability of at most `miss`. A table's bucket
is cut into blocks, and every two blocks of a bucket meet in some task, so that
no bucket is too large for one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.blocks import in_units, joined_labels, matrix, pairs, unit_keys, whole_units
from shoplake.llm.components import components
from shoplake.llm.frames import stored

KEY = ["size", "table", "bucket"]
SPREADS = 5.0
LEVEL_BITS = 5


def tables_needed(rows: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits of a table's codes, and how many tables there must be."""
    bits = min(24, max(6, round(math.log2(max(2, rows))) - 4))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - together))


@lru_cache(maxsize=4)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of vectors of this size, always the same one."""
    return np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, bits: int, tables: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of packed sign bits, their correction factors, and the bucket in each table."""
    random = np.random.default_rng([seed, vectors.shape[1], tables])
    turned = vectors @ rotation(vectors.shape[1], seed)
    factors = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
    sides = vectors @ random.standard_normal((vectors.shape[1], bits * tables)) > 0
    buckets = sides.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))
    return np.packbits(turned > 0, axis=1), factors, buckets


def rounded(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated coordinates in even steps: the bits of their levels, packed by place value, the lowest level and the step."""
    low = turned.min(axis=1)
    step = np.maximum(turned.max(axis=1) - low, 1e-12) / (2**LEVEL_BITS - 1)
    level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    return np.stack([np.packbits(level >> k & 1, axis=1) for k in range(LEVEL_BITS)]), low, step


def estimates(code: np.ndarray, factor: np.ndarray, levels: np.ndarray, low: np.ndarray, step: np.ndarray, dimensions: int) -> np.ndarray:
    """Estimated cosines of unit vectors: the first ones by code and factor, the others by rounded coordinates."""
    count = lambda bits: np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)
    # Coordinates under a positive sign count twice, less all coordinates.
    signed = sum((2 * count(code & bits) - count(bits)) << k for k, bits in enumerate(levels))
    return (low * (2 * count(code) - dimensions) + step * signed) / (factor * math.sqrt(dimensions))


def spread(factor: np.ndarray, step: np.ndarray, cosine: float, dimensions: int) -> np.ndarray:
    """The standard deviation of estimates for vectors of this cosine, from signs and rounding; it falls as the cosine grows."""
    signs = np.maximum(1 - factor**2, 0) * (1 - cosine**2) / max(1, dimensions - 1)
    return np.sqrt(signs + step**2 / 12) / factor


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95, miss: float = 1e-4, seed: int = 0,
                 vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for each vector.

    Two vectors are linked if their cosine, in double precision, is at least the
    threshold. `n_links` counts the other vectors linked directly, and
    `component_id` is the smallest id that links reach. Vectors that are null, empty
    or zero, or hold null, infinite or undefined components, link with nothing, as
    do vectors of different length. Rows with a null id are left out; rows that
    repeat an id count as vectors of their own but share one result row.
    """
    named = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector")).where("id is not null")
    sound = F.expr("coalesce(size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0), false)")
    marked = stored(spark, named.where(sound).withColumns({"hash_1": F.xxhash64("vector"), "hash_2": F.xxhash64(F.lit(1), "vector")}))
    same = ["hash_1", "hash_2"]
    classes = marked.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # One row for each different vector: the smallest id stands for its copies.
    members = stored(spark, marked.join(classes, same).select("id", "first", "copies", F.when(F.col("id") == F.col("first"), F.col("vector")).alias("vector")))
    single = members.where("vector is not null").select("id", "copies", "vector").dropDuplicates(["id"])
    bits, tables = tables_needed(single.count(), threshold, miss)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                code, factor, buckets = encode(x, bits, tables, seed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)), pa.array([size] * len(rows), pa.int32()),
                     pa.array([r.tobytes() for r in x], pa.binary()), pa.array([r.tobytes() for r in code], pa.binary()), pa.array(factor),
                     pa.array([r.tobytes() for r in buckets.astype(np.int32)], pa.binary()), pa.array(buckets.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    ["id", "copies", "size", "unit", "code", "factor", "places", "buckets"])

    codes = stored(spark, single.mapInArrow(coded, "id long, copies long, size int, unit binary, code binary, factor double, places binary, buckets array<int>"))
    placed = codes.select(*[c for c in codes.columns if c != "buckets"], F.posexplode("buckets").alias("table", "bucket"))
    sizes = codes.select("size", F.posexplode("buckets").alias("table", "bucket")).groupBy(*KEY).agg(F.count("*").alias("n")).where("n > 1")
    found = in_units(placed, sizes, KEY, "id").mapInArrow(lambda batches: _linked(batches, threshold, seed), "id long, links long, least long")
    found = stored(spark, found)

    joined = components(spark, found.where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")).unionAll(
        members.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    linked = members.join(links, "first", "left").groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (named.select("id").distinct().join(linked, "id", "left").join(joined, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _linked(batches: Iterator[pa.RecordBatch], threshold: float, seed: int) -> Iterator[pa.RecordBatch]:
    """For each vector: how many it is linked with here, copies counted, and the smallest id that links here reach."""
    for rows in whole_units(batches, KEY):
        sizes = rows.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            yield _of_one_size(rows.filter(pa.array(sizes == size)), size, threshold, seed)


def _of_one_size(rows: pa.RecordBatch, size: int, threshold: float, seed: int) -> pa.RecordBatch:
    table = unit_keys(rows, KEY)[:, 1]
    ids, copies, factor = (rows.column(c).to_numpy() for c in ("id", "copies", "factor"))
    vector, code, places = matrix(rows, "unit", np.float64), matrix(rows, "code", np.uint8), matrix(rows, "places", np.int32)
    levels, low, step = rounded(vector @ rotation(size, seed))
    links, label = np.zeros(len(ids), np.int64), ids
    for a, b in pairs(rows, KEY):
        estimate = estimates(code[a], factor[a], levels[:, b], low[b], step[b], size)
        close = estimate + SPREADS * spread(factor[a], step[b], threshold, size) >= threshold
        a, b = a[close], b[close]
        # A pair that meets in several tables counts in the first of them.
        new = np.argmax(places[a] == places[b], axis=1) == table[a]
        a, b = a[new], b[new]
        linked = np.einsum("ij,ij->i", vector[a], vector[b]) >= threshold
        a, b = a[linked], b[linked]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        label = joined_labels(label, a, b)
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, label)], ["id", "links", "least"])
