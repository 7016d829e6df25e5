"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is its set of runs of five words, each weighted by how often it
occurs. Two documents are near copies if the probability Jaccard similarity of
these weighted sets is at least 0.8. ProbMinHash gives each document 256 values,
which agree between two documents with just that probability; seven of them
together make a band. Documents that share a band are compared in full. Documents with the same
words throughout are one text here, told by 128 bits of hash.

Most groups are settled by holding each document of a band against the band's most
central one, the one that shares most bands with others. Only bands that then
still hold several classes are gone through pair by pair, in blocks of bounded
size, and pairs that are connected by then are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.blocks import in_units, joined_labels, pairs, whole_units
from shoplake.llm.components import components
from shoplake.llm.frames import rows_with_ids, rows_without_ids, stored, with_text_columns
from shoplake.llm.words import BETWEEN_SPACES, Words, hash_words, mix, ngrams, runs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents right at the threshold share no band with a probability of 0.0002.
REGISTERS = 256
BAND_ROWS = 7


def shingles(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of n words of each text: index of the text, hash, and how often it occurs."""
    grams = ngrams(words, n)
    text = grams.texts()
    order = np.lexsort((grams.hashes, text))
    text, grams = text[order], grams.hashes[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], grams[at], np.diff(np.append(at, len(grams)))


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, registers: int = REGISTERS) -> np.ndarray:
    """One row of registers for each text; two texts' values agree with their probability Jaccard similarity.

    Each element of a set arrives again and again, at random times that its hash
    fixes and that are denser for a larger weight, each time at another register.
    A register keeps its earliest arrival. An element is done as soon as its next
    arrival is later than all registers of its text.
    """
    # The upper half of a value is the time, as a float's bits, which sort like the float; the lower half names the element.
    best = np.full(n_texts * registers, np.uint64(0xFFFFFFFFFFFFFFFF))
    label = mix(element ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(0xFFFFFFFF)
    place = (mix(element + np.uint64(1)) % np.uint64(registers)).astype(np.int64)
    stride = (mix(element + np.uint64(2)) % np.uint64(registers // 2)).astype(np.int64) * 2 + 1  # odd: visits every register once
    time = np.zeros(len(element))
    for turn in range(registers):
        draw = (mix(element + np.uint64(3 + turn)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        time = time - np.log1p(-draw) / weight * (registers / (registers - turn))
        value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | label
        np.minimum.at(best, text * registers + place, value)
        latest = (best.reshape(n_texts, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        on = ~(time >= latest[text])  # an empty register reads as not a number, which ends nothing
        text, element, weight, time, label, stride = (x[on] for x in (text, element, weight, time, label, stride))
        place = (place[on] + stride) % registers
        if not len(text):
            break
    return (best & np.uint64(0xFFFFFFFF)).reshape(n_texts, registers)


def _signatures(texts: pa.Array) -> list[pa.Array]:
    """Two hashes of all words in order, null for a text without words, and the bands."""
    words = hash_words(texts, BETWEEN_SPACES)
    counts = words.counts()
    place = runs(counts).astype(np.uint64)
    whole = []
    for seed in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place * np.uint64(2) + np.uint64(seed))), dtype=np.uint64)])
        whole.append(pa.array((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64), mask=counts == 0))
    registers = prob_min_hash(*shingles(words), len(texts))
    bands = []
    for k in range(REGISTERS // BAND_ROWS):
        key = np.full(len(texts), k, np.uint64)
        for j in range(BAND_ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + registers[:, k * BAND_ROWS + j])
        bands.append(key.view(np.int64))
    flat = pa.array(np.column_stack(bands).ravel())
    return [*whole, pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(bands)), flat)]


def similarities(first: pa.Array, second: pa.Array) -> np.ndarray:
    """The exact probability Jaccard similarity of each pair of texts."""
    sides = [shingles(hash_words(x, BETWEEN_SPACES)) for x in (first, second)]
    pair, gram, count = (np.concatenate(x) for x in zip(*sides))
    side = np.repeat([0, 1], [len(s[0]) for s in sides])
    order = np.lexsort((side, gram, pair))
    pair, gram, count, side = pair[order], gram[order], count[order], side[order]
    new = np.ones(len(pair), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (pair[1:] != pair[:-1])
    union = np.cumsum(new) - 1
    weights = np.zeros((2, union[-1] + 1 if len(union) else 0))
    weights[side, union] = count
    of = pair[new]
    out = np.zeros(len(first))
    # Pairs of weights repeat, so each kind is summed once: 1 / sum of max(x' / x, y' / y) over the union.
    kinds, n = np.unique(np.column_stack([of, *weights]), axis=0, return_counts=True) if len(of) else (np.zeros((0, 3)), np.zeros(0))
    edges = np.searchsorted(kinds[:, 0], np.arange(len(first) + 1))
    for i in range(len(first)):
        x, y, times = kinds[edges[i] : edges[i + 1], 1], kinds[edges[i] : edges[i + 1], 2], n[edges[i] : edges[i + 1]]
        for k in np.flatnonzero((x > 0) & (y > 0)):
            out[i] += times[k] / (np.maximum(x / x[k], y / y[k]) * times).sum()
    return out


def near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id`, `class_id` and `kept`: each document's class of near copies.

    A class is what links of at least `similarity` connect; its id is its smallest
    document id, and that document is the one kept. A text without words is a class
    of its own. Rows with a null id are left out; rows of a repeated id with other
    text join the classes of all their texts.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = stored(spark, with_text_columns(named, "word_hash_1 long, word_hash_2 long, bands array<long>",
                                             lambda rows: _signatures(rows.column("text"))).drop("text"))
    words = ["word_hash_1", "word_hash_2"]
    first = signed.where("word_hash_1 is not null").groupBy(*words).agg(F.min("doc_id").alias("first"))
    members = stored(spark, signed.join(first, words)
                     .select("doc_id", "first", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")))

    single = members.where("bands is not null")
    exploded = single.select(F.col("doc_id").alias("doc"), F.posexplode("bands").alias("number", "band"))
    shared = exploded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    banded = stored(spark, exploded.join(shared, "band"))
    central = stored(spark, banded.groupBy("doc").agg(F.struct(F.sum("n"), -F.col("doc")).alias("rank")))
    texts = stored(spark, rows_with_ids(named, central.select(F.col("doc").alias("doc_id")), "doc_id"))
    hubs = banded.join(central, "doc").groupBy("band").agg((-F.max("rank")["col2"]).alias("hub"))
    near = (banded.join(hubs, "band").where("doc <> hub").select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct())
    links = stored(spark, _compared(near, texts).where(F.col("similarity") >= similarity).select("a", "b"))

    classes = components(spark, links)
    placed = banded.join(classes.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")).where("least < most").select("band", "n")
    open_ = (placed.drop("n").join(mixed.select("band"), "band")
             .join(single.select(F.col("doc_id").alias("doc"), "bands"), "doc").join(texts.withColumnRenamed("doc_id", "doc"), "doc"))
    more = in_units(open_, mixed, ["band"], "doc").mapInArrow(lambda batches: _links(batches, similarity), "a long, b long")
    classes = components(spark, links.unionAll(more))

    # Copies of one text, and rows of a repeated id, tie their classes together.
    out = members.join(classes.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))
    return (signed.select("doc_id").distinct().join(out.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def _similar_to_one(own: np.ndarray, matched: np.ndarray, count: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The probability Jaccard similarity of one set to several others.

    `own` has the weights of the one, `count` those of the others in turn, and
    `matched` the one's weight for each of their elements. Elements with equal pairs
    of weights count together: there are few such kinds.
    """
    code, kind = np.unique(matched * (count.max() + 1) + count, return_inverse=True) if count.max() > 1 or own.max() > 1 else (np.array([1, 3]), matched)
    x, y = np.divmod(code, count.max() + 1)
    held = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * len(code) + kind, minlength=len(sizes) * len(code)).reshape(len(sizes), -1)
    weight, n = np.unique(own, return_counts=True)
    missing = n - held @ (x[:, None] == weight)  # the one's elements that an other lacks
    held, x, y = np.hstack([held, missing]), np.append(x, weight), np.append(y, np.zeros(len(weight), y.dtype))
    both = (x > 0) & (y > 0)
    total = held @ np.maximum(x[:, None] / x[both], y[:, None] / y[both])
    return (held[:, both] / np.maximum(total, 1e-300)).sum(axis=1)


def _links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect classes within bands; pairs whose classes are connected by then are not compared."""
    for rows in whole_units(batches, ["band"]):
        ids, number, label, texts = rows.column("doc").to_numpy(), rows.column("number").to_numpy(), rows.column("component").to_numpy(), rows.column("text")
        bands = rows.column("bands").flatten().to_numpy().reshape(len(ids), -1)
        owner, gram, count = shingles(hash_words(texts, BETWEEN_SPACES))
        different, gram = np.unique(gram, return_inverse=True)
        start = np.searchsorted(owner, np.arange(len(ids) + 1))
        size, marked = np.diff(start), np.zeros(len(different), np.int64)
        for a, b in pairs(rows, ["band"]):
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            new = np.argmax(bands[a] == bands[b], axis=1) == number[a]  # a pair that shares several bands is compared in the first
            a, b = a[new], b[new]
            edges = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else []
            for x, others in zip(a[edges].tolist(), np.split(b, edges[1:])) if len(a) else ():
                others = others[label[others] != label[x]]
                if not len(others):
                    continue
                own = slice(start[x], start[x + 1])
                marked[gram[own]] = count[own]
                at = np.repeat(start[others], size[others]) + runs(size[others])
                value = _similar_to_one(count[own], marked[gram[at]], count[at], size[others])
                marked[gram[own]] = 0
                near = others[value >= similarity]
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[[x] * len(near)]), pa.array(ids[near])], ["a", "b"])
                    label = joined_labels(label, np.full(len(near), x), near)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Append `similarity` to pairs of ids `a`, `b`."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("second")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("first")), "a").select("a", "b", "first", "second"))
    return with_text_columns(both, "similarity double", lambda rows: [pa.array(similarities(rows.column("first"), rows.column("second")))],
                             "first").select("a", "b", "similarity")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one document of each class of near copies, with all columns; rows with a null id stay.

    Of rows that repeat a kept id, one stays.
    """
    classes = stored(spark, near_duplicates(spark, docs, text, doc_id))
    left = rows_without_ids(docs, classes.where("not kept").select(F.col("doc_id").alias(doc_id)), doc_id)
    repeated = docs.groupBy(doc_id).count().where(f"count > 1 and {doc_id} is not null").select(doc_id)
    if repeated.isEmpty():
        return left
    repeated = stored(spark, repeated)
    return rows_without_ids(left, repeated, doc_id).unionAll(rows_with_ids(left, repeated, doc_id).dropDuplicates([doc_id]))
