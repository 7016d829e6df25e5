"""Phrases whose words stand together far more often than apart.

Counting every run of words by its letters would send a corpus's text through
the shuffle several times. Instead each run gets a Rabin-Karp fingerprint from
prefix polynomials over its words, and only fingerprints are counted. A run can
be frequent only if its parts are, so each round sends fingerprints of longer
runs made of frequent parts alone.

A last reading materialises the frequent phrases. Each slice of text points to
one occurrence of every frequent fingerprint, compares all others with it word by
word, and sends that one's text with the count. The sums over texts are exact,
whatever fingerprints collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.frames import stored
from shoplake.llm.words import Words, byte_set, hash_words, mix, slices, text_bytes

SLICE_BYTES = 4 << 20
COUNTED_AT_ONCE = 1 << 22
CHUNK = 1 << 19  # words worked through at once, so that memory does not follow the longest text
LONGEST = 4
CELL_BITS = 30
SHARES = 1024
UNKNOWN_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_IN_WORD = byte_set(b" \t" + _BREAKS)
_IN_PIECE = byte_set(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = pa.scalar(" ", pa.large_string())

_BASE = 0xD1342543DE82EF95  # odd, so that its powers have inverses


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + LONGEST, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Marks:
    """A table of 16 MB, whatever the corpus, in which the bits of frequent fingerprints are set.

    Others may share a bit. They then cost a shuffled row more and change no result.
    """

    BITS = 27

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, counted: DataFrame) -> Marks:
        """Fetch the rows of `_mark_frequent`, 16 KB each and one a share at most."""
        table = np.zeros((SHARES, (1 << cls.BITS) // SHARES // 8), np.uint8)
        found = counted.toArrow()
        for share, bits in zip(found.column("share").to_pylist(), found.column("bits").to_pylist()):
            table[share] = np.frombuffer(bits, np.uint8)
        return cls(table.reshape(-1))

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> np.uint64(64 - self.BITS)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Run(NamedTuple):
    """Consecutive words of a slice: hash, piece and language of each, and where in the bytes they begin and end."""

    hashes: np.ndarray
    piece: np.ndarray
    seeds: np.ndarray
    begin: np.ndarray
    end: int
    owned: int  # phrases belong to the run that holds their first word; the words beyond only complete them


def _runs(words: Words, data: np.ndarray, seeds: np.ndarray) -> Iterator[_Run]:
    n = len(words.hashes)
    breaks = np.flatnonzero(~_IN_PIECE[data])
    for lo in range(0, n, CHUNK):
        hi = min(n, lo + CHUNK + LONGEST - 1)
        begin = words.start[lo:hi]
        text = np.searchsorted(words.first, np.arange(lo, hi), "right") - 1
        yield _Run(words.hashes[lo:hi], np.searchsorted(breaks, begin) + text, seeds[text], begin,
                   len(data) if hi == n else int(words.start[hi]), min(CHUNK, n - lo))


def _fingerprints(run: _Run, sizes: tuple[int, ...]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each size, where phrases of so many words begin and their fingerprints, which differ by language."""
    powers, inverses = _tables()
    n = len(run.hashes)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(run.hashes * powers[:n])])
    out = {}
    for size in sizes:
        at = np.arange(min(run.owned, n - size + 1))
        if size > 1:
            at = at[run.piece[at] == run.piece[at + size - 1]]
        out[size] = at, mix((prefix[at + size] - prefix[at]) * inverses[at] + run.seeds[at] + np.uint64(size))
    return out


_MADE: list[tuple[np.ndarray, np.ndarray]] = []


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _MADE:
        _MADE.append((_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))))
    return _MADE[0]


def _of_frequent_parts(found: dict[int, tuple[np.ndarray, np.ndarray]], n: int, size: int, part: int, marks: Marks) -> np.ndarray:
    """Which phrases of `size` words hold only frequent runs of `part` words."""
    frequent = np.zeros(n + 1, bool)
    at, fingerprints = found[part]
    frequent[at[marks.has(fingerprints)]] = True
    begins = found[size][0]
    return np.logical_and.reduce([frequent[begins + k] for k in range(size - part + 1)])


def _slices(batches: Iterator[pa.RecordBatch], text: str, lang: str) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, Iterator[_Run]]]:
    """For each slice of texts: its bytes, its languages, a seed for each, and its runs of words."""
    for batch in batches:
        for part in slices(batch, text, SLICE_BYTES):
            names = part.column(lang).cast(pa.string()).fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
            languages = names.dictionary
            seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in languages.to_pylist()], np.uint64)
            data, _ = text_bytes(part.column(text))
            yield data, languages, seeds, _runs(hash_words(part.column(text), _IN_WORD), data, seeds[names.indices.to_numpy()])


def _mark_frequent(docs: DataFrame, text: str, lang: str, least: int, sizes: tuple[int, ...], part: int | None = None,
                   marks: Marks | None = None) -> Marks:
    """Mark phrases that occur `least` times, counting those whose runs of `part` words are all marked."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, _, _, of_slice in _slices(batches, text, lang):
            for run in of_slice:
                found = _fingerprints(run, sizes)
                if part is not None:
                    # A phrase's last parts may begin beyond the words that the run owns.
                    found |= _fingerprints(run._replace(owned=len(run.hashes)), (part,))
                for size in sizes:
                    yield found[size][1] if part is None else found[size][1][
                        _of_frequent_parts(found, len(run.hashes) + LONGEST, size, part, shared.value)]

    return mark_frequent(docs.select(text, lang), fingerprints, least)


def mark_frequent(rows: DataFrame, fingerprints: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int) -> Marks:
    """Mark the fingerprints that occur `least` times among those that `fingerprints` finds in the rows.

    They are counted by their first 30 bits, so sums may be too large but never too
    small. Their range is cut into shares; a task sends its counts of a share as one
    row, and the share's table of sums has a fixed size.
    """
    in_share = CELL_BITS - SHARES.bit_length() + 1

    def send(waiting: list[np.ndarray]) -> pa.RecordBatch:
        cells, n = np.unique(np.concatenate(waiting), return_counts=True)
        n = np.minimum(n, least).astype(np.uint32)
        at = np.searchsorted(cells, np.arange(SHARES + 1) << in_share)
        rows = [(share, cells[x:y].tobytes(), n[x:y].tobytes()) for share, (x, y) in enumerate(zip(at[:-1], at[1:])) if x < y]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                           zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.binary(), pa.binary()))], ["share", "cells", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for found in fingerprints(batches):
            waiting.append((found >> np.uint64(64 - CELL_BITS)).astype(np.uint32))
            if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                yield send(waiting)
                waiting = []
        if waiting:
            yield send(waiting)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by share, so one table of sums is enough."""
        sums, bits, current = np.zeros(1 << in_share, np.uint32), np.zeros(1 << in_share >> (CELL_BITS - Marks.BITS), bool), None

        def marked() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["share", "bits"])

        for batch in batches:
            for share, cells, n in zip(*(column.to_pylist() for column in batch.columns)):
                if share != current:
                    if current is not None:
                        yield marked()
                    sums.fill(0)
                    bits.fill(False)
                    current = share
                at = np.frombuffer(cells, np.uint32) & np.uint32((1 << in_share) - 1)
                sums[at] += np.frombuffer(n, np.uint32)
                bits[at[sums[at] >= least] >> np.uint32(CELL_BITS - Marks.BITS)] = True
        if current is not None:
            yield marked()

    counts = rows.mapInArrow(count, "share int, cells binary, n binary")
    return Marks.of(counts.repartition("share").sortWithinPartitions("share").mapInArrow(add_up, "share int, bits binary"))


def _word_texts(run: _Run, data: np.ndarray) -> pa.DictionaryArray:
    """The run's words, A-Z lower-cased, as numbers into the list of different ones."""
    inside = _IN_WORD[data[run.begin[0]:run.end]]
    letters = _LOWER[data[run.begin[0]:run.end][inside]]
    before = np.concatenate([[0], np.cumsum(inside)])
    at = np.append(before[run.begin - run.begin[0]], len(letters))
    return pa.Array.from_buffers(pa.large_string(), len(run.begin), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()


def _phrases_of(run: _Run, data: np.ndarray, spoken: np.ndarray, marks: list[tuple[tuple[int, ...], Marks]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """For each size: where marked phrases begin, how often each occurs in the run, and its text.

    `spoken` is the language of each word. A phrase comes once, unless others share its fingerprint.
    """
    texts = _word_texts(run, data)
    words = texts.indices.to_numpy()
    for sizes, frequent in marks:
        for size, (at, fingerprints) in _fingerprints(run, sizes).items():
            kept = frequent.has(fingerprints)
            at, fingerprints = at[kept], fingerprints[kept]
            _, pointer, of, n = np.unique(fingerprints, return_index=True, return_inverse=True, return_counts=True)
            like = at[pointer][of]
            differs = spoken[at] != spoken[like]
            for k in range(size):
                differs |= words[at + k] != words[like + k]
            # Occurrences that only share the fingerprint are sent one by one.
            n = np.concatenate([n - np.bincount(of[differs], minlength=len(n)), np.ones(differs.sum(), np.int64)])
            at = np.concatenate([at[pointer], at[differs]])
            phrases = texts.dictionary.take(pa.array(words[at]))
            for k in range(1, size):
                phrases = pc.binary_join_element_wise(phrases, texts.dictionary.take(pa.array(words[at + k])), _SPACE)
            yield size, at, n, phrases


def _write_phrases(docs: DataFrame, text: str, lang: str, marks: list[tuple[tuple[int, ...], Marks]]) -> DataFrame:
    """`lang`, `phrase`, `size` and `n` of marked phrases, and of each language the number of words as size 0."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def rows(languages: pa.Array, spoken: np.ndarray, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([languages.take(pa.array(spoken)), phrases.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)),
                                           pa.array(n)], ["lang", "phrase", "size", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, languages, seeds, of_slice in _slices(batches, text, lang):
            order = np.argsort(seeds)
            for run in of_slice:
                spoken = order[np.searchsorted(seeds[order], run.seeds)]
                each = np.arange(len(languages))
                yield rows(languages, each, pa.array([""] * len(each), pa.string()), 0, np.bincount(spoken[:run.owned], minlength=len(each)))
                for size, at, n, phrases in _phrases_of(run, data, spoken, shared.value):
                    yield rows(languages, spoken[at], phrases, size, n)

    return docs.select(text, lang).mapInArrow(write, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact counts `n` of all phrases of one to four words that occur `least` times or more in a language.

    Words end at spaces and tabs, phrases also at `.,;:!?` and line breaks; A-Z
    count as a-z. A null language is `und`, a null text is empty. The row of
    `size` 0 of each language holds its number of words. The texts are read four
    times, since each round needs the marks of the one before.
    """
    words = _mark_frequent(docs, text, lang, least, (1,))
    pairs = _mark_frequent(docs, text, lang, least, (2,), 1, words)
    longer = _mark_frequent(docs, text, lang, least, (3, 4), 2, pairs)
    counted = _write_phrases(docs, text, lang, [((1,), words), ((2,), pairs), ((3, 4), longer)])
    return counted.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, most: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's `most` phrases of two to four words that are bound most tightly.

    A phrase that occurs `a` times is cut in two at each place; `l` and `r` are the
    counts of the parts and 2,000,000 a / (l + r), rounded down, is the score. The
    lowest-scoring cut counts, the first of equal ones. A phrase is left out if a
    longer frequent one holds it in at least 80 of 100 occurrences. Ties in the
    score go to the larger count, then to the phrase that sorts first by its bytes.

    Columns: `lang`, `rank` from 1, `phrase`, `a`, `l`, `r`, `n` (all words of the
    language) and `score`. No rows come of empty tables or texts.
    """
    counted = stored(spark, frequent_phrases(spark, docs, least, text, lang))
    phrases = counted.where("size > 0").select("lang", "phrase", "n")
    found = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: str, length: str) -> Column:
        return F.array_join(F.expr(f"slice(words, {first}, {length})"), " ")

    def count_of(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = (found.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", "a", "cut", part("1", "cut").alias("l_part"), part("cut + 1", "size - cut").alias("r_part"))
            .join(count_of("l"), ["lang", "l_part"]).join(count_of("r"), ["lang", "r_part"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    inner = (found.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
             .groupBy("lang", part("first", "length").alias("phrase")).agg(F.max("a").alias("longer")))
    held = F.expr("100 * cast(longer as decimal(20, 0)) >= 80 * cast(a as decimal(20, 0))")
    kept = (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~held)
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))
    totals = counted.where("size = 0").select("lang", F.col("n"))
    return _first_of_each(kept, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _first_of_each(rows: DataFrame, most: int, shares: int = 256) -> DataFrame:
    """Rank each language's phrases and keep the first; shares of a language are cut down first, so none is sorted in one task."""
    order = "order by score desc, a desc, phrase"
    cut = (rows.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
           .withColumn("place", F.expr(f"row_number() over (partition by lang, share {order})")).where(F.col("place") <= most))
    return (cut.drop("share", "place").withColumn("rank", F.expr(f"cast(row_number() over (partition by lang {order}) as long)"))
            .where(F.col("rank") <= most))
