"""Language of texts, also of texts in several languages.

Every word gets a score for each language from its groups of four bytes, as seen
in labelled texts. Languages that do not use the word's script are out. The
Viterbi algorithm then finds the best row of languages over the text's words,
where each change of language costs a penalty, so single odd words change
nothing while longer passages in another language are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.frames import with_text_columns
from shoplake.llm.words import BETWEEN_SPACES, slices, text_bytes

SLOT_BITS = 16
SWITCH_PENALTY = 12.0
BATCH_BYTES = 24 << 20
UNKNOWN = "und"

# Scripts by the first byte of a UTF-8 character: Latin, Greek, Cyrillic, the scripts from
# Armenian to Thaana, those of three bytes up to symbols, kana and Chinese characters,
# Hangul, and all the rest.
_SCRIPT_STARTS = {0x00: 0, 0xCD: 1, 0xD0: 2, 0xD4: 3, 0xE0: 4, 0xE2: 0, 0xE3: 5, 0xEA: 6, 0xEE: 7}
_SCRIPTS = 8
_SCRIPT = np.zeros(256, np.int8)
for _start, _script in _SCRIPT_STARTS.items():
    _SCRIPT[_start:] = _script
_SCRIPT[0x80:0xC0] = 0  # bytes inside a character


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # slots x languages: log probabilities of byte groups
    scripts: np.ndarray  # scripts x languages: whether the language uses the script


def _groups(data: np.ndarray) -> np.ndarray:
    """For each byte, the slot of the four bytes that end there."""
    x = np.zeros(len(data) + 3, np.uint32)
    x[3:] = data
    group = x[3:] | x[2:-1] << np.uint32(8) | x[1:-2] << np.uint32(16) | x[:-3] << np.uint32(24)
    return (group * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def _spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and for each text the index of its first word."""
    inside = BETWEEN_SPACES[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begin[edges] = inside[edges]
    start = np.flatnonzero(begin)
    return start, np.searchsorted(start, at)


def train(docs: DataFrame, language: str = "lang", text: str = "text", doc_id: str = "doc_id", sample_rows: int = 4000) -> LanguageModel:
    """Learn the languages of labelled texts.

    At most `sample_rows` texts of each language are used, chosen by a hash of the id.
    Rows without a text or language are left out.
    """
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("place")).where("lang is not null and text is not null")
    totals = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    # The hash range that holds about so many rows of each language: no sort, no shuffle.
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample_rows / n))]), F.col("lang")) if totals else F.lit(1.0)
    chosen = known.where(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    languages = sorted(totals)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, scripts = np.zeros((len(languages), 1 << SLOT_BITS)), np.zeros((len(languages), _SCRIPTS))
        for batch in batches:
            for part in slices(batch, "text"):
                names = np.array(part.column("lang").to_pylist())
                for name in set(names.tolist()):
                    data, _ = text_bytes(pc.utf8_lower(part.column("text").filter(pa.array(names == name))))
                    groups[languages.index(name)] += np.bincount(_groups(data), minlength=1 << SLOT_BITS)
                    scripts[languages.index(name)] += np.bincount(_SCRIPT[data[data >= 0xC0]], minlength=_SCRIPTS)
        for i, name in enumerate(languages):
            slots = np.flatnonzero(groups[i])
            yield pa.RecordBatch.from_arrays([pa.array([name] * (len(slots) + _SCRIPTS), pa.string()), pa.array(np.append(slots, -1 - np.arange(_SCRIPTS))),
                                              pa.array(np.append(groups[i][slots], scripts[i]))], ["lang", "slot", "n"])

    # At most one row for each language and slot reaches the driver.
    counted = chosen.mapInArrow(count, "lang string, slot long, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    groups, scripts = np.zeros((1 << SLOT_BITS, len(languages))), np.zeros((_SCRIPTS, len(languages)))
    column = np.searchsorted(languages, counted["lang"].to_numpy(str)) if len(counted) else np.zeros(0, int)
    slot, n = counted["slot"].to_numpy(int), counted["n"].to_numpy(float)
    groups[slot[slot >= 0], column[slot >= 0]] = n[slot >= 0]
    scripts[-1 - slot[slot < 0], column[slot < 0]] = n[slot < 0]
    scores = np.log((groups + 0.5) / (groups.sum(axis=0) + 0.5 * len(groups)))
    scripts = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
    scripts[0] = scripts[0] | ~scripts.any(axis=0)
    return LanguageModel(languages, (scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float32), scripts | ~scripts.any(axis=1, keepdims=True))


def word_scores(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """A score for each word and language, and for each text the index of its first word."""
    data, at = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    start, first = _spans(data, at)
    if not len(start):
        return np.zeros((0, len(model.languages)), np.float32), first
    slots = _groups(data)
    out = np.empty((len(start), len(model.languages)), np.float32)
    for i in range(len(model.languages)):
        out[:, i] = np.add.reduceat(model.scores[:, i][slots], start)
    script = np.maximum.reduceat(_SCRIPT[data], start)
    if script.any():
        out[~model.scripts[script]] -= 50
    return out, first


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word. All texts of the batch move forward word by word together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    best = scores.copy()
    for t, n in enumerate(active.tolist()):
        if t:
            last = last[:n]
            last = best[begin[:n] + t] + np.maximum(last, last.max(axis=1, keepdims=True) - penalty)
            last -= last.max(axis=1, keepdims=True)
            best[begin[:n] + t] = last
        else:
            last = best[begin[:n]]
    path = np.zeros(len(scores), np.int32)
    state = np.zeros(0, np.int64)
    for t in range(len(active) - 1, -1, -1):
        here = best[begin[: active[t]] + t]
        top = here.argmax(axis=1)
        rows = np.arange(len(state))
        stay = here[rows, state] >= here[rows, top[: len(state)]] - penalty
        top[: len(state)] = np.where(stay, state, top[: len(state)])
        state = top
        path[begin[: active[t]] + t] = state
    return path


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append `lang_pred`, `score` and `spans`.

    `spans` lists the text's passages: language, first word, and the word after the
    last. `lang_pred` is the language of most words and `score` its share of them.
    A null text, one without letters, and every text if no language is known, gets
    `und`, score 0 and no spans.
    """

    def judge(rows: pa.RecordBatch) -> list[pa.Array]:
        texts = rows.column(text)
        n, names = len(texts), np.array([*model.languages, UNKNOWN], object)
        if not model.languages:
            return [pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array([[]] * n, _SPANS)]
        parts = [word_scores(part.column(0), model) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        scores = np.concatenate([s for s, _ in parts])
        counts = np.concatenate([np.diff(f) for _, f in parts])
        first = np.concatenate([[0], np.cumsum(counts)])
        path = best_path(scores, first)
        owner = np.repeat(np.arange(n), counts)
        share = np.bincount(owner * len(model.languages) + path, minlength=n * len(model.languages)).reshape(n, -1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        most = np.where(lettered, share.argmax(axis=1), len(model.languages))
        new = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (owner[1:] != owner[:-1]))[: len(path)])
        new = new[lettered[owner[new]]]
        begin = new - first[owner[new]]
        same = np.append(owner[new][1:] == owner[new][:-1], False)
        end = np.where(same, np.roll(begin, -1), counts[owner[new]]) if len(new) else begin
        spans = pa.StructArray.from_arrays([pa.array(names[path[new]], pa.string()), pa.array(begin), pa.array(end)], ["lang", "from_word", "to_word"])
        offsets = np.searchsorted(owner[new], np.arange(n + 1)).astype(np.int32)
        return [pa.array(names[most], pa.string()), pa.array(np.where(lettered, share.max(axis=1) / np.maximum(1, counts), 0.0)),
                pa.ListArray.from_arrays(pa.array(offsets), spans)]

    return with_text_columns(docs, "lang_pred string, score double, spans array<struct<lang: string, from_word: long, to_word: long>>",
                             judge, text, BATCH_BYTES)


_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("from_word", pa.int64()), ("to_word", pa.int64())]))
