"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm import phrases
from shoplake.llm import queries

SCHEMA = "doc_id long, text string, lang string, n int, score string, phrase string"


def plain_collocations(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p for p, a in frequent.items() for longer, b in frequent.items() if len(longer) > len(p) and 100 * b >= 80 * a
                  and any(longer[i:i + len(p)] == p for i in range(len(longer)))}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    pick = random.Random(5)
    vocabulary = ["Ab", "cd", "e", "été", "fg", "new", "york", "times", "hi"]
    rows = [("".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "!"]) for _ in range(pick.randrange(60))),
             pick.choice(["en", "en", "fr", None, "und", ""])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), ("new york times " * 400, "en"), ("  ,, ", "fr"), ("new york times", "en"), ("new york times", "en")]


@pytest.mark.parametrize("most, at_once", [(5, 1 << 22), (2000, 50)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, most, at_once):
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", at_once)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, text, lang, 1, "x", "y") for i, (text, lang) in enumerate(rows)], SCHEMA)
    got = phrases.collocations(spark, docs, least=4, most=most)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, most)


def test_runs_of_a_long_text_lose_no_phrase(spark, monkeypatch):
    text = "a b c d e. " * 40
    whole = phrases.frequent_phrases(spark, spark.createDataFrame([(text, "en")], "text string, lang string"), 2).collect()
    data, _ = phrases.text_bytes(phrases.pa.array([text]))
    words = phrases.hash_words(phrases.pa.array([text]), phrases._IN_WORD)
    monkeypatch.setattr(phrases, "CHUNK", 7)
    seeds = phrases.np.zeros(1, phrases.np.uint64)
    runs = list(phrases._runs(words, data, seeds))
    assert len(runs) > 20
    for size in range(1, 5):
        found = sum(len(phrases._fingerprints(run, (size,))[size][0]) for run in runs)
        assert found == sum(r.n for r in whole if r["size"] == size)


def test_words_with_one_fingerprint_are_still_told_apart(spark, monkeypatch):
    # Every phrase of a size gets the same fingerprint.
    found = phrases._fingerprints
    monkeypatch.setattr(phrases, "_fingerprints", lambda run, sizes: {s: (at, 0 * x) for s, (at, x) in found(run, sizes).items()})
    words = phrases.hash_words(phrases.pa.array(["a b a c"]), phrases._IN_WORD)
    data, _ = phrases.text_bytes(phrases.pa.array(["a b a c"]))
    run = next(phrases._runs(words, data, phrases.np.zeros(1, phrases.np.uint64)))
    marks = phrases.Marks(phrases.np.array([1], phrases.np.uint8))
    rows = Counter()
    for _, _, n, texts in phrases._phrases_of(run, data, phrases.np.zeros(4, int), [((1, 2), marks)]):
        for phrase, times in zip(texts.to_pylist(), n.tolist()):
            rows[phrase] += times
    assert rows == {"a": 2, "b": 1, "c": 1, "a b": 1, "b a": 1, "a c": 1}


def test_empty_tables_and_rare_phrases_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(spark, empty).count() == 0
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.collocations(spark, str(tmp_path))
    assert result.count() == 0
    assert result.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *((c, "bigint") for c in ("a", "l", "r", "n", "score"))]
