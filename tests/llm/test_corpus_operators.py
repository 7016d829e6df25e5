"""Corpus operators against brute force, on small rows that the tests build. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import (compression_quality, decontamination, frames, languages, near_duplicates, pseudonyms, source_mix,
                          toxicity, url_rules, vector_duplicates, words)

DOCS = "doc_id long, text string"


def some_words(random_, n, first="w"):
    return [f"{first}{random_.randrange(5000)}" for _ in range(n)]


def test_hashed_words_are_the_words_of_the_pattern():
    texts = ["Ab  cd\tEF", "", None, " x", "é ab", "long" * 400_000 + " end", "ab"]
    found = words.hash_words(pa.array(texts), words.BETWEEN_SPACES)
    plain = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a").replace("EF", "ef")) for t in texts]
    assert found.counts().tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_near_duplicates_find_the_components_of_all_pairs(spark):
    pick = random.Random(1)
    texts = []
    for group in range(12):
        base = some_words(pick, pick.choice([3, 40, 200]))
        texts.append(" ".join(base))
        for _ in range(group):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "", "x " * 50, "x " * 50]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (texts[a] or "").split() and (texts[b] or "").split() and near_duplicates.similarities(pa.array([texts[a]]), pa.array([texts[b]]))[0] >= 0.8:
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    assert {i: r.class_id for i, r in got.items()} == dict(enumerate(root))
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


def test_similarity_of_plain_sets_is_jaccard():
    a, b = "a b c d e f g", "a b c d e f h"
    assert near_duplicates.similarities(pa.array([a, a]), pa.array([b, a])).tolist() == [pytest.approx(2 / 4), 1.0]


def test_languages_and_their_spans(spark):
    pick = random.Random(2)
    made = {"aa": ["bado", "keti", "lomu"], "bb": ["strxz", "vrtsk", "hrzgl"]}
    text = lambda lang, n: " ".join(pick.choice(made[lang]) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, None, "aa"), (98, "x", None)], DOCS + ", lang string")
    model = languages.train(train)
    rows = [(0, text("aa", 20) + " " + text("bb", 40)), (1, None), (2, "123 !!"), (3, text("aa", 3000)), (4, "")]
    got = {r.doc_id: r for r in languages.with_languages(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["bb", "und", "und", "aa", "und"]
    assert [tuple(s) for s in got[0].spans] == [("aa", 0, 20), ("bb", 20, 60)]


def test_benchmark_hits_match_a_plain_search(spark):
    pick = random.Random(3)
    items = [" ".join(some_words(pick, n)) for n in (30, 12, 4, 1)]
    docs = [" ".join(some_words(pick, 50) + items[0].upper().split()[5:18] + some_words(pick, 9)), items[1], f"so {items[2]}, {items[3]}!", "", None, " ".join(items[1].split()[:9])]
    marks = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)] + [(None, "x"), ("9", None), ("0", items[0])], "item_id string, text string")
    for part_bytes in (1 << 20, 60):
        got = {r.doc_id: r for r in decontamination.with_benchmark_hits(spark.createDataFrame(list(enumerate(docs)), DOCS), marks, part_bytes=part_bytes).collect()}
        assert [got[i].n_hit for i in range(6)] == [13, 12, 5, 0, 0, 0]
        assert [got[i].hit_items for i in range(6)] == [["0"], ["1"], ["2", "3"], [], [], []]


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses are made up.
    rows = [(1, "+1 (017) 555-7713, 4111 1111 1111 1111 and a.b@mail.example.com on 2024-02-29"), (2, "4111111111111111 again, 10.1.2.3"), (3, None), (4, "version 2.0")]
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(spark.createDataFrame(rows, DOCS), "key", found="n").collect()}
    assert [got[i].n for i in range(1, 5)] == [4, 2, 0, 0] and got[3].text is None and got[4].text == "version 2.0"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[1].text)[0].replace(" ", "")
    assert card in got[2].text and card != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1])) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, .* on \d{4}-\d\d-\d\d", got[1].text)


def test_numbers_without_a_valid_check_digit_stay(spark):
    # Numbers are made up.
    rows = [(1, "order 4111111111111112 of 2024-13-45"), (2, "4111111111111112, 4111 1111 1111 1111.")]
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(spark.createDataFrame(rows, DOCS), "key", found="n").collect()}
    assert (got[1].text, got[1].n, got[2].n) == (rows[0][1], 0, 1)
    assert got[2].text.startswith("4111111111111112, ") and "4111 1111 1111 1111" not in got[2].text


def test_secrets_of_any_length_are_replaced(spark):
    # The secrets are made up.
    rows = [(n, f"token = '{'aB3.' * (n // 4)}' end") for n in (8, 200, 204, 40_000)]
    for r in pseudonyms.with_pseudonyms(spark.createDataFrame(rows, DOCS), "key", found="n").collect():
        assert r.n == 1 and re.fullmatch(r"token = '[0-9a-f]+' end", r.text) and len(r.text) == r.doc_id + 14


def test_digits_are_permuted_without_collision(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert every.select(pseudonyms.permuted_digits("key", "test", F.col("d")).alias("p")).distinct().count() == 1000


def test_quality_and_toxicity_on_new_texts(spark):
    pick = random.Random(4)
    good = lambda: " ".join(some_words(pick, 80))
    bad = lambda: " ".join(w + "###" for w in some_words(pick, 80))
    rows = [(i, bad() if i % 3 == 0 else good()) for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = compression_quality.with_quality(docs, compression_quality.train(docs, labels)).where("doc_id >= 160").collect()
    right = [(r.score > 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id < 900]
    assert np.mean(right) > 0.95 and len(got) == 82 and all(0 <= r.score <= 1 for r in got)

    rude = [(i, " ".join(some_words(pick, 60) + (["dolt", "oaf"] if i % 4 == 0 else []))) for i in range(240)]
    docs = spark.createDataFrame(rude + [(900, None), (901, "")], DOCS)
    index = toxicity.train(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int"))
    got = toxicity.with_toxicity(docs, index).where("doc_id >= 160").collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id < 900) and len(got) == 82


def test_nearest_examples_are_those_of_a_plain_search(spark):
    # Every toxic text has marking words of its own group, over a thousand in all.
    pick = random.Random(11)
    text = lambda i: " ".join(["the", "of"] * pick.randrange(9) + some_words(pick, 30) + ([f"rude{pick.randrange(i % 300 * 4, i % 300 * 4 + 4)}" for _ in range(9)] if i % 2 else []))
    rows = [(i, text(i)) for i in range(1500)]
    index = toxicity.train(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int"))
    weight = dict(zip(index.words.tolist(), index.weights.tolist()))

    def vector(t):
        hashes = words.hash_words(pa.array([t]), words.LETTERS_AND_DIGITS)
        counts = Counter(words.ngrams(hashes, 1).hashes.tolist())
        made = {w: n * weight.get(w, index.weights[-1]) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in made.values()))
        return {w: x / length for w, x in made.items()}

    examples = {i: vector(t) for i, t in rows}
    queries = [text(i) for i in range(40)] + ["", None, "unseen", rows[7][1], "the " * 3000]
    of, at, cosine = toxicity.nearest(index, pa.array(queries))
    for i, query in enumerate(queries):
        own = vector(query) if query else {}
        exact = sorted((sum(x * e.get(w, 0) for w, x in own.items()) for e in examples.values()), reverse=True)
        limit = exact[toxicity.NEIGHBOURS - 1]
        assert np.allclose(np.sort(cosine[of == i])[::-1], [x for x in exact if x > 0 and x >= limit - 1e-6][: (of == i).sum()], atol=1e-5)
        assert (of == i).sum() >= min(toxicity.NEIGHBOURS, sum(x > 0 for x in exact))
        assert all(abs(sum(x * examples[e].get(w, 0) for w, x in own.items()) - c) < 1e-5 for e, c in zip(index.ids[at[of == i]].tolist(), cosine[of == i]))


def test_without_labels_nothing_fails(spark):
    docs, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert compression_quality.with_quality(docs, compression_quality.train(docs, none)).first().score == 0.5
    assert toxicity.with_toxicity(docs, toxicity.train(docs, none)).first().score == 0.0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("x.com", "/a/", "block"), ("www.x.com", "/a/", "allow"), ("x.com", "/b", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://x.com/a/1", "http://www.X.com/a/1?q", "http://y.com/a/", "http://x.com", "http://x.com/bcd", "x.org", None, "http://notx.com/a/"]
    got = url_rules.with_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["x.com/a/", "www.x.com/a/", "com/", None, "x.com/b", None, None, "com/"]
    assert [r.verdict for r in got] == ["block", "allow", "allow", "allow", "block", "allow", "allow", "allow"]


def test_quality_does_not_depend_on_the_sample_size(spark):
    pick = random.Random(8)
    common = some_words(pick, 60)
    text = lambda good: " ".join(pick.choice(common) if pick.random() < 0.8 else f"{'good' if good else 'bad'}{pick.randrange(40)}" for _ in range(12))
    rows = [(i, text((i % 7 > 0) ^ (pick.random() < 0.1)), int(i % 7 > 0)) for i in range(2800)]
    docs = spark.createDataFrame(rows, DOCS + ", quality int")
    means = [compression_quality.with_quality(docs, compression_quality.train(docs, docs, sample_rows=n)).agg(F.avg("score")).first()[0] for n in (4000, 300)]
    assert means == [pytest.approx(6 / 7, abs=0.04)] * 2


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(["w"] * pick.randrange(1, 90)), None if i % 9 == 0 else "abc"[min(2, i % 7)]) for i in range(400)] + [(900, None, "a"), (901, "", "lone")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = {r.doc_id: r for r in source_mix.words_taken(spark, docs, slots=4096).collect()}
    assert len(got) == 402 and all(r.taken <= 3 * r.size for r in got.values())
    taken = Counter()
    for i, _, source in rows:
        taken[source] += got[i].taken
    for i, _, source in rows:
        assert abs(taken[source] - got[i].target) <= 0.01 * got[i].target + 5


def test_mix_keeps_rows_with_null_or_repeated_ids(spark):
    rows = [(None if i < 5 else 7 if i < 12 else i, " ".join(["w"] * (i + 1)), "a") for i in range(30)]
    got = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS + ", source string"), "").collect()
    assert sorted(r.text for r in got) == sorted(t for _, t, _ in rows)
    assert all(r.size == r.taken == len(r.text.split()) for r in got)


def test_near_vectors_match_all_pairs(spark):
    pick = np.random.default_rng(6)
    base = pick.standard_normal((300, 32))
    base[100:200] = base[100] + 0.12 * pick.standard_normal((100, 32))
    base[200:204] = base[5]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, None), (901, [0.0] * 32), (902, [math.nan] * 32), (903, [1.0, None]), (904, [])]
    got = {r.vec_id: r for r in vector_duplicates.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(300)
    for _ in range(300):
        label = np.where(near, label, 300).min(axis=1)
    assert [got[i].component_id for i in range(300)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


@pytest.mark.parametrize("size", [64, 100, 384])
def test_estimated_cosines_are_unbiased(size):
    pick = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    for cosine in (1.0, 0.95, 0.5, 0.0):
        a = unit(pick.standard_normal((4000, size)))
        other = pick.standard_normal(a.shape)
        b = cosine * a + math.sqrt(1 - cosine**2) * unit(other - (other * a).sum(axis=1, keepdims=True) * a)
        code, factor, _ = vector_duplicates.encode(a, 6, 1, seed=0)
        levels, low, step = vector_duplicates.rounded(b @ vector_duplicates.rotation(size, 0))
        got = vector_duplicates.estimates(code, factor, levels, low, step, size)
        assert got.mean() == pytest.approx(cosine, abs=0.01)
        assert (np.abs(got - cosine) <= vector_duplicates.SPREADS * vector_duplicates.spread(factor, step, cosine, size)).all()


def test_large_rows_are_stored_in_small_row_groups(spark):
    rows = spark.range(40, numPartitions=1).select("id", F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat("id", i).cast("binary"), 256))).alias("text"))
    kept = frames.stored(spark, rows, row_group_bytes=1 << 20)
    files = [pq.ParquetFile(path.removeprefix("file://")) for path in kept.inputFiles()]
    groups = [file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 40 and max(group.num_rows for group in groups) <= 4
    assert kept.exceptAll(rows).isEmpty()
