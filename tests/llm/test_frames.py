"""Choosing rows by id, and what the mix takes of whole documents. All texts are made up."""

import random

from shoplake.llm import frames, near_duplicates, source_mix


def test_rows_are_chosen_by_id(spark):
    rows = spark.createDataFrame([("a", None)] + [(f"t{i}", i % 5000) for i in range(6000)], "map string, id long")
    ids = spark.range(0, 9000, 3)
    with_, without = frames.rows_with_ids(rows, ids, "id"), frames.rows_without_ids(rows, ids, "id")
    assert with_.columns == without.columns == rows.columns
    assert sorted(r.map for r in with_.collect()) == sorted(f"t{i}" for i in range(6000) if i % 5000 % 3 == 0)
    assert sorted(r.map for r in without.collect()) == sorted(["a"] + [f"t{i}" for i in range(6000) if i % 5000 % 3])


def test_only_rows_that_may_match_are_joined(spark):
    rows = spark.range(20_000)
    possible, others = frames.parted_by_ids(rows, spark.range(0, 20_000, 100), "id")
    assert possible.count() < 220 and possible.count() + others.count() == 20_000


def test_whole_documents_get_what_the_mix_takes(spark):
    pick = random.Random(12)
    rows = [(None if i % 50 == 0 else 7 if i % 60 == 1 else i, " ".join(["w"] * pick.randrange(40)), None if i % 9 == 0 else "abc"[min(2, i % 7)], i) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bucket long").coalesce(1)
    numbers = ["size", "source_size", "target", "taken"]
    whole = source_mix.with_words_taken(spark, docs)
    assert whole.columns == [*docs.columns, *numbers]
    plain = source_mix.words_taken(spark, docs, row="bucket")
    got, expected = ({r.bucket: tuple(r[n] for n in numbers) for r in frame.collect()} for frame in (whole, plain))
    assert got == expected and len({r[3] // r[0] for r in got.values() if r[0]}) > 1


def test_texts_of_single_documents_are_not_shuffled(spark, monkeypatch):
    joined = []
    whole = frames.parted_by_ids

    def parted(rows, ids, column):
        possible, others = whole(rows, ids, column)
        joined.append((possible.count(), rows.count()))
        return possible, others

    for module in (frames, source_mix):
        monkeypatch.setattr(module, "parted_by_ids", parted)
    pick = random.Random(13)
    rows = [(i, " ".join(f"w{pick.randrange(5000)}" for _ in range(30)), "a") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(5000, rows[0][1], "b")], "doc_id long, text string, source string")
    kept = near_duplicates.without_near_duplicates(spark, docs)
    assert kept.count() == 3000 and source_mix.with_words_taken(spark, kept).count() == 3000
    assert len(joined) == 3 and all(some < 0.05 * all_ for some, all_ in joined)
