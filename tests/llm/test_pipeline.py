"""The corpus pipeline on odd tables. All texts are made up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, n_words string, n_hit string, taken string"


def tables(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int("vw" not in (r[1] or "")), 0) for r in rows[:60]] or [], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "ab cd ef ab cd ef gh ab cd ef gh ij")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_own_columns_keep_their_values(spark, tmp_path):
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    rows = [(i, " ".join(pick.choices(words if i % 5 else ["vw", "vwvw"], k=50)), "en", "ab"[i % 2], 1, "s", f"own {i}", "w", "h", "t") for i in range(100)]
    rows.append((100, "ab cd ef ab cd ef gh ab cd ef gh ij " + rows[1][1], "en", "a", 1, "s", "own 100", "w", "h", "t"))
    rows.append((101, rows[1][1], "en", "a", 1, "s", "own 101", "w", "h", "t"))
    kept = corpus_pipeline.run(spark, tables(spark, tmp_path, rows)).collect()
    assert {r.score for r in kept} == {f"own {r.doc_id}" for r in kept} and {r.n_words for r in kept} == {"w"} and {r.n_hit for r in kept} == {"h"}
    ids = {r.doc_id for r in kept}
    assert 100 not in ids and len(ids & {1, 101}) == 1 and not ids & set(range(0, 100, 5)) and len(ids) > 60
    assert all(r.taken > 0 and r.size == 50 for r in kept)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
