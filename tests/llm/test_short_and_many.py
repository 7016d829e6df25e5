"""Texts too short to judge, and more languages than fit a byte. All texts are made up."""

import random

import numpy as np

from shoplake.llm import compression_quality, languages


def test_short_texts_score_near_the_share_of_good_documents(spark):
    pick = random.Random(3)
    good, bad = (["".join(pick.choice(letters) for _ in range(5)) for _ in range(80)] for letters in ("abcde", "vwxyz#"))
    rows = [(i, " ".join(pick.choices(bad if i % 4 == 0 else good, k=60))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows], "doc_id long, quality int")
    model = compression_quality.train(docs, labels)
    texts = ["", None, " ", "   ", "a", "zz", " ".join(good[:60]), " ".join(bad[:60])]
    scored = compression_quality.with_quality(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), model)
    scores = [r.score for r in scored.orderBy("doc_id").collect()]
    assert all(abs(s - 0.75) < 0.12 for s in scores[:6]), scores
    assert scores[6] > 0.95 and scores[7] < 0.05, scores


def test_more_than_128_languages_keep_their_numbers():
    scores = np.full((5, 300), -5.0, np.float32)
    scores[:, 299] = 0
    assert languages.best_path(scores, np.array([0, 3, 5])).tolist() == [299] * 5
