"""Groups of two tokenizers against a plain walk over both token lists. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from shoplake.llm import queries, token_alignment

TEXTS = ["Hello <|endoftext|> wörld", "", None, "▁ab", "x", "a  b\n\tc 你好", "é" * 10, "The cat sat on the mat, unbelievably.", "x", " lead", "tail ",
         "word " * 3000, "ﬁ ligature", "1234567 tokens & 'quotes'", "\x00\x01", "🙂🙃"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_groups(text, a, b, vocabularies):
    """Ids of A and B for each group, by dictionaries of token ends."""
    if not text:
        return [], [], []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens = [[v[i] for i in x] for v, x in zip((vocabularies.a_bytes, vocabularies.b_bytes), ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return [], [], []
    ends = [{end: i + 1 for i, end in enumerate(np.cumsum([len(x) for x in t]).tolist())} for t in tokens]
    groups, x, y = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append((ids[0][x:ends[0][end]], ids[1][y:ends[1][end]]))
        x, y = ends[0][end], ends[1][end]
    return *ids, groups


def test_common_ends_do_not_depend_on_the_pieces():
    pick = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.flatnonzero(pick.random(pick.integers(0, 300)) < pick.random()) for _ in "ab")
        _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
        found = token_alignment.common_ends(a, b, int(pick.integers(1, 50)))
        assert found[0].tolist() == in_a.tolist() and found[1].tolist() == in_b.tolist()


def test_alignment_equals_a_plain_walk(spark, files, tmp_path):
    vocabularies = token_alignment.read_vocabularies(*files)
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, groups string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plain = [plain_groups(t, a, b, vocabularies) for t in TEXTS]
    counts = Counter((x[-1], y[-1]) for _, _, groups in plain for x, y in groups)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    for i, (in_a, in_b, groups) in enumerate(plain):
        found = [counts[x[-1], y[-1]] for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert got[i] == (len(in_a) if groups else 0, len(in_b) if groups else 0, len(groups), len(groups),
                          sum(n == best[y[-1]] for n, (_, y) in zip(found, groups)), sum(found),
                          hashlib.sha256(text.encode()).hexdigest() if groups else ""), TEXTS[i]
    assert len(got) == len(TEXTS) and sum(bool(p[2]) for p in plain) > 8
    full = token_alignment.aligned_tokens(spark, docs, vocabularies)
    assert full.where("doc_id = 4").first().groups == "2124|1318" and "text" not in full.columns


def test_no_documents(spark, files):
    vocabularies = token_alignment.read_vocabularies(*files)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_tokens(spark, none, vocabularies).count() == 0
