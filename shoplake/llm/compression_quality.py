"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text that compresses better with the good dictionary than with the bad
one resembles good text. The difference of the two sizes, per byte of text, is
turned into a probability by a logistic curve fitted on labelled documents that
the dictionaries have not seen. Sizes of a few bytes say little, so the shorter a
text is, the closer its score lies to the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.frames import clear_labels, sample_ids, with_text_columns
from shoplake.llm.words import text_bytes

SEGMENT_BYTES = 2048
LEVEL = 3
HALF_TRUST_BYTES = 64  # a text of this size is judged half by its compressed sizes, half by the share of good documents


@dataclass(frozen=True)
class QualityModel:
    """`dictionaries` for bad and good text; `usual`, the log odds of good text; `weights` of the logistic curve; `ranges` of its measures."""

    dictionaries: tuple[bytes, bytes]
    usual: float
    weights: tuple[float, float, float]
    ranges: tuple[tuple[float, float], tuple[float, float]]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          sample_rows: int = 4000, dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Fit dictionaries and curve on labelled documents (label 1 good, 0 bad).

    At most `sample_rows` documents of each label are used, half of them for the
    dictionaries and half for the curve, chosen by a hash of the id. On the curve
    each stands for as many labelled documents as it was drawn from, so scores do not
    depend on how many there are. Null texts are left out. Without examples of both labels every text scores 0.5.
    """
    chosen = sample_ids(labels, label, sample_rows, doc_id)
    examples = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
                .join(F.broadcast(chosen), "id")
                .select("id", "label", "text", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0).alias("for_curve")))
    pieces = examples.where("not for_curve").mapInArrow(_segments, "label int, piece binary")
    most = dictionary_bytes * 100 // SEGMENT_BYTES
    dictionaries = tuple(
        _dictionary([bytes(r.piece) for r in pieces.where(F.col("label") == value)
                     .orderBy(F.xxhash64("piece"), "piece").limit(most).collect()], dictionary_bytes)
        for value in (0, 1))
    sizes = with_text_columns(examples.where("for_curve").select("label", "text"), "per_byte double, ratio double, trust double",
                              lambda rows: _measures(rows.column("text"), dictionaries)).drop("text").toPandas()
    labelled = {r.label: r["count"] for r in clear_labels(labels, label, doc_id).groupBy("label").count().collect()}
    stands_for = sizes["label"].map({value: max(1.0, n / sample_rows) for value, n in labelled.items()})
    measures = sizes[["per_byte", "ratio"]].to_numpy()
    usual, weights = _curve(measures, sizes["trust"].to_numpy(), sizes["label"].to_numpy(), stands_for.to_numpy(float))
    return QualityModel(dictionaries, usual, weights, tuple((float(m.min()), float(m.max())) if len(m) else (0.0, 0.0) for m in measures.T))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Append `score`, from 0 to 1: how likely a text is good. Empty and null texts get the share of good documents."""

    def score(rows: pa.RecordBatch) -> list[pa.Array]:
        *measures, trust = (m.to_numpy() for m in _measures(rows.column(text), model.dictionaries))
        bias, *slopes = model.weights
        # The curve says nothing beyond what it was fitted on, where a few bytes easily lie.
        z = (1 - trust) * model.usual + trust * (bias + sum(w * np.clip(m, *r) for w, m, r in zip(slopes, measures, model.ranges)))
        return [pa.array(1 / (1 + np.exp(-np.clip(z, -40, 40))))]

    return with_text_columns(docs, "score double", score, text)


def _cuts(size: int) -> Iterator[tuple[int, int]]:
    return ((at, min(at + SEGMENT_BYTES, size)) for at in range(0, size, SEGMENT_BYTES))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            data = text.as_buffer()
            pieces = [data[lo:hi].to_pybytes() for lo, hi in _cuts(data.size)]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())], ["label", "piece"])


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: their own text serves as the dictionary
        return b"".join(pieces)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=loaded, **options)


def _measures(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> list[pa.Array]:
    """Per text: (size with the bad dictionary - size with the good one) and the smaller size, each per byte, and how far to trust them.

    What a frame takes for itself is not counted.
    """
    bad, good = map(_compressor, dictionaries)
    empty_bad, empty_good = len(bad.compress(b"")), len(good.compress(b""))
    data, at = text_bytes(texts)
    view = memoryview(data)
    per_byte, ratio = np.zeros(len(at) - 1), np.zeros(len(at) - 1)
    for i, (lo, hi) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        with_bad = with_good = 0
        for a, b in _cuts(hi - lo):
            piece = view[lo + a : lo + b]
            with_bad += len(bad.compress(piece)) - empty_bad
            with_good += len(good.compress(piece)) - empty_good
        if hi > lo:
            per_byte[i] = (with_bad - with_good) / (hi - lo)
            ratio[i] = min(with_bad, with_good) / (hi - lo)
    size = np.diff(at)
    return [pa.array(per_byte), pa.array(ratio), pa.array(size / (size + HALF_TRUST_BYTES))]


def _curve(x: np.ndarray, trust: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, tuple[float, float, float]]:
    """The usual log odds and the weights of a logistic regression, in which each row counts so many times.

    A row's log odds lie between the usual ones and those of its measures, by its
    trust. Newton's method, with a slight pull of the slopes towards zero.
    """
    if len(np.unique(y)) < 2:
        return 0.0, (0.0, 0.0, 0.0)
    usual = float(np.log((times * y).sum() / (times * (1 - y)).sum()))
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    rows = trust[:, None] * np.column_stack([np.ones(len(x)), (x - centre) / scale])
    given = (1 - trust) * usual
    weights, pull = np.zeros(3), np.diag([1e-6, 0.1, 0.1])

    def loss(weights: np.ndarray) -> float:
        z = given + rows @ weights
        return float(times @ (np.logaddexp(0, z) - y * z) + weights @ pull @ weights / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(given + rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (times * p * (1 - p))[:, None]).T @ rows + pull, rows.T @ (times * (y - p)) - pull @ weights)
        while np.abs(step).max() >= 1e-6 and loss(weights + step) > loss(weights):
            step /= 2  # a full step can overshoot
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[1:] / scale
    return usual, (float(weights[0] - slopes @ centre), *(float(w) for w in slopes))
