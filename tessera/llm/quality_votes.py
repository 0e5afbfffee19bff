"""Document quality by a vote of the nearest labelled documents.

A text becomes counts of short character patterns (letters by case, digits, each
mark on its own) and of repeated words. Latent semantic analysis of labelled texts
gives a projection to a few dimensions. The projected labelled texts go to every
task, where blocks of documents are multiplied with all of them: exact cosines, no
index. The nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.annotate import with_text_columns
from tessera.llm.byte_words import SPACED, mix, words_of

TERMS = 1024

#: Letters by case (those beyond ASCII are lower), digits, and every other ASCII byte by itself.
_SHAPE = np.arange(256, dtype=np.int64)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97


def text_terms(texts: list[bytes]) -> np.ndarray:
    """Per text the damped counts of its terms, scaled to length 1."""
    words = words_of(texts, SPACED)
    hashes = words.hashes()
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for i, text in enumerate(texts):
        shape = _SHAPE[np.frombuffer(text, dtype=np.uint8)]
        if len(shape) > 2:
            codes = (shape[:-2] * 16384 + shape[1:-1] * 128 + shape[2:]).astype(np.uint64)
            out[i, 8:] = np.bincount((codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % (TERMS - 8), minlength=TERMS - 8)
            out[i, 8:] = np.sqrt(out[i, 8:] / len(shape))
        own = hashes[words.first[i] : words.first[i + 1]]
        if len(own):
            pairs = mix(own[1:] + mix(own[:-1])) if len(own) > 1 else own
            again = [1 - len(np.unique(own)) / len(own), float((own[1:] == own[:-1]).mean()) if len(own) > 1 else 0.0,
                     1 - len(np.unique(pairs)) / len(pairs), 1 / np.sqrt(len(own))]
            out[i, :4] = again
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(norms, 1e-9)


@dataclass
class QualityModel:
    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms - self.mean) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_quality(labelled: DataFrame, label_column: str = "quality", text_column: str = "text", most_rows: int = 6_000,
                dimensions: int = 32, hash_column: str | None = None) -> QualityModel:
    """Latent semantic vectors of labelled documents.

    At most about ``most_rows`` different texts are used, chosen by a hash of the text, so
    what is sent to every task stays under 1 MB. A repeated text counts once, with the mean
    of its labels. Rows without a label or a text are ignored.

    ``hash_column`` can name a column with the texts' xxhash64. When labels were joined to
    the texts, one computed before the join spares moving all texts only to count them.
    """
    key = F.col(hash_column) if hash_column else F.xxhash64(F.col(text_column).cast("string"))
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("y"), key.alias("key")).filter("y is not null and text is not null")
    share = min(1.0, most_rows / max(1, rows.select("key").distinct().count()))
    rows = rows.filter(F.pmod("key", F.lit(1 << 52)) < int(share * (1 << 52))).groupBy("text").agg(F.avg("y").alias("y"))
    measured = with_text_columns(rows, "text", "terms array<float>", lambda own: [list(text_terms(own))]).select("y", "terms").toArrow()
    n = measured.num_rows
    if n == 0:
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    terms = measured["terms"].combine_chunks().values.to_numpy().reshape(n, TERMS)
    mean = terms.mean(axis=0)
    values, axes = np.linalg.eigh((terms - mean).T @ (terms - mean))
    model = QualityModel(mean, axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros(0), measured["y"].to_numpy().astype(np.float32))
    model.vectors = model.project(terms).astype(np.float32)
    return model


def _votes(model: QualityModel, texts: list[bytes], neighbours: int) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(texts), 0.5)
    likeness = model.project(text_terms(texts)).astype(np.float32) @ model.vectors.T
    k = min(neighbours, likeness.shape[1])
    near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(likeness, near, axis=1), 1e-6).astype(np.float64) ** 4
    return (weights * model.labels[near]).sum(axis=1) / weights.sum(axis=1)


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", neighbours: int = 15) -> DataFrame:
    """``documents`` with ``quality_score``, the weighted share of good neighbours (0 to 1).

    Whole texts are read. Null and empty texts are scored by the neighbours of an
    empty text; without labelled documents every score is 0.5. Repeated rows get
    equal scores, and a column named ``quality_score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[bytes]) -> list:
        return [np.concatenate([_votes(shared.value, texts[i : i + 256], neighbours) for i in range(0, len(texts), 256)])]

    return with_text_columns(documents, text_column, "quality_score double", run)
