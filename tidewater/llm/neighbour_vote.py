"""Text quality by the vote of the nearest labelled documents.

A document is a bag of terms: runs of three character classes, and the shapes
of its words, told apart by whether a word repeats the one before.  Latent
semantic analysis of a labelled sample turns bags into short vectors.  Each
document is compared with all labelled vectors, in blocks, and the nearest
ones vote with their cosine similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.tables import fold, labelled_sample, small_batches
from tidewater.llm.worker import drop_kept

#: Labelled documents at most, dimensions of the vectors, and voters per document.
SAMPLE_ROWS, DIMENSIONS, VOTERS = 4000, 32, 15
#: Documents compared with the labelled vectors at once.
BLOCK = 512

_CLASS = np.full(256, 7, np.int64)
for _code, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v", b"\n", b".,;:?'\"()-", b"!#*$%&|<>=_/\\{}[]^~@+`")):
    _CLASS[list(_members)] = _code
_GRAMS, _SHAPES = 512, 256


def bags(column: pa.Array) -> np.ndarray:
    """Term counts of each text, a row per text."""
    parts = [_bags(data, offsets) for _, _, data, offsets in W.chunks(column)]
    return np.concatenate(parts) if parts else np.zeros((0, _GRAMS + _SHAPES), np.float32)


def _bags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts, out = len(offsets) - 1, []
    kinds = _CLASS[data]
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    grams = (owner[:-2] * 8 + kinds[:-2]) * 64 + kinds[1:-1] * 8 + kinds[2:]
    out.append(np.bincount(grams[inside], minlength=texts * _GRAMS).reshape(texts, _GRAMS))
    words = W.split_words(data, offsets)
    text, same = words.text_of_word(), np.zeros(len(words.hash), np.int64)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    length = np.minimum((words.end - words.start).astype(np.int64).__rshift__(2), 1)
    shape = (same * 2 + length) * 64 + kinds[words.start] * 8 + kinds[words.end - 1]
    out.append(np.bincount(text * _SHAPES + shape, minlength=texts * _SHAPES).reshape(texts, _SHAPES))
    return np.concatenate(out, axis=1).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled latent-semantic vectors, and what maps a bag of terms to one."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> Neighbours:
        """Fit on labelled texts; without any, every score is 0.5."""
        counts = bags(texts)
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        model = cls(weights, np.eye(counts.shape[1], DIMENSIONS, dtype=np.float32), np.zeros((0, DIMENSIONS), np.float32), labels.astype(np.float32))
        if len(counts):
            held = model._weighted(counts)
            _, axes = np.linalg.eigh((held.T @ held).astype(np.float64))
            model.axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
            model.vectors = model.project(counts)
        return model

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        held = np.log1p(counts) * self.weights
        return held / np.maximum(np.linalg.norm(held, axis=1, keepdims=True), 1e-9)

    def project(self, counts: np.ndarray) -> np.ndarray:
        held = self._weighted(counts) @ self.axes
        return held / np.maximum(np.linalg.norm(held, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out, voters = [], min(VOTERS, len(self.labels))
        for at in range(0, len(counts), BLOCK):
            near = self.project(counts[at:at + BLOCK]) @ self.vectors.T
            top = np.argpartition(-near, voters - 1, axis=1)[:, :voters]
            weight = np.maximum(np.take_along_axis(near, top, 1), 1e-6).astype(np.float64) ** 8
            out.append((weight * self.labels[top]).sum(1) / weight.sum(1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, rows: int = SAMPLE_ROWS) -> Neighbours:
    """Learn from a bounded sample of the labelled documents outside the held-out fold."""
    sample = labelled_sample(small_batches(docs), labels, "quality", rows, folds, held_out)
    return Neighbours.fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def quality(text: Column, model: Neighbours) -> Column:
    """Score of a text from 0 to 1; null and empty texts score like texts without terms."""

    def score(column: pa.Array) -> pa.Array:
        drop_kept()
        return pa.array(model.scores(bags(column)), pa.float64())

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more).

    A null id is in no fold; repeated rows score alike; other columns are
    left out.  Without labelled rows every score is 0.5.
    """
    model = fit_quality(docs, labels, folds, held_out)
    return docs.select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), quality(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    return docs.where(quality(docs["text"], fit_quality(docs, labels)) >= 0.5)
