"""Quality by nearest neighbours: labelled documents vote on every other one.

A text is described by how often each pair of neighbouring bytes occurs and
by how often a word repeats the one before it.  A truncated singular value
decomposition of the labelled sample turns that into a short latent vector.
Each document is compared with all labelled ones by cosine, in blocks, and the
nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.functions import pandas_udf

from passerby.llm.shingles import word_hashes

BINS = 4096


def text_counts(texts: pa.Array) -> np.ndarray:
    """Damped shares of byte pairs (in ``BINS`` bins) and of repeated words: one row per text."""
    out = np.zeros((len(texts), BINS + 1), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.int64)
        if len(data) > 1:
            out[i, :BINS] = np.bincount((data[:-1] * 251 + data[1:]) % BINS, minlength=BINS) / len(data)
    words, counts = word_hashes(texts)
    if len(words):
        text_of = np.repeat(np.arange(len(texts)), counts)
        again = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
        out[:, BINS] = np.bincount(text_of[1:][again], minlength=len(texts)) / np.maximum(1, counts)
    return np.sqrt(out)


@dataclass
class QualityVoters:
    """The latent space and the labelled vectors in it: a few megabytes, whatever the corpus."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def latent(self, counts: np.ndarray) -> np.ndarray:
        x = (counts - self.centre) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' similarity that speaks for label 1; one half without neighbours."""
        k = min(self.neighbours, len(self.labels))
        if k == 0:
            return np.full(len(counts), 0.5)
        cosines = self.latent(counts) @ self.vectors.T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(float)
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def main_axes(counts: np.ndarray, dimensions: int, rounds: int = 30, spare: int = 16) -> np.ndarray:
    """The directions in which centred rows differ most, by block power iteration.

    Each round multiplies some random directions by the rows and back, which
    never needs more memory than the rows themselves.
    """
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(counts.shape[1], dimensions + spare)))[0].astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(counts.T @ (counts @ axes))[0]
    order = np.linalg.eigh((counts @ axes).T @ (counts @ axes))[1][:, ::-1]
    return axes @ order[:, :dimensions]


def fit_voters(texts: list[tuple[str, int]], dimensions: int = 48, at_once: int = 64) -> QualityVoters:
    """Learn the latent space from labelled texts and keep them as voters."""
    counts = np.zeros((len(texts), BINS + 1), np.float32)
    for i in range(0, len(texts), at_once):  # a few at a time, as counting needs many times the size of the texts
        counts[i:i + at_once] = text_counts(pa.array([t for t, _ in texts[i:i + at_once]], pa.string()))
    centre = counts.mean(axis=0) if texts else np.zeros(BINS + 1, np.float32)
    counts -= centre
    voters = QualityVoters(centre, main_axes(counts, dimensions), np.empty((0, dimensions), np.float32),
                           np.array([label for _, label in texts], float))
    counts += centre
    voters.vectors = voters.latent(counts)
    return voters


def score_quality(docs: DataFrame, voters: QualityVoters, score: str = "quality_score", block: int = 256) -> DataFrame:
    """``docs`` (needs ``text``) with a score from 0 to 1, higher where good documents are nearest.

    Null texts count as empty ones, which all score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [shared.value.score(text_counts(pa.array(batch[i:i + block], pa.string(), from_pandas=True)))
                     for i in range(0, len(batch), block)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(score, scored(F.col("text")))
