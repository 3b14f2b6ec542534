"""Toxicity by compression: toxic text packs tighter with a dictionary of toxic text.

Two zstandard dictionaries share the same ordinary text; one of them also
holds the wording that sets toxic documents apart.  Every window of a text is
compressed with both, and the bytes that the toxic dictionary saves are
counted.  A logistic curve over those counts, fitted on labelled documents,
gives the score.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.functions import pandas_udf

WINDOW_WORDS = 16
# Match tables large enough to reach back over the whole dictionary.
COMPRESSION = zstandard.ZstdCompressionParameters(
    window_log=15, hash_log=15, chain_log=15, search_log=4, min_match=5, target_length=16,
    strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False)
# Zstandard never matches the last bytes of a block, so each window ends in spaces.
PADDING = b" " * 13


def windows(text: str | None) -> list[bytes]:
    """The whole text in lower case, a few words at a time."""
    words = (text or "").lower().split()
    return [(" " + " ".join(words[i:i + WINDOW_WORDS])).encode() + PADDING for i in range(0, len(words), WINDOW_WORDS)]


def toxic_wording(toxic: list[str], ordinary: list[str], share: float = 0.02, ratio: float = 25) -> list[str]:
    """Beginnings of words that many toxic and hardly any ordinary documents have, each with its usual words."""
    def documents_with(texts: list[str]) -> tuple[Counter, Counter]:
        starts, words = Counter(), Counter()
        for text in texts:
            found = {w.strip(".,;:!?\"'") for w in text.lower().split()}
            words.update(found)
            starts.update({w[:k] for w in found for k in range(4, 13) if len(w) >= k})
        return starts, words

    (in_toxic, words), (in_ordinary, _) = documents_with(toxic), documents_with(ordinary)
    marks: set[str] = set()
    for start in sorted(in_toxic, key=lambda s: (len(s), s)):
        often = in_toxic[start] / max(1, len(toxic))
        if (in_toxic[start] >= 3 and often >= share and often >= ratio * (in_ordinary[start] + 0.5) / max(1, len(ordinary))
                and not any(start[:k] in marks for k in range(4, len(start)))):
            marks.add(start)
    usual: dict[str, list[str]] = {m: [] for m in marks}
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        mark = next((word[:k] for k in range(4, 13) if word[:k] in marks), None)
        if mark and len(usual[mark]) < 3:
            usual[mark].append(word)
    return [w for m in sorted(marks) for w in [m, *usual[m]]]


@dataclass
class ToxicityModel:
    """Both dictionaries as bytes, and the logistic curve's weights."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=COMPRESSION)
            out.append(zstandard.ZstdCompressor(compression_params=COMPRESSION, dict_data=dictionary))
        return out

    @staticmethod
    def features(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """How many windows save 1, 2, ... 8 or more bytes: their number (as a logarithm) and share."""
        ordinary, toxic = compressors
        saved = [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text)]
        counts = np.bincount(np.clip(saved, 0, 8).astype(int), minlength=9)[1:] if saved else np.zeros(8)
        return np.concatenate([np.log1p(counts), counts / max(1, len(saved)), [1.0]])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fit_toxicity(texts: list[tuple[str, int]], seed: int = 7) -> ToxicityModel:
    """Learn from texts with label 1 (toxic) or 0; without both labels every score is one half."""
    rng = random.Random(seed)
    toxic, ordinary = [t for t, label in texts if label], [t for t, label in texts if not label]
    usual = [w.removesuffix(PADDING) for t in rng.sample(ordinary, min(len(ordinary), 500)) for w in windows(t)]
    rng.shuffle(usual)
    common = b"".join(usual)[:16_000] or b" " * 16
    model = ToxicityModel(common, " ".join(["", *toxic_wording(toxic, ordinary), ""]).encode() + common, np.zeros(17))
    if toxic and ordinary:
        compressors = model.compressors()
        x = np.array([model.features(t, compressors) for t, _ in texts])
        y = np.array([label for _, label in texts], float)
        penalty = np.array([1.0] * 16 + [1e-3])

        def loss(w: np.ndarray) -> float:
            z = x @ w
            return float(np.logaddexp(0, z).sum() - y @ z + penalty @ w ** 2 / 2)

        for _ in range(30):  # Newton's method, halving steps that overshoot
            p = model.score(x)
            step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty),
                                   x.T @ (p - y) + penalty * model.weights)
            while loss(model.weights - step) > loss(model.weights) and np.abs(step).max() > 1e-6:
                step = step / 2
            model.weights = model.weights - step
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` (needs ``text``) with a score from 0 to 1; null and empty texts have no toxic windows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = shared.value.compressors()
        for batch in texts:
            rows = [shared.value.features(t, compressors) for t in batch]
            yield pd.Series(shared.value.score(np.array(rows).reshape(-1, 17)))

    return docs.withColumn(score, scored(F.col("text")))
