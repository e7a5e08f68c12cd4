"""Scoring text quality by how well two zstandard dictionaries compress it.

One dictionary is built from text labelled good, one from text labelled bad. A
text that the good dictionary compresses better is likely good. The difference
of the two sizes, relative to the text, is calibrated to a probability on other
labelled documents, together with how compressible the text is at all and its
length, which say how far a difference can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import full_text

#: Bytes of a dictionary, and of the pieces in which a text is compressed. Each
#: piece meets the dictionary afresh; a long text would else become its own.
DICTIONARY, PIECE = 110_000, 1024
#: Fragments per document from which dictionaries are built, and their characters.
FRAGMENTS, FRAGMENT = 16, 64


@lru_cache(4)
def _compressors(good: bytes, bad: bytes):
    trained = [d[:4] == b"\x37\xa4\x30\xec" for d in (good, bad)]
    kinds = [zstandard.DICT_TYPE_FULLDICT if t else zstandard.DICT_TYPE_RAWCONTENT for t in trained]
    return tuple(
        zstandard.ZstdCompressor(
            level=3,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=kind),
            write_content_size=False,
            write_dict_id=False,
        )
        for d, kind in zip((good, bad), kinds)
    )


def size_features(text: str, good: bytes, bad: bytes) -> tuple[float, float, float, float]:
    """Compressed-size difference per byte and relative, smaller size per byte, log length."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return 0.0, 0.0, 0.0, 0.0
    sizes = [
        sum(len(c.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) / len(data)
        for c in _compressors(good, bad)
    ]
    difference = sizes[1] - sizes[0]
    return difference, difference / sum(sizes), min(sizes), float(np.log(len(data)))


def _expanded(features: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    z = np.clip((features - center) / spread, -6, 6)
    pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
    return np.column_stack([np.ones(len(z)), z, *pairs])


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Share of good documents, the score of a text without content.
    prior: float

    def scores(self, texts) -> np.ndarray:
        features = np.array([size_features(t, self.good, self.bad) for t in texts]).reshape(-1, 4)
        logits = _expanded(features, self.center, self.spread) @ self.weights
        return np.where(features[:, 3] > 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))), self.prior)


def _dictionary(fragments: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, fragments).as_bytes()
    except zstandard.ZstdError:  # too few fragments to learn from: use them as they are
        return b" ".join(fragments)[-DICTIONARY:] or b" " * 8


def _calibrated(features: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method, with a small ridge penalty."""
    center, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = _expanded(features, center, spread)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], max(1.0, 1e-3 * len(x)))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights = weights + np.linalg.solve(bend, x.T @ (good - p) - ridge * weights)
    return center, spread, weights


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel:
    """Fit the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are
    ignored). At most ``sample`` labelled documents of each class are used,
    those with the smallest id hash: half for the dictionaries, of which 16
    short fragments each are gathered, half for the calibration, of which only
    four numbers each are gathered. Where only one class is labelled, its score,
    0 or 1, is that of every text; without any labels the score is 1.
    """
    labelled = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = labelled.where("quality = 1").orderBy(order, "doc_id").limit(sample).unionByName(
        labelled.where("quality = 0").orderBy(order, "doc_id").limit(sample)
    )
    texts = docs.where("length(text) > 0").select("doc_id", "text").join(chosen, "doc_id").withColumn(
        "teaches", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2)) == 0
    )

    def fragment(i: Column) -> Column:
        span = F.greatest(F.length("text") - FRAGMENT + 1, F.lit(1))
        return F.substring("text", (F.pmod(F.xxhash64("doc_id", i), span) + 1).cast("int"), F.lit(FRAGMENT))

    rows = (
        texts.where("teaches")
        .select("doc_id", "quality", F.transform(F.sequence(F.lit(1), F.lit(FRAGMENTS)), fragment).alias("parts"))
        .orderBy("doc_id")
        .collect()
    )
    good, bad = (
        _dictionary([p.encode("utf-8", "surrogatepass") for r in rows if r["quality"] == q for p in r["parts"]])
        for q in (1, 0)
    )

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: size_features(t, good, bad))

    held = texts.where("not teaches").select("doc_id", "quality", features("text").alias("x")).orderBy("doc_id").collect()
    # Classes are sampled apart, so weigh them by their true shares.
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    x = np.array([r["x"] for r in held]).reshape(-1, 4)
    y = np.array([r["quality"] for r in held])
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 1.0
    if len(set(y)) < 2:
        level = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
        return QualityModel(good, bad, np.zeros(4), np.ones(4), np.array([level] + [0.0] * 14), prior)
    center, spread, weights = _calibrated(x, y)
    seen = y.mean()
    if 0 < prior < 1 and 0 < seen < 1:
        weights[0] += np.log(prior / (1 - prior)) - np.log(seen / (1 - seen))
    return QualityModel(good, bad, center, spread, weights, prior)


def quality_score(model: QualityModel, text: Column | None = None) -> Column:
    """Probability from 0 to 1 that a whole text is good; an empty or null text
    gets the share of good documents."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(full_text() if text is None else text)
