"""A sparse linear model over hashed word features, for ordered classes.

Features are the words of a text, in lower case and with what punctuation
hangs on them, and their beginnings and endings, hashed into a fixed number of
buckets.  A feature's value is the root of how often it stands in a hundred
words, so long and short texts are alike and repetition counts ever less.  Training happens on the driver over a bounded sample; scoring
happens in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from skein.llm.textbytes import SubstringHashes, text_bytes, whole_texts, word_spans

BUCKETS = 1 << 18
_PER_WORDS = 100.0
_STARTS, _ENDS = (4, 5, 6, 7, 8), (3,)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SOLID = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each feature; a row per kind of feature."""
    starts, ends, owner = word_spans(data, offsets, _SOLID[data])
    hashes = SubstringHashes(_LOWER[data])
    kinds = [hashes.of(starts, ends), *(hashes.of(starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in _STARTS),
             *(hashes.of(np.maximum(ends - k, starts), ends) - np.uint64(k) for k in _ENDS)]
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in kinds]), owner


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets and their values, text by text."""
    data, offsets = text_bytes(texts)
    for i, j in whole_texts(offsets):
        buckets, owner = _features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        cuts = np.searchsorted(owner, np.arange(j - i + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found, counts = np.unique(buckets[:, a:b], return_counts=True)
            yield found, np.sqrt(counts * (_PER_WORDS / max(1, b - a))).astype(np.float32)


def packed_features(texts: pa.Array) -> list[list]:
    """Features of each text as raw arrays, for the driver."""
    pairs = [(b.tobytes(), v.tobytes()) for b, v in text_features(texts)]
    return [[p[0] for p in pairs], [p[1] for p in pairs]]


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Dot product of each text's features with ``weights``; 0 without words."""
    return np.array([weights[b] @ v for b, v in text_features(texts)], np.float64)


class Sparse:
    """Rows of features for training."""

    def __init__(self, buckets: Sequence[np.ndarray], values: Sequence[np.ndarray], width: int = BUCKETS):
        self.row = np.repeat(np.arange(len(buckets), dtype=np.int32), [len(b) for b in buckets])
        self.bucket = np.concatenate([np.zeros(0, np.int32), *buckets])
        self.value = np.concatenate([np.zeros(0, np.float32), *values])
        self.rows, self.width = len(buckets), width

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.bucket] * self.value, minlength=self.rows)

    def back(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.bucket, slopes[self.row] * self.value, minlength=self.width)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(rows: Sparse, grades: np.ndarray, levels: int, importance: np.ndarray | None = None,
                steps: int = 60, rate: float = 0.1, decay: float = 1e-3,
                start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative-link model: one weight vector shared by ``levels - 1`` ordered
    thresholds, with ``P(grade >= k) = sigmoid(score - threshold[k - 1])``.
    With two levels this is logistic regression.  ``start`` holds weights and
    thresholds to go on from."""
    weights, thresholds = (np.array(s, np.float64) for s in start or (np.zeros(rows.width), np.arange(levels - 1.0)))
    importance = np.ones(rows.rows) if importance is None else importance
    importance = importance / max(importance.sum(), 1e-9)
    moments = [np.zeros(rows.width), np.zeros(rows.width), np.zeros(levels - 1), np.zeros(levels - 1)]
    index = np.arange(rows.rows)
    for step in range(1, steps + 1):
        above = np.ones((rows.rows, levels + 1))
        above[:, 1:levels] = sigmoid(rows.dot(weights)[:, None] - thresholds)
        above[:, levels] = 0
        reached, beyond = above[index, grades], above[index, grades + 1]
        mass = np.maximum(reached - beyond, 1e-9)
        slope = importance * (1 - reached - beyond)
        lift = np.zeros((rows.rows, levels + 1))
        lift[index, grades] -= reached * (1 - reached) / mass
        lift[index, grades + 1] += beyond * (1 - beyond) / mass
        gradients = rows.back(slope) - decay * weights, (importance[:, None] * lift).sum(axis=0)[1:levels]
        for k, (target, g) in enumerate(zip((weights, thresholds), gradients, strict=True)):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            target += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return weights, thresholds
