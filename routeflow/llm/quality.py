"""Text quality with naive Bayes support vectors.

A text is the set of n-grams it holds: byte pairs and triples, and n-grams
over the words' repeats (whether each word equals the one before it). Each n-gram's indicator is scaled
by the log ratio of its counts in the two classes, and a linear model with
hinge loss is fitted on the scaled indicators by dual coordinate descent. A
logistic curve turns margins into probabilities.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeflow.llm.frames import labelled_sample, raw_texts, with_python_columns

BUCKETS = 1 << 16
REPEATS = 6  # flags of an n-gram over the words' repeats; these follow the buckets
FEATURES = BUCKETS + (1 << REPEATS)
# Bounds of the training sample: texts of each class, characters of a text.
TEXTS_PER_CLASS = 2500
PIECE_CHARS = 4000


def ngrams(raw: bytes | None, block: int = 1 << 22) -> np.ndarray:
    """Numbers of the n-grams of a text, each once."""
    seen = np.zeros(FEATURES, bool)
    data = np.frombuffer(b" " + (raw or b"") + b" ", np.uint8)
    for i in range(0, len(data), block):
        part = data[max(0, i - 2):i + block].astype(np.uint32)
        pair = part[:-1] << 8 | part[1:]
        seen[(pair * np.uint32(2654435761)) >> np.uint32(16)] = True
        triple = pair[:-1] << 8 | part[2:]
        seen[((triple ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)) >> np.uint32(16)] = True
    words = (raw or b"").split()
    if len(words) > 1:
        same = np.fromiter(map(eq, words[1:], words), np.int64, len(words) - 1)
        same = np.concatenate([np.zeros(REPEATS - 1, np.int64), same])
        seen[BUCKETS + sum(same[j:len(same) - REPEATS + 1 + j] << j for j in range(REPEATS))] = True
    return np.flatnonzero(seen)


class QualityModel:
    def __init__(self) -> None:
        self.weights, self.slope, self.shift = np.zeros(FEATURES), 0.0, 0.0

    def fit(self, texts: list[bytes], good: np.ndarray, *, cost: float = 1.0, smoothing: float = 1.0,
            epochs: int = 15, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        sets = [ngrams(raw) for raw in texts]
        counts = np.full((2, FEATURES), smoothing)
        for own, y in zip(sets, good.tolist(), strict=True):
            counts[int(y), own] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        order = rng.permutation(len(sets))
        tuned, fitted = order[:len(order) // 5], order[len(order) // 5:]
        weights = self.descend([sets[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), ratio, cost, epochs, rng)
        margins = np.array([self.margin(weights, sets[i]) for i in tuned])
        self.weights = weights
        self.slope, self.shift = logistic_fit(margins, good[tuned])

    @staticmethod
    def margin(weights: np.ndarray, own: np.ndarray) -> float:
        return float(weights[own].sum() / len(own) ** 0.5)

    @staticmethod
    def descend(sets: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, epochs: int,
                rng: np.random.Generator) -> np.ndarray:
        """Hinge-loss weights of the indicators, the ratios folded in.

        One dual variable at a time moves to its best value within 0 and the
        cost of an error, which is larger for the rarer class."""
        model = np.zeros(len(ratio))
        rows = [ratio[own] / len(own) ** 0.5 for own in sets]
        norms = [max(1e-12, float(x @ x)) for x in rows]
        share = (signs > 0).mean()
        bounds = np.where(signs > 0, cost * (1 - share), cost * share) * 2
        dual = np.zeros(len(sets))
        for _ in range(epochs):
            for i in rng.permutation(len(sets)).tolist():
                own, x = sets[i], rows[i]
                slope = signs[i] * float(model[own] @ x) - 1
                new = min(max(dual[i] - slope / norms[i], 0.0), bounds[i])
                if new != dual[i]:
                    model[own] += (new - dual[i]) * signs[i] * x
                    dual[i] = new
        return model * ratio

    def score(self, raw: bytes | None) -> float:
        margin = self.margin(self.weights, ngrams(raw))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -35, 35))))


def logistic_fit(margins: np.ndarray, good: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good
    texts, by damped Newton steps; targets are kept off 0 and 1."""
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at -= np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def train_quality(labelled: DataFrame, *, text: str = "text", label: str = "quality",
                  texts: int = TEXTS_PER_CLASS, piece_chars: int = PIECE_CHARS) -> QualityModel:
    """A model of the rows of ``labelled`` with label 1 against those with 0,
    fitted on at most twice ``texts`` pieces of each class. Null labels and
    empty texts are not learned from; without both classes every score is 0.5."""
    sample = labelled_sample(labelled, label, text, texts, piece_chars)
    good = np.array([k == 1 for k, _ in sample], bool)
    model = QualityModel()
    if good.any() and not good.all():
        model.fit([piece.encode() for _, piece in sample], good)
    return model


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``quality_score``, the probability (0 to 1) of a good
    text. Whole texts are read; a null text scores as an empty one. Other
    columns pass through; one of that name is replaced."""

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        return {"quality_score": [model.score(raw) for raw in raw_texts(part, text)]}

    return with_python_columns(documents, "quality_score double", compute)
