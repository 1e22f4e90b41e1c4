"""Toxicity with a factorization machine over hashed terms.

A term is a word or the start of one, so that inflected and compounded forms
share what they have in common. Each term weighs by how densely the text uses
it. Beside one weight a term, the machine learns a short vector for each; the
product of two vectors is the weight of both terms occurring together, such as
an insult with the mention of a group, which no sum of single weights can
express. Pairs never seen together in training still get a weight.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from routeflow.llm.frames import labelled_sample, raw_texts, with_python_columns
from routeflow.llm.quality import logistic_fit

BUCKETS = 1 << 18
RANK = 6
STARTS = (3, 5, 7)  # characters of the word starts that are terms of their own
# Bounds of the training sample: texts of each class, characters of a text.
TEXTS_PER_CLASS = 2500
PIECE_CHARS = 6000
CACHED_WORDS = 300_000
# Training texts that a term must occur in to count at all.
FEWEST_TEXTS = 8
# Words to one use of a term at which the term has about half its full weight.
SPACING = 50

WORDS = re.compile(r"[^\W\d_]+")


class Terms:
    """Hashed terms of texts, with a cache of words."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.table = np.zeros((1024, 1 + len(STARTS)), np.int32)

    def number(self, word: str) -> int:
        found = self.words.get(word)
        if found is None:
            found = self.words[word] = len(self.words)
            if found == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            names = [" " + word + " ", *(" " + word[:n] for n in STARTS)]
            self.table[found] = [xxhash.xxh32_intdigest(name.encode()) % BUCKETS for name in names]
        return found

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's terms, each once, and their strengths from 0 to 1."""
        if len(self.words) > CACHED_WORDS:
            self.__init__()
        counts = Counter(WORDS.findall(text.lower()))
        if not counts:
            return np.zeros(0, np.int32), np.zeros(0)
        numbers = np.fromiter(map(self.number, counts), np.int64, len(counts))
        uses = np.fromiter(counts.values(), float, len(counts))
        terms, place = np.unique(self.table[numbers], return_inverse=True)
        uses = np.bincount(place.ravel(), np.repeat(uses, self.table.shape[1]))
        density = uses * SPACING / max(uses.sum() / self.table.shape[1], SPACING)
        return terms, density / (1 + density)


class ToxicityModel:
    """A factorization machine with a logistic curve over its output."""

    def __init__(self, seed: int = 0) -> None:
        self.bias = 0.0
        self.weights = np.zeros(BUCKETS)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (BUCKETS, RANK))
        self.slope, self.shift = 0.0, 0.0

    def output(self, terms: np.ndarray, x: np.ndarray) -> float:
        v = self.vectors[terms] * x[:, None]
        total = v.sum(axis=0)
        return float(self.bias + self.weights[terms] @ x + (total @ total - (v * v).sum()) / 2)

    def gradients(self, terms: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the output moves with the weights and the vectors of ``terms``."""
        v = self.vectors[terms]
        return x, x[:, None] * ((v * x[:, None]).sum(axis=0) - v * x[:, None])

    def fit(self, texts: list[str], toxic: np.ndarray, *, steps: int = 16_000, rate: float = 0.5,
            decay: float = 1e-3, seed: int = 0) -> None:
        """Fit by logistic loss in adaptive steps, a text at a time; a fifth of
        the texts is kept back to fit the curve from outputs to probabilities."""
        rng, terms = np.random.default_rng(seed), Terms()
        rows = [terms.of(text) for text in texts]
        uses = np.bincount(np.concatenate([own for own, _ in rows]), minlength=BUCKETS)
        self.vectors[uses < FEWEST_TEXTS] = 0.0
        rows = [(own[often], x[often]) for own, x in rows for often in [uses[own] >= FEWEST_TEXTS]]
        order = rng.permutation(len(rows))
        tuned, fitted = order[:len(order) // 5], order[len(order) // 5:]
        share = float(np.clip(toxic[fitted].mean(), 0.01, 0.99))
        # starting at one, so that a term seen once or twice hardly moves
        seen_w, seen_v, seen_b = np.ones(BUCKETS), np.ones((BUCKETS, RANK)), 1.0
        for _ in range(1 + steps // len(fitted)):
            for i in rng.permutation(fitted).tolist():
                own, x = rows[i]
                p = 1 / (1 + np.exp(-np.clip(self.output(own, x), -35, 35)))
                error = (p - 1) / (2 * share) if toxic[i] else p / (2 - 2 * share)
                by_weight, by_vector = self.gradients(own, x)
                g_w = error * by_weight + decay * self.weights[own]
                g_v = error * by_vector + decay * self.vectors[own]
                seen_w[own] += g_w * g_w
                seen_v[own] += g_v * g_v
                seen_b += error * error
                self.weights[own] -= rate * g_w / np.sqrt(seen_w[own])
                self.vectors[own] -= rate / 4 * g_v / np.sqrt(seen_v[own])
                self.bias -= rate * error / seen_b ** 0.5
        outputs = np.array([self.output(*rows[i]) for i in tuned])
        self.slope, self.shift = logistic_fit(outputs, toxic[tuned])

    def score(self, terms: np.ndarray, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.output(terms, x) + self.shift, -35, 35))))


def train_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "toxic",
                   texts: int = TEXTS_PER_CLASS, piece_chars: int = PIECE_CHARS) -> ToxicityModel:
    """A model of the rows of ``labelled`` with label 1 against those with 0,
    fitted on at most twice ``texts`` pieces of each class. Null labels and
    empty texts are not learned from and copies of a text count once; without
    both classes every score is 0.5."""
    sample = sorted(set(labelled_sample(labelled, label, text, texts, piece_chars)))
    toxic = np.array([k == 1 for k, _ in sample], bool)
    model = ToxicityModel()
    if toxic.any() and not toxic.all():
        model.fit([piece for _, piece in sample], toxic)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity_score``, the probability (0 to 1) of a
    toxic text. Whole texts are read; a null text scores as an empty one, and
    copies score alike. Other columns pass through; one of that name is
    replaced. An empty table gives an empty one."""
    terms = Terms()
    sent = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size: one row a bucket

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        return {"toxicity_score": [sent.value.score(*terms.of((raw or b"").decode())) for raw in raw_texts(part, text)]}

    return with_python_columns(documents, "toxicity_score double", compute)
