"""Language identification with a bidirectional gated recurrent network.

The network reads the UTF-8 bytes of a text in segments, forwards and
backwards, and gives every position a distribution over the languages; a
document's distribution is the mean over all its positions. It is trained in
numpy by backpropagation through time on a bounded sample of labelled pieces.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import labelled_sample, passing_through, raw_texts, with_python_columns

UNDETERMINED = "und"
SEGMENT = 64
ASCII_LETTER = re.compile(rb"[A-Za-z]")

# Bounds of the training sample: pieces of each language, characters of a piece.
PIECES_PER_LANGUAGE = 500
PIECE_CHARS = 320


def has_letter(raw: bytes | None) -> bool:
    if not raw:
        return False
    return bool(ASCII_LETTER.search(raw)) or (not raw.isascii() and any(
        c.isalpha() for c in raw.decode("utf-8", "ignore")))


def segments_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Segments that cover every byte, and how many last positions of each are
    new. The last segment reaches back into the text; a short text is padded
    with spaces in front."""
    data = np.frombuffer(raw.rjust(SEGMENT), np.uint8)
    full = len(data) // SEGMENT
    parts = data[:full * SEGMENT].reshape(full, SEGMENT)
    new = np.full(full, SEGMENT)
    if rest := len(data) % SEGMENT:
        parts = np.concatenate([parts, data[None, -SEGMENT:]])
        new = np.append(new, rest)
    elif len(raw) < SEGMENT:
        new[0] = len(raw)
    return parts, new


class ByteTagger:
    """One gated recurrent layer in each direction (axis 0 of the weights).

    Arrays hold features before segments, so that each step works on long
    contiguous rows.
    """

    def __init__(self, languages: list[str], hidden: int = 6, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {
            "table": rng.normal(0, 0.3, (2, 3 * hidden, 256)),
            "inner": rng.normal(0, hidden ** -0.5, (2, 3 * hidden, hidden)),
            "out": rng.normal(0, hidden ** -0.5, (2, len(languages), hidden)),
            "bias": np.zeros((len(languages), 1)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def states(self, parts: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Hidden states by step and direction; the second direction's steps
        run from the end of the segment."""
        h, n = self.hidden, len(parts)
        # a sigmoid is the tanh of half its argument, scaled
        half = np.where(np.arange(3 * h) < 2 * h, 0.5, 1).astype(np.float32)[:, None]
        table, inner = self.weights["table"] * half, self.weights["inner"] * half
        steps = np.ascontiguousarray(parts.T).astype(np.intp)
        out = np.empty((SEGMENT, 2, h, n), np.float32)
        state, seen = np.zeros((2, h, n), np.float32), np.empty((2, 3 * h, n), np.float32)
        for t in range(SEGMENT):
            np.take(table[0], steps[t], axis=1, out=seen[0], mode="clip")
            np.take(table[1], steps[-1 - t], axis=1, out=seen[1], mode="clip")
            passed = inner @ state
            gates = passed[:, :2 * h]
            gates += seen[:, :2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:, :h], gates[:, h:]
            new = reset * passed[:, 2 * h:]
            new += seen[:, 2 * h:]
            np.tanh(new, out=new)
            if tape is not None:
                tape.append((state, keep, reset, new, passed[:, 2 * h:]))
            np.subtract(state, new, out=out[t])
            out[t] *= keep
            out[t] += new
            state = out[t]
        return out

    def positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities by position, language and segment."""
        scores = self.weights["out"][0] @ states[:, 0]
        scores += (self.weights["out"][1] @ states[:, 1])[::-1]
        scores += self.weights["bias"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, parts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        h, n, w = self.hidden, len(parts), self.weights
        tape: list = []
        states = self.states(parts, tape)
        error = self.positions(states)
        error[:, labels, np.arange(n)] -= 1
        error /= SEGMENT * n
        both = np.stack([error, error[::-1]], 1)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = (both @ states.transpose(0, 1, 3, 2)).sum(0)
        grads["bias"] = error.sum((0, 2))[:, None]
        pull = w["out"].transpose(0, 2, 1) @ both
        back = np.zeros((2, h, n), np.float32)
        seen = np.empty((2, SEGMENT, n, 3 * h), np.float32)
        for t in range(SEGMENT - 1, -1, -1):
            state, keep, reset, new, passed = tape[t]
            back = back + pull[t]
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (state - new) * keep * (1 - keep)
            d_reset = d_new * passed * reset * (1 - reset)
            d_passed = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            seen[0, t] = np.concatenate([d_keep[0], d_reset[0], d_new[0]]).T
            seen[1, -1 - t] = np.concatenate([d_keep[1], d_reset[1], d_new[1]]).T
            grads["inner"] += d_passed @ state.transpose(0, 2, 1)
            back = back * keep + w["inner"].transpose(0, 2, 1) @ d_passed
        order = np.argsort(parts.T.ravel(), kind="stable")
        read, first = np.unique(parts.T.ravel()[order], return_index=True)
        for d in (0, 1):
            grads["table"][d][:, read] = np.add.reduceat(seen[d].reshape(-1, 3 * h)[order], first, axis=0).T
        return grads

    def train(self, parts: np.ndarray, labels: np.ndarray, steps: int = 200, batch: int = 192,
              rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches with every language equally frequent."""
        rng = np.random.default_rng(seed)
        share = 1 / np.bincount(labels, minlength=len(self.languages))[labels]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.choice(len(parts), batch, p=share / share.sum())
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(parts[chosen], labels[chosen]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (now * (mean[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def pooled(self, texts: list[bytes], rows: int = 1024) -> np.ndarray:
        """Mean distribution over all positions of each (not empty) text."""
        cut = [segments_of(raw) for raw in texts]
        owner = np.repeat(np.arange(len(texts)), [len(new) for _, new in cut])
        total = np.zeros((len(texts), len(self.languages)))
        parts, new = np.concatenate([c[0] for c in cut]), np.concatenate([c[1] for c in cut])
        for i in range(0, len(parts), rows):
            found, fresh = self.positions(self.states(parts[i:i + rows])), new[i:i + rows]
            partial = np.flatnonzero(fresh < SEGMENT)
            for j in partial.tolist():
                found[:SEGMENT - fresh[j], :, j] = 0
            np.add.at(total, owner[i:i + rows], found.sum(0).T)
        return total / np.maximum(1, [len(t) for t in texts])[:, None]


def train_tagger(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                 pieces: int = PIECES_PER_LANGUAGE, piece_chars: int = PIECE_CHARS) -> ByteTagger:
    """A tagger of the languages in ``labelled``, fitted on at most twice
    ``pieces`` pieces of ``piece_chars`` characters of each language."""
    sample = [(k, piece.encode()) for k, piece in labelled_sample(labelled, lang, text, pieces, piece_chars)]
    sample = [(k, piece) for k, piece in sample if has_letter(piece)]
    tagger = ByteTagger(sorted({k for k, _ in sample}))
    if len(tagger.languages) > 1:
        cut = [(tagger.languages.index(k), segments_of(piece)[0]) for k, piece in sample]
        tagger.train(np.concatenate([parts for _, parts in cut]),
                     np.concatenate([np.full(len(parts), k) for k, parts in cut]))
    return tagger


def identify_language(documents: DataFrame, tagger: ByteTagger, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if no language was learned. Equal scores go
    to the first language by name. Other columns pass through; columns with
    the two names are replaced.
    """

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        texts = raw_texts(part, text)
        read = [i for i, raw in enumerate(texts) if tagger.languages and has_letter(raw)]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if read:
            found = tagger.pooled([texts[i] for i in read])
            best = found.argmax(1)
            for i, k, p in zip(read, best.tolist(), found.max(1).tolist(), strict=True):
                names[i], scores[i] = tagger.languages[k], min(1.0, p)
        return {"lang_pred": names, "lang_score": scores}

    return with_python_columns(documents, "lang_pred string, lang_score double", compute)


def keep_identified(documents: DataFrame, tagger: ByteTagger, *, text: str = "text",
                    least_score: float = 0.3) -> DataFrame:
    """``documents`` without those whose language cannot be told: no letter, or
    a best language below ``least_score``."""
    def told(rows: DataFrame) -> DataFrame:
        return identify_language(rows, tagger, text).where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least_score))

    return passing_through(documents, ["lang_pred", "lang_score"], told)
