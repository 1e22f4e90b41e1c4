"""Personal data in texts: e-mail addresses, IP addresses, card and phone
numbers.

Four strict formats are always reported. Beyond them, loose patterns propose
spans that may overlap, such as a phone number without its plus sign or an
address written with "(at)". Boosted trees judge a proposal by its format and
its surroundings; they learn from a sample of the corpus which proposals of
each kind meet the strict format, without seeing the marks that make it strict.
A proposal is reported where its probability reaches its kind's threshold,
calibrated on texts that the trees did not see.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.boosting import BoostedTrees
from routeflow.llm.frames import labelled_sample, passing_through, with_python_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Bounds of the training sample: texts, and characters of a text.
TEXTS = 4000
PIECE_CHARS = 4000
PRECISION = 0.95

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
AT = re.compile(r"@|[(\[]at[)\]]", re.IGNORECASE)

LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+"
                         r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)*+", re.IGNORECASE)
LOOSE_NUMBER = re.compile(r"(?<![A-Za-z0-9])[(+]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Each @ with the longest local part before it and a dotted domain after."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Spans of the four strict formats, by kind and start."""
    out = list(emails(text))
    if not DIGIT.search(text):
        return out
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                out.append(("ip", start, end))
            start = end + 1
    for run in GROUPED.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", run.start(), run.end()))
    for run in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, run[0])) <= 15:
            out.append(("phone", run.start(), run.end()))
    return out


def proposals(text: str) -> list[Span]:
    """Loosely matched spans; one stretch may be proposed as several kinds."""
    out = [("email", m.start(), m.end()) for m in LOOSE_EMAIL.finditer(text)] if AT.search(text) else []
    if DIGIT.search(text):
        for m in LOOSE_NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            out += [("phone", m.start(), m.end())] * (7 <= digits <= 15) + [("card", m.start(), m.end())] * (digits >= 12)
    return out


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings; neither the plus sign nor the check digit."""
    kind, start, end = span
    own = text[start:end].lstrip("+")
    groups = re.findall("[0-9]+", own)
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    return [KINDS.index(kind), len(own), sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), own.count("-"), own.count("("), own.count("."), own.count(" "),
            own.count("@"), sum(map(str.isalpha, own)), len(own.rpartition(".")[2]),
            before[-1:].isalnum(), after[:1].isalnum(), before[-1:] == " ", sum(map(str.isdigit, before)),
            sum(map(str.isdigit, after)), before.count("=") + before.count('"'),
            bool(re.search("tel|phone|fax|call|mail|card|ip", before, re.IGNORECASE))]


class Taken:
    """The places of a text that spans cover."""

    def __init__(self, text: str, spans: list[Span]):
        self.places = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.places[span[1]:span[2]] = b"\1" * (span[2] - span[1])

    def meets(self, span: Span) -> bool:
        return self.places.find(1, span[1], span[2]) >= 0


class SpanJudge:
    """Boosted trees over proposals, with a threshold for each kind."""

    def __init__(self) -> None:
        self.trees = BoostedTrees()
        self.least: dict[str, float] = {}

    def fit(self, texts: list[str], precision: float = PRECISION) -> None:
        rows, held, kinds = [], [], []
        for i, text in enumerate(texts):
            strict = strict_spans(text)
            for span in proposals(text):
                met = any(s[0] == span[0] and s[1] <= span[1] + 1 and span[2] - 1 <= s[2] for s in strict)
                rows.append([met, *features(text, span)])
                held.append(i % 4 == 0)
                kinds.append(span[0])
        if not rows:
            return
        table, held, kinds = np.array(rows, float), np.array(held), np.array(kinds)
        if held.all() or not held.any():
            return
        self.trees.fit(table[~held, 1:], table[~held, 0])
        p = self.trees.predict(table[:, 1:])
        for kind in KINDS:
            own = np.flatnonzero(held & (kinds == kind))
            own = own[np.argsort(-p[own], kind="stable")]
            right = np.cumsum(table[own, 0]) / np.arange(1, len(own) + 1)
            last = np.append(p[own][1:] < p[own][:-1], True)[:len(own)]  # ties are taken together
            good = np.flatnonzero((right >= precision) & last & (p[own] >= 0.5) & (np.arange(len(own)) >= 19))
            if len(good):
                self.least[kind] = float(p[own[good[-1]]])

    def find(self, text: str, strict: list[Span]) -> list[Span]:
        """Selected proposals clear of the strict spans and of each other."""
        if not self.least:
            return []
        taken = Taken(text, strict)
        open_spans = [s for s in proposals(text) if s[0] in self.least and not taken.meets(s)]
        if not open_spans:
            return []
        p = self.trees.predict(np.array([features(text, s) for s in open_spans], float))
        chosen: list[Span] = []
        for i in np.argsort(-p, kind="stable").tolist():
            if p[i] >= self.least[open_spans[i][0]] and not taken.meets(open_spans[i]):
                chosen.append(open_spans[i])
                taken.add(open_spans[i])
        return chosen


def train_judge(documents: DataFrame, *, text: str = "text", texts: int = TEXTS,
                piece_chars: int = PIECE_CHARS) -> SpanJudge:
    """A judge fitted on at most twice ``texts`` pieces of texts with a digit or @."""
    marked = documents.select(F.lit(1).alias("all"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = labelled_sample(marked, "all", "text", texts, piece_chars)
    judge = SpanJudge()
    judge.fit([piece for _, piece in sample])
    return judge


def find_personal_data(documents: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """``documents`` with the array ``personal_data`` of the spans in each whole text.

    A span has its ``kind``, ``start`` and ``end`` (exclusive) in code points,
    and ``strict``: whether it has the strict format of its kind. Spans are in
    the order of ``KINDS``, then by start. A null or empty text has none. Other
    columns pass through; one named ``personal_data`` is replaced.
    """

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        out = []
        for own in part.column(text).to_pylist():
            strict = strict_spans(own or "")
            spans = [(KINDS.index(k), s, e, True) for k, s, e in strict]
            spans += [(KINDS.index(k), s, e, False) for k, s, e in judge.find(own or "", strict)]
            out.append([{"kind": KINDS[k], "start": s, "end": e, "strict": b} for k, s, e, b in sorted(spans)])
        return {"personal_data": out}

    return with_python_columns(
        documents, "personal_data array<struct<kind:string,start:int,end:int,strict:boolean>>", compute)


def redact(documents: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in
    angle brackets; where spans overlap, one bracket names the first."""

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        out = []
        for own in part.column(text).to_pylist():
            if own:
                strict = strict_spans(own)
                pieces, free = [], 0
                for start, end, kind in sorted((s, e, k) for k, s, e in strict + judge.find(own, strict)):
                    if start >= free:
                        pieces += [own[free:start], f"<{kind}>"]
                    free = max(free, end)
                own = "".join([*pieces, own[free:]])
            out.append(own)
        return {"redacted_text": out}

    return passing_through(documents, ["redacted_text"], lambda rows: with_python_columns(
        rows, "redacted_text string", compute).withColumn(text, F.col("redacted_text")))
