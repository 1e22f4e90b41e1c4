"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node that is content or not. What it holds
gives it a potential of its own, and a parent-child potential ties it to the
element around it. Sum-product messages go up to the root and down again, and
leave each node with its exact marginal. Both potentials are learned from
pages whose elements are labelled by their own markup, such as ``article`` or
``nav``. Each of those pages is learned from a second time with its landmarks
renamed and some of its text repeated in other places, so that the model does
not settle on the habits of one template.
"""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import labelled_sample, with_python_columns

# Bounds of the training sample: pages, and characters of a page.
PAGES = 300
PAGE_CHARS = 50_000

TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"?|'[^']*+'?)*+)>?)", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z][a-z]*")
SPACE = re.compile(r"\s+")
LANDMARK = re.compile(r"<(/?)(?:article|main)\b", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q "
             "ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements whose content is raw text, and those that never hold text to read.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNREAD = RAW | set("head noscript template select option button svg math object canvas audio video datalist".split())
# An open element of the first name ends where one of the others starts.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}

CONTENT_WORDS = set("article main content post story entry".split())
OTHER_WORDS = set("nav navigation navbar menu header masthead banner footer aside sidebar complementary contentinfo ad ads "
                  "advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent notice "
                  "alert popup modal newsletter subscribe signup login form search comment comments reply replies respond "
                  "disqus share sharing social related recommended breadcrumb breadcrumbs pagination pager toolbar "
                  "widget copyright legal toc tags".split())
FEATURES = 1 << 11


class Node:
    __slots__ = ("name", "words", "parent", "chars", "linked", "commas", "unread", "depth")

    def __init__(self, name: str, words: frozenset[str], parent: int, unread: bool, depth: int):
        self.name, self.words, self.parent, self.unread, self.depth = name, words, parent, unread, depth
        self.chars = self.linked = self.commas = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and (node, text) blocks."""
    nodes = [Node("html", frozenset(), -1, False, 0)]
    blocks: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int]] = [("html", 0)]  # with the block element that the tag makes or lies in
    opened = Counter(["html"])  # by name, so that an end tag without a start costs nothing
    links, pieces, at = 0, [], 0

    def flush() -> None:
        if pieces:
            text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
            pieces.clear()
            if text:
                node = open_tags[-1][1]
                blocks.append((node, text))
                nodes[node].chars += len(text)
                nodes[node].commas += text.count(",") + text.count(".")

    def close(depth: int) -> None:
        nonlocal links
        for name, _ in open_tags[depth:]:
            links -= name == "a"
            opened[name] -= 1
        if any(name not in INLINE for name, _ in open_tags[depth:]):
            flush()
        del open_tags[depth:]

    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        if start > at:
            pieces.append(page[at:start])
            if links:
                nodes[open_tags[-1][1]].linked += start - at
        if start == len(page):
            break
        tag = TAG.match(page, start)
        if not tag:
            pieces.append("<")
            at = start + 1
            continue
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if not opened[name]:
                continue
            depth = len(open_tags) - 1
            while depth > 0 and open_tags[depth][0] != name:
                depth -= 1
            if depth:
                close(depth)
            continue
        if name in ("br", "hr"):
            flush()
        if name in VOID or name == "html":
            continue
        if name in INLINE:
            links += name == "a"
            opened[name] += 1
            open_tags.append((name, open_tags[-1][1]))
            continue
        flush()
        for depth in range(len(open_tags) - 1, 0, -1):
            other = open_tags[depth][0]
            if other == "p" or name in ENDS_BEFORE.get(other, ()):
                close(depth)
                break
            if other not in INLINE:
                break
        parent = open_tags[-1][1]
        words = frozenset(w.lower() for m in NAMES.finditer(tag[3]) for w in WORD.findall(m[1] or m[2] or m[3] or ""))
        nodes.append(Node(name, words, parent, nodes[parent].unread or name in UNREAD, nodes[parent].depth + 1))
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        opened[name] += 1
        open_tags.append((name, len(nodes) - 1))
    flush()
    return nodes, blocks


def evidence(node: Node) -> list[int]:
    """Numbers of the features that a node has."""
    own = {node.name, *node.words}
    linked = int(4 * node.linked / (node.chars + 1)) if node.chars else 9
    marks = [f"tag {node.name}", f"chars {node.chars.bit_length()}", f"links {min(linked, 9)}",
             f"marks {min(node.commas, 4)}", "any"]
    marks += ["content word"] * bool(own & CONTENT_WORDS) + ["other word"] * bool(own & OTHER_WORDS)
    return [zlib.crc32(m.encode()) % FEATURES for m in marks]


def labels_of(nodes: list[Node]) -> list[int | None]:
    """1 for content, 0 for anything else, None where the markup does not say."""
    out: list[int | None] = []
    for node in nodes:
        own = {node.name, *node.words}
        around = out[node.parent] if node.parent >= 0 else None
        if node.unread or own & OTHER_WORDS:
            out.append(0)
        elif around is None and own & CONTENT_WORDS:
            out.append(1)
        else:
            out.append(around)
    return out


def varied(page: str, rng: random.Random) -> str:
    """The page with its landmarks as classes, and paragraphs of its own text in
    places that hold no content."""
    nodes, blocks = parse(page)
    page = LANDMARK.sub(lambda m: "</div" if m[1] else f"<div class={rng.choice(sorted(CONTENT_WORDS))}", page)
    text = html.escape(rng.choice(blocks)[1][:400]) if blocks else ""
    rich = (f"<h2>{text[:30]}</h2><ul><li>{text[:60]}</li><li>{text[60:90]}</li></ul><div><p>{text}</p></div>"
            f"<table><tr><td>{text[:20]}</td></tr></table><blockquote>{text[:200]}</blockquote><pre>{text[:90]}</pre>")
    for end in ("</div", "</body"):
        head = rng.choice(("h1", "h2", "h3"))
        extra = f"<div class={rng.choice(sorted(OTHER_WORDS))}><{head}>{text[:20]}</{head}><p>{text}</p><div><p>{text}</p></div></div>"
        at = page.rfind(end)
        page = page[:at] + rich + extra + page[at:] if at >= 0 else page + extra
        rich = ""
    return page


class ContentModel:
    def __init__(self) -> None:
        """Without training, content words and text speak for a node."""
        self.weights = np.zeros(FEATURES)
        self.weights[zlib.crc32(b"content word") % FEATURES] = 2
        self.weights[zlib.crc32(b"other word") % FEATURES] = -4
        self.tie = [[3.0, 0.3], [0.3, 3.0]]  # by label of parent and child

    def fit(self, pages: list[str], steps: int = 20) -> None:
        rows, target, pairs = [], [], np.ones((2, 2))
        rng = random.Random(0)
        for page in [*pages, *(varied(own, rng) for own in pages)]:
            nodes, _ = parse(page)
            labels = labels_of(nodes)
            for node, label in zip(nodes, labels, strict=True):
                if label is None or node.unread:
                    continue
                rows.append(evidence(node))
                target.append(label)
                if node.parent >= 0:  # what lies around the content is not content itself
                    pairs[labels[node.parent] or 0, label] += 1
        kinds = Counter((tuple(sorted(set(own))), label) for own, label in zip(rows, target, strict=True))
        if len(set(target)) < 2:
            return
        y, count = np.array([label for _, label in kinds], float), np.array(list(kinds.values()), float)
        x = np.zeros((len(kinds), FEATURES))
        for i, (own, _) in enumerate(kinds):
            x[i, own] = 1
        used = np.flatnonzero(x.any(0))
        x, weights = x[:, used], np.zeros(len(used))
        for _ in range(steps):  # Newton steps towards the penalised logistic fit
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (count * (p - y)) + weights
            curve = x.T @ (x * (count * p * (1 - p))[:, None]) + np.eye(len(used))
            weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
        self.weights[used] = weights
        share = pairs / pairs.sum()
        self.tie = (share / (share.sum(1, keepdims=True) * share.sum(0, keepdims=True))).clip(0.02, 50).tolist()

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability that each node is content, given the whole page."""
        (t00, t01), (t10, t11) = self.tie
        weights = self.weights
        up0, up1 = [1.0] * len(nodes), [1.0] * len(nodes)  # own potential times the children's messages
        for i, node in enumerate(nodes):
            odds = math.exp(max(-12.0, min(12.0, float(sum(weights[j] for j in evidence(node))))))
            up0[i], up1[i] = 1 / (1 + odds), odds / (1 + odds)
        sent: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            p = nodes[i].parent
            a, b = t00 * up0[i] + t01 * up1[i], t10 * up0[i] + t11 * up1[i]
            sent[i] = a, b = a / (a + b), b / (a + b)
            a, b = up0[p] * a, up1[p] * b
            up0[p], up1[p] = a / (a + b), b / (a + b)
        out = [up1[0]]
        for i in range(1, len(nodes)):
            p = nodes[i].parent
            a, b = (1 - out[p]) / sent[i][0], out[p] / sent[i][1]  # the parent's belief without this child
            a, b = a / (a + b), b / (a + b)
            low, high = up0[i] * (a * t00 + b * t10), up1[i] * (a * t01 + b * t11)
            out.append(high / (low + high))
        return out

    def text(self, page: str | None) -> str:
        if not page:
            return ""
        nodes, blocks = parse(page)
        content = self.marginals(nodes)
        return "\n".join(text for node, text in blocks if content[node] >= 0.5 and not nodes[node].unread)


def train_content_model(pages: DataFrame, *, page: str = "html", count: int = PAGES,
                        page_chars: int = PAGE_CHARS) -> ContentModel:
    """A model fitted on at most twice ``count`` pages of at most ``page_chars``
    characters; pages without telling markup leave the starting weights."""
    short = pages.select(F.lit(1).alias("all"), F.col(page).alias("html")).where(F.length("html") <= page_chars)
    model = ContentModel()
    model.fit([own for _, own in labelled_sample(short, "all", "html", count, page_chars)])
    return model


def extract_text(pages: DataFrame, model: ContentModel, page: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the content blocks of the whole page in
    page order, one on each line, with character references decoded and white
    space within a block as single spaces. A null or empty page, or one without
    content, has an empty text. Other columns pass through; one named
    ``main_text`` is replaced."""

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        return {"main_text": [model.text(own) for own in part.column(page).to_pylist()]}

    return with_python_columns(pages, "main_text string", compute)
