"""Language, quality, personal data and page text on rows made up for the tests."""

import re
import time

import pytest

from routeflow.llm.language import ByteTagger, identify_language, keep_identified, segments_of, train_tagger
from routeflow.llm.page_text import ContentModel, extract_text, train_content_model
from routeflow.llm.personal_data import SpanJudge, find_personal_data, luhn, redact, strict_spans, train_judge
from routeflow.llm.quality import QualityModel, score_quality, train_quality
from tests.helpers import tables

ODD_TEXTS = [(1, None), (2, ""), (3, " \n"), (4, "12 34 !?"), (5, "é"), (6, "word " * 40_000), (None, "hello there"),
             (1, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")


def odd(spark, name):
    return spark.createDataFrame([(*r, "own") for r in ODD_TEXTS], f"doc_id long, text string, {name} string")


def test_language_of_held_out_documents(spark, documents):
    tagger = train_tagger(documents.where("doc_id % 5 != 0"))
    told = identify_language(documents.where("doc_id % 5 = 0 and n_chars > 60"), tagger).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in told) >= 0.97 * len(told)
    rows = identify_language(odd(spark, "lang_pred"), tagger).collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 3 + [True]
    kept = keep_identified(odd(spark, "lang_pred"), tagger, least_score=0.0)
    assert [(r.doc_id, r.lang_pred) for r in kept.collect()] == [(5, "own"), (6, "own"), (None, "own")]
    assert train_tagger(documents.limit(0)).languages == []
    assert {r.lang_pred for r in identify_language(odd(spark, "x"), ByteTagger([])).collect()} == {"und"}


def test_segments_count_every_byte_once():
    for n in (1, 63, 64, 65, 128, 1000):
        assert segments_of(b"a" * n)[1].sum() == n


def test_quality_of_held_out_documents(spark, documents):
    labels = spark.read.parquet(f"{tables('sf0.01')}/labels.parquet")
    rows = documents.join(labels, "doc_id")
    model = train_quality(rows.where("doc_id % 5 != 0"))
    told = score_quality(rows.where("doc_id % 5 = 0"), model).select("quality", "quality_score").collect()
    assert sum((r.quality_score >= 0.3) == (r.quality == 1) for r in told) >= 0.93 * len(told)
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd(spark, "quality_score"), model).collect())
    assert QualityModel().score(b"x") == train_quality(rows.limit(0)).score(b"x") == 0.5


def slow_spans(text):
    def found(kind, pattern, good):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if good(re.sub("[^0-9.]", "", m[0]))]

    return [*found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d: True),
            *found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d: all(int(p) <= 255 for p in d.split("."))),
            *found("card", r"[0-9]([\x20-]?[0-9])+", lambda d: 13 <= len(d) <= 19 and luhn(d)),
            *found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda d: 9 <= len(d.replace(".", "")) <= 15)]


def test_strict_spans_match_plain_patterns(spark, documents):
    made_up = ["a@b.c@d.e.f", "@x.y", "a@b", "1.2.3.4.5.6.7.8", "1.2.3.256", "4111 1111-1111 1111", "+1 (234) 555-0100-",
               "é+12345678901234567", "00000.1.1.1", "a..b@c-.d.", "1" * 5000, "a" * 5000 + "@" * 50]
    texts = [r.text for r in documents.collect()] + made_up
    assert all(strict_spans(t) == slow_spans(t) for t in texts)


def test_personal_data_columns_and_redaction(spark, documents):
    judge = train_judge(documents)
    rows = [(1, "mail me@example.com now, é 10.0.0.1"), (2, None), (3, ""), (None, "+1 (234) 555-0100"), (3, "")]  # made up
    frame = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, redacted_text string")
    found = [[tuple(s) for s in r.personal_data] for r in find_personal_data(frame, judge).collect()]
    assert found == [[("email", 5, 19, True), ("ip", 27, 35, True)], [], [], [("phone", 0, 17, True)], []]
    clean = redact(frame, judge).collect()
    assert [r.text for r in clean] == ["mail <email> now, é <ip>", None, "", "<phone>", ""]
    assert {r.redacted_text for r in clean} == {"own"}
    assert SpanJudge().find("1234567890", []) == []


def test_judge_adds_phone_numbers_without_a_plus():
    texts = [f"words and then +1 ({200 + i % 700}) 555-{1000 + i} more text {i * 7919} x{i}" for i in range(800)]  # made up
    judge = SpanJudge()
    judge.fit(texts)
    assert judge.find("words and then 1 (345) 555-1234 more text", []) == [("phone", 15, 31)]


PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Menu</a></nav>
<div class="cookie-notice">Accept, please.</div><article><h1>Title &amp; more</h1><p>First  one,<b> bold</b>.<p>Second &lt;one&gt;.
<aside>Read also this.</aside><ul><li>item</ul></article><div id="comments"><p>I liked it, a lot.</p></div><form>Send</form>
<footer>&copy; us</footer>"""  # made up


def test_long_broken_pages_and_crowded_texts_take_linear_time(spark, documents):
    """Twice the made-up input takes about twice the time, not four times."""
    judge = train_judge(documents)
    judge.least = dict.fromkeys(judge.least or ["phone"], 0.5)
    spans = lambda n: judge.find(text := "a@example.com 10.0.0.1 1 234 555 0100, " * n, strict_spans(text))
    page = lambda n: ContentModel().text("<div><i>" * n + "x" + "</b></p>" * n)
    for work in (spans, page):
        took = []
        for n in (4_000, 16_000):
            start = time.process_time()
            work(n)
            took.append(time.process_time() - start)
        assert took[1] < 9 * took[0] + 0.5


def test_main_text_of_pages(spark):
    pages = spark.read.parquet(f"{tables('sf0.01')}/pages.parquet")
    model = train_content_model(pages)
    assert model.text(PAGE) == "Title & more\nFirst one, bold.\nSecond <one>.\nitem"
    rows = [(1, None), (2, ""), (3, "a < b"), (4, "<div>" * 3000 + "<!-- "), (None, PAGE)]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, html string, main_text string")
    assert [r.main_text for r in extract_text(frame, model).collect()][:2] == ["", ""]
    for r in extract_text(pages, model).select("html", "main_text").collect():
        article = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        assert r.main_text.count("\n") + 1 == len([p for p in re.split("</?(?:h1|p|br|b)>", article) if p.strip()])
    assert ContentModel().text("<article>x</article>") == "x"
    assert train_content_model(pages.limit(0)).text(None) == ""
