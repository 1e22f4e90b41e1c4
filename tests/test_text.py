import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeflow.functions import decode_utf8, encode_utf8, has_prefix, space_words


def decode_all(spark, samples):
    df = spark.createDataFrame([(i, None if b is None else bytearray(b)) for i, b in enumerate(samples)],
                               "i int, b binary")
    rows = df.select("i", decode_utf8("b").alias("s")).orderBy("i").collect()
    return [r["s"] for r in rows]


def test_wire_records_decode(spark):
    samples = [b"aaa", b"\xc3\xa9", b"", None, b"a\xffb"]
    assert decode_all(spark, samples) == ["aaa", "é", "", None, "a�b"]


def test_decode_replaces_each_maximal_ill_formed_subsequence(spark):
    rng = random.Random(7)
    alphabet = [0x80, 0xBF, 0xC0, 0xC1, 0xC2, 0xDF, 0xE0, 0xE1, 0xED, 0xEF, 0xF0, 0xF4, 0xF5,
                0xFF, 0x61, 0xA0, 0x9F, 0x90, 0x8F]
    samples = [bytes(rng.choice(alphabet) for _ in range(rng.randrange(7))) for _ in range(3000)]
    samples += [bytes(rng.randrange(256) for _ in range(rng.randrange(9))) for _ in range(3000)]
    expected = [b.decode("utf-8", "replace") for b in samples]
    assert decode_all(spark, samples) == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_valid_text_round_trips(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(encode_utf8("t").alias("b")).select(decode_utf8("b").alias("t")).collect()
    assert [r["t"] for r in rows] == texts
    raw = df.select(encode_utf8("t").alias("b")).collect()
    assert [bytes(r["b"]) for r in raw] == [t.encode("utf-8") for t in texts]


def test_prefix_is_literal_and_anchored(spark):
    # key strings made up for the test
    cases = [("TO_FILTER_", True), ("TO_FILTER_a", True), ("to_filter_a", False),
             ("TOxFILTERy", False), (" TO_FILTER_a", False), ("", False), (None, None)]
    df = spark.createDataFrame(cases, "k string, expected boolean")
    got = df.select(has_prefix("k", "TO_FILTER_").alias("m"), "expected").collect()
    assert [r["m"] for r in got] == [r["expected"] for r in got]


def test_empty_and_null_prefixes(spark):
    df = spark.createDataFrame([("x",), ("",), (None,)], "v string")
    rows = df.select(has_prefix("v", "").alias("e"), has_prefix("v", None).alias("n")).collect()
    assert [r["e"] for r in rows] == [True, True, None]
    assert [r["n"] for r in rows] == [False, False, False]


def test_words_split_on_ascii_space_only(spark):
    values = ["BRANCH_1: a  b", "", "   ", "tab\there nbsp\u00a0x zw\u200by", None, " lead trail "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", space_words("v").alias("w")).orderBy("i").collect()
    expected = [None if v is None else [w for w in v.split(" ") if w] for v in values]
    assert [r["w"] for r in rows] == expected


def test_words_match_python_on_the_topic(spark):
    from tests.helpers import tables
    from routeflow.plans.routing import decoded_topic
    df = decoded_topic(spark, tables("odd")).select("value").filter(F.col("value").isNotNull())
    rows = df.select("value", space_words("value").alias("w")).collect()
    assert all(r["w"] == [w for w in r["value"].split(" ") if w] for r in rows)


def test_byte_prefix_test_equals_decoded_prefix_test(spark):
    from routeflow.functions import bytes_have_prefix
    rng = random.Random(11)
    pieces = [b"TO_FILTER_", b"BRANCH_1: ", b"\xc3\xa9", b"\xef\xbf\xbd", b"\xff", b"\xe2\x82", b"a", b" "]
    samples = [b"".join(rng.choice(pieces) for _ in range(rng.randrange(4))) for _ in range(800)] + [None]
    prefixes = ["TO_FILTER_", "BRANCH_1: ", "é", "éa", "�", "�a", "", "a�", "TO_"]
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in samples], "b binary")
    cols = []
    for i, p in enumerate(prefixes):
        cols.append(bytes_have_prefix("b", p).alias(f"raw{i}"))
        cols.append(has_prefix(decode_utf8("b"), p).alias(f"txt{i}"))
    for row in df.select(*cols).collect():
        assert all(row[f"raw{i}"] == row[f"txt{i}"] for i in range(len(prefixes)))
