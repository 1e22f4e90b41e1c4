import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routeflow.operators import (
    branch_by_value,
    filter_and_branch,
    filter_by_key,
    tag_keys,
    tag_values,
    with_outcome,
)

SCHEMA = "seq bigint, key string, value string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ordered(df, cols=("seq", "key", "value")):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_filter_by_key_drops_tagged_keys(spark):
    df = frame(spark, [(0, "aaa", "Message 1"), (1, "bbb", "Message 2"), (2, "TO_FILTER_ccc", "Message 3")])
    assert ordered(filter_by_key(df)) == [(0, "aaa", "Message 1"), (1, "bbb", "Message 2")]


def test_branch_by_value_keeps_order_and_prefixes(spark):
    df = frame(spark, [(0, "aaa", "BRANCH_1: Message 1"), (1, "bbb", "BRANCH_2: Message 2"),
                       (2, "ccc", "BRANCH_1: Message 3")])
    out = branch_by_value(df)
    assert ordered(out.filter("route = 'branch1'")) == [(0, "aaa", "BRANCH_1: Message 1"),
                                                       (2, "ccc", "BRANCH_1: Message 3")]
    assert ordered(out.filter("route = 'branch2'")) == [(1, "bbb", "BRANCH_2: Message 2")]


def test_tagging_cycle_through_both_stages(spark):
    df = spark.range(6).select(F.col("id").alias("seq"), F.lit("k").alias("key"), F.lit("v").alias("value"))
    tagged = df.transform(tag_keys).transform(tag_values)
    assert ordered(tagged) == [
        (0, "k", "BRANCH_2: v"), (1, "TO_FILTER_k", "BRANCH_2: v"), (2, "k", "BRANCH_1: v"),
        (3, "k", "BRANCH_2: v"), (4, "TO_FILTER_k", "BRANCH_2: v"), (5, "k", "BRANCH_1: v")]
    routed = filter_and_branch(tagged)
    assert ordered(routed, ("seq", "route")) == [(0, "branch2"), (2, "branch1"), (3, "branch2"),
                                                (5, "branch1")]


EDGE = [
    (0, "TO_FILTER_", "BRANCH_1: x", "dropped"),
    (1, "to_filter_a", "BRANCH_1: x", "branch1"),
    (2, "TOxFILTERy", "BRANCH_2: x", "branch2"),
    (3, " TO_FILTER_a", "BRANCH_2: x", "branch2"),
    (4, "", "BRANCH_1: ", "branch1"),
    (5, "a", "BRANCH_1:x", "unmatched"),
    (6, "a", "branch_1: x", "unmatched"),
    (7, "a", "BRANCHx1: x", "unmatched"),
    (8, "a", "", "unmatched"),
    (9, "a", "BRANCH_2: BRANCH_1: x", "branch2"),
    (10, "ключ", "BRANCH_1: é", "branch1"),
    (11, "ключ", "BRANCH_1: é", "branch1"),
    (12, None, "BRANCH_1: x", "null_key"),
    (13, "a", None, "null_value"),
    (14, "TO_FILTER_a", None, "dropped"),
]


def test_edge_records_outcomes(spark):
    df = frame(spark, [r[:3] for r in EDGE])
    got = ordered(with_outcome(df), ("seq", "outcome"))
    assert got == [(r[0], r[3]) for r in EDGE]


def test_edge_records_pipeline(spark):
    df = frame(spark, [r[:3] for r in EDGE])
    got = ordered(filter_and_branch(df), ("seq", "route"))
    assert got == [(r[0], r[3]) for r in EDGE if r[3] in ("branch1", "branch2")]


def test_outcomes_partition_the_input(spark):
    df = frame(spark, [r[:3] for r in EDGE])
    counts = dict(with_outcome(df).groupBy("outcome").count().collect())
    assert sum(counts.values()) == len(EDGE)
    routed = {r["seq"] for r in filter_and_branch(df).collect()}
    assert routed == {r["seq"] for r in with_outcome(df).filter("outcome like 'branch%'").collect()}


def test_filter_is_idempotent_and_partition_independent(spark):
    df = frame(spark, [r[:3] for r in EDGE])
    once = ordered(filter_by_key(df))
    assert ordered(filter_by_key(filter_by_key(df))) == once
    assert ordered(filter_by_key(df.repartition(5))) == once
    assert ordered(filter_and_branch(df.repartition(3)), ("seq", "route")) == \
        ordered(filter_and_branch(df), ("seq", "route"))


def test_error_mode_fails_on_null_key(spark):
    df = frame(spark, [(0, "a", "BRANCH_1: x"), (1, None, "BRANCH_1: x")])
    with pytest.raises(PySparkException, match="null key at the filter stage"):
        filter_by_key(df, on_null="error").collect()


def test_error_mode_fails_on_null_value_that_reaches_the_branch(spark):
    df = frame(spark, [(0, "a", "BRANCH_1: x"), (1, "a", None)])
    with pytest.raises(PySparkException, match="null value at the branch stage"):
        filter_and_branch(df, on_null="error").collect()


def test_error_mode_ignores_null_value_behind_tagged_key(spark):
    df = frame(spark, [(0, "a", "BRANCH_1: x"), (14, "TO_FILTER_a", None)])
    assert ordered(filter_and_branch(df, on_null="error"), ("seq", "route")) == [(0, "branch1")]


def test_guard_survives_column_pruning(spark):
    df = frame(spark, [(0, "a", "BRANCH_1: x"), (1, None, "BRANCH_1: x")])
    with pytest.raises(PySparkException):
        filter_by_key(df, on_null="error").select("seq").collect()
    with pytest.raises(PySparkException):
        filter_by_key(df, on_null="error").count()


def test_unknown_null_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        filter_by_key(frame(spark, []), on_null="skip")


def test_custom_routes_first_match_wins(spark):
    df = frame(spark, [(0, "k", "AB x"), (1, "k", "A y"), (2, "k", "B z")])
    out = branch_by_value(df, routes=[("wide", "A"), ("narrow", "AB")])
    assert ordered(out, ("seq", "route")) == [(0, "wide"), (1, "wide")]


def model_outcome(key: bytes | None, value: bytes | None) -> str:
    """The two stages' rules written out in plain Python."""
    if key is None:
        return "null_key"
    if key.decode("utf-8", "replace").startswith("TO_FILTER_"):
        return "dropped"
    if value is None:
        return "null_value"
    text = value.decode("utf-8", "replace")
    for route, prefix in (("branch1", "BRANCH_1: "), ("branch2", "BRANCH_2: ")):
        if text.startswith(prefix):
            return route
    return "unmatched"


def test_outcomes_and_routing_on_bytes_match_a_plain_model(spark):
    import random
    from routeflow.operators import route_encoded_records
    rng = random.Random(5)
    # byte pieces made up for the test, including ill-formed UTF-8
    pieces = [b"TO_FILTER_", b"BRANCH_1: ", b"BRANCH_2: ", b"BRANCH_", b"to_filter_", b" ", b"\xff",
              b"\xc3", b"\xc3\xa9", b"\xef\xbc\xa2", b"x", b":", b"_"]
    def draw():
        return None if rng.random() < 0.05 else b"".join(rng.choice(pieces) for _ in range(rng.randrange(4)))
    rows = [(i, draw(), draw()) for i in range(2000)]
    df = spark.createDataFrame([(i, None if k is None else bytearray(k), None if v is None else bytearray(v))
                                for i, k, v in rows], "seq bigint, key binary, value binary")
    got = dict(tuple(r) for r in with_outcome(df, encoded=True).select("seq", "outcome").collect())
    assert got == {i: model_outcome(k, v) for i, k, v in rows}
    routed = {r["seq"]: (r["route"], r["key"], r["value"]) for r in route_encoded_records(df).collect()}
    assert routed == {i: (model_outcome(k, v), k.decode("utf-8", "replace"), v.decode("utf-8", "replace"))
                      for i, k, v in rows if model_outcome(k, v) in ("branch1", "branch2")}
