import random

import pytest

from routeflow.operators import number_in_order, route_by_rules, rule_coverage

RULES = "rule_set string, rule_order int, route string, prefix string, sink string, active boolean"
RECORDS = "rid bigint, value string"

RULE_ROWS = [
    ("default", 1, "branch1", "BRANCH_1: ", "b1", True),
    ("default", 2, "branch2", "BRANCH_2: ", "b2", True),
    ("wide", 1, "branch1", "BRANCH_1: ", "b1", True),
    ("wide", 2, "any", "BRANCH_", "any", True),
    ("wide", 3, "branch2", "BRANCH_2: ", "b2", True),
    ("wide", 4, "branch3", "BRANCH_3: ", "b3", False),
    ("catchall", 1, "branch2", "BRANCH_2: ", "b2", True),
    ("catchall", 3, "rest", "", "rest", True),
    ("catchall", 4, "never", None, "unused", True),
    ("tied", 1, "b_any", "BRANCH_", "any", True),
    ("tied", 1, "a_two", "BRANCH_2: ", "b2", True),
    ("tied", 2, "z_one", "BRANCH_1: ", "b1", True),
]

VALUES = ["BRANCH_1: x", "BRANCH_2: y", "BRANCH_3: z", "BRANCH_", "", "branch_1: x", "BRANCH_2:",
          "é BRANCH_1: ", None, "BRANCH_2: BRANCH_1: ", "BRANCH_1: x"]


def brute_force(values, rules):
    sets = {}
    for r in rules:
        if r[5] and r[3] is not None:
            sets.setdefault(r[0], []).append(r)
    out = []
    for rid, v in enumerate(values):
        if v is None:
            continue
        for name, rs in sets.items():
            for r in sorted(rs, key=lambda r: (r[1], r[2].encode())):
                if v.startswith(r[3]):
                    out.append((name, r[2], r[4], rid, v))
                    break
    return sorted(out)


def test_coverage_agrees_with_trying_every_rule(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("ab") for _ in range(rng.randint(0, n)))
    values = [rng.choice([None, text(5)]) for _ in range(200)]
    rules = [(s, rng.randint(1, 4), f"r{i}", rng.choice([None, text(3), text(3), text(3)]), "x", rng.random() < 0.8)
             for s in "pqr" for i in range(12)]
    won = brute_force(values, rules)
    expected = []
    for rule in rules:
        if rule[5]:
            earlier = [r for r in rules if r[0] == rule[0] and r[5] and (r[1], r[2]) < (rule[1], rule[2])
                       and None not in (r[3], rule[3]) and rule[3].startswith(r[3])]
            matched = sum(v is not None and rule[3] is not None and v.startswith(rule[3]) for v in values)
            expected.append((rule[0], rule[2], matched, sum(w[:2] == (rule[0], rule[2]) for w in won),
                             min(earlier, key=lambda r: r[1:3])[2] if earlier else None))
    found = rule_coverage(spark.createDataFrame(list(enumerate(values)), RECORDS), spark.createDataFrame(rules, RULES))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def run(df):
    return sorted(tuple(r) for r in df.select("rule_set", "route", "sink", "rid", "value").collect())


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_rules_agree_with_brute_force(spark, broadcast_bytes):
    records = spark.createDataFrame(list(enumerate(VALUES)), RECORDS)
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    expected = brute_force(VALUES, RULE_ROWS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        assert run(route_by_rules(records, rules)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rules_for_chosen_sets_only(spark):
    records = spark.createDataFrame(list(enumerate(VALUES)), RECORDS)
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    got = run(route_by_rules(records, rules, rule_sets=["default"]))
    assert got == [r for r in brute_force(VALUES, RULE_ROWS) if r[0] == "default"]


def test_no_active_rules_give_no_rows(spark):
    records = spark.createDataFrame(list(enumerate(VALUES)), RECORDS)
    rules = spark.createDataFrame([("s", 1, "r", "x", "k", False)], RULES)
    assert route_by_rules(records, rules).count() == 0


@pytest.mark.parametrize("run", [1, 3, 4096])
def test_numbering_matches_brute_force_across_buckets(spark, run):
    rng = random.Random(3)
    rows = []
    for group in ("a", "b", None):
        for offset in rng.sample(range(1000), 150):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                rows.append((group, offset, f"{group}-{offset}"))
    rows += [("a", 1500, "a-1500")] * 700  # one record copied far more than the rest
    df = spark.createDataFrame(rows, "g string, offset bigint, payload string")
    assert df.rdd.getNumPartitions() > 1
    got = number_in_order(df, ["g"], "offset", bucket_width=37, run=run).collect()
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(rows, key=repr)
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["pos"], r["offset"]))
    for group, places in by_group.items():
        places.sort()
        assert [p for p, _ in places] == list(range(1, len(places) + 1))
        offsets = [o for _, o in places]
        assert offsets == sorted(offsets)
        assert sorted(offsets) == sorted(r[1] for r in rows if r[0] == group)
