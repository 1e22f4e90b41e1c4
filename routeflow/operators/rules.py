"""Routing by ordered prefix rules kept in a table.

A rule set is the active rows of one ``rule_set``, tried by ``rule_order``
and, among equal orders, by route name in binary order. A record takes the
first rule whose prefix starts its value, so overlapping rules never
duplicate a record within a set; every set routes independently.

All rules that match a value have prefixes of its longest matching prefix, so
that prefix alone decides. What wins in each set is worked out once for every
prefix, among the rules; a record then only looks up its longest prefix, with a
join for each length that a prefix has. Records need no id and are not
regrouped. Spark broadcasts a rule table by its size, which leaves one narrow
pass over the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = ("rule_set", "route", "sink")


def active_rules(rules: DataFrame, rule_sets: Sequence[str] | None = None) -> DataFrame:
    """Active rules with a prefix (a null prefix matches nothing)."""
    out = rules.filter(F.col("active") & F.col("prefix").isNotNull())
    if rule_sets is not None:
        out = out.filter(F.col("rule_set").isin(list(rule_sets)))
    return out.select("rule_set", "rule_order", "route", "prefix", "sink").dropDuplicates()


def prefix_lengths(rules: DataFrame) -> list[int]:
    """The lengths that prefixes have: one row each, so small however many rules there are."""
    return sorted(r[0] for r in rules.select(F.length("prefix")).distinct().collect())


def matching_rules(rules: DataFrame) -> DataFrame:
    """For every prefix of the active ``rules`` (``longest``), the rules that match
    the values of which it is the longest matching prefix."""
    starts = F.filter(F.array(*map(F.lit, prefix_lengths(rules))).cast("array<int>"), lambda n: n <= F.length("longest"))
    return (rules.select(F.col("prefix").alias("longest")).distinct().select("longest", F.explode(starts).alias("_n"))
            .join(rules, F.expr("substring(longest, 1, _n)") == F.col("prefix")).drop("_n"))


def rule_rank() -> Column:
    """The order in which the rules of a set are tried."""
    return F.struct("rule_order", F.col("route").cast("binary").alias("rank"), "route", "sink")


def look_up_prefix(df: DataFrame, table: DataFrame, value_col: str, into: str) -> DataFrame:
    """``df`` with the column ``found`` of the row of ``table`` whose ``prefix``, of
    all that start the value, is the longest; null where there is none."""
    joined, found = df, [F.lit(None).cast(table.schema["found"].dataType)]
    for n in prefix_lengths(table):
        own = table.where(F.length("prefix") == n).select(
            F.col("prefix").alias(f"_prefix{n}"), F.col("found").alias(f"_found{n}"))
        joined = joined.join(own, F.substring(value_col, 1, n) == F.col(f"_prefix{n}"), "left")
        found.insert(0, F.col(f"_found{n}"))
    return joined.select(*df.columns, F.coalesce(*found).alias(into))


def with_winning_rules(df: DataFrame, rules: DataFrame, rule_sets: Sequence[str] | None = None,
                       value_col: str = "value", into: str = "winners") -> DataFrame:
    """``df`` with an array of the rule that wins in each set, as structs of
    ``RULE_COLUMNS``; sets without a match are not in it, and it is null where no
    rule matches at all."""
    winner = F.min_by(F.struct(*RULE_COLUMNS), rule_rank())
    winners = (matching_rules(active_rules(rules, rule_sets)).groupBy("longest", "rule_set").agg(winner.alias("winner"))
               .groupBy(F.col("longest").alias("prefix")).agg(F.array_sort(F.collect_list("winner")).alias("found")))
    return look_up_prefix(df, winners, value_col, into)


def route_by_rules(df: DataFrame, rules: DataFrame, rule_sets: Sequence[str] | None = None,
                   value_col: str = "value") -> DataFrame:
    """One row per (rule set, record) that a rule of the set matches, with the
    winning rule's ``rule_set``, ``route`` and ``sink`` added in front."""
    routed = with_winning_rules(df, rules, rule_sets, value_col, into="_winners")
    return routed.select(F.inline("_winners"), *df.columns)


def rule_set_changes(df: DataFrame, rules: DataFrame, baseline: str = "default",
                     value_col: str = "value") -> DataFrame:
    """Records per rule set, route under ``baseline`` and route under that set.

    Null routes stand for records that no rule of the set takes. Records are
    counted by the routes they get before the sets are compared, so the only
    shuffle moves a few counts from each task.
    """
    others = [r[0] for r in rules.select("rule_set").distinct().collect() if r[0] != baseline]
    routes = F.transform(F.coalesce("_winners", F.array()), lambda w: F.struct(w["rule_set"].alias("rule_set"), w["route"].alias("route")))
    counts = with_winning_rules(df.select(value_col), rules, value_col=value_col, into="_winners").groupBy(
        routes.alias("_routes")).agg(F.count("*").alias("_n"))

    def route_in(rule_set):
        return F.get(F.filter("_routes", lambda w: w["rule_set"] == rule_set), F.lit(0))["route"]

    sets = F.array(*[F.lit(s) for s in others]).cast("array<string>")
    return (counts.select(route_in(F.lit(baseline)).alias("default_route"), "_routes", "_n", F.explode(sets).alias("rule_set"))
            .groupBy("rule_set", "default_route", route_in(F.col("rule_set")).alias("new_route"))
            .agg(F.sum("_n").alias("records")))


def rule_coverage(df: DataFrame, rules: DataFrame, value_col: str = "value") -> DataFrame:
    """For each active rule, the records it matches and wins, and ``hidden_by``:
    the route of the first rule tried before it in its set that matches all it
    could match, so that it can never win.

    A rule with a null prefix matches nothing and is not hidden. Records are
    counted once by their longest matching prefix; the rest is work on rules.
    """
    every = rules.filter("active").select("rule_set", "rule_order", "route", "prefix", "sink").dropDuplicates()
    with_prefix = active_rules(rules)
    prefixes = with_prefix.select("prefix", F.col("prefix").alias("found")).distinct()
    counts = (look_up_prefix(df.select(value_col), prefixes, value_col, "longest").groupBy("longest").agg(F.count("*").alias("_n")))
    matches = matching_rules(with_prefix).withColumn("_rank", rule_rank())
    first = matches.groupBy("longest", "rule_set").agg(F.min("_rank").alias("_first"))
    told = (matches.join(first, ["longest", "rule_set"]).join(counts, "longest", "left")
            .groupBy("rule_set", "_rank")
            .agg(F.sum("_n").alias("matched"), F.sum(F.when(F.col("_rank") == F.col("_first"), F.col("_n"))).alias("won"),
                 # the first of all rules that match this rule's own prefix
                 F.max(F.when(F.col("longest") == F.col("prefix"), F.col("_first"))).alias("_before")))
    hidden = F.when(F.col("_before") < F.col("_rank"), F.col("_before")["route"])
    return (every.withColumn("_rank", rule_rank()).join(told, ["rule_set", "_rank"], "left")
            .select("rule_set", "route", F.coalesce("matched", F.lit(0)).alias("matched"),
                    F.coalesce("won", F.lit(0)).alias("won"), hidden.alias("hidden_by")))
