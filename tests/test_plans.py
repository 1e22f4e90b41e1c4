"""Physical plans: routing stays one narrow, code-generated pass over a
pruned scan."""

import contextlib
import io

from tests.helpers import tables
from routeflow.plans import routing


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_has_no_shuffle_and_no_python(spark):
    plan = plan_text(routing.filter_and_branch(spark, tables("sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "[codegen id : 1]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(routing.route_outcomes(spark, tables("sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "headers" not in schema and "timestamp" not in schema
    assert "key" in schema and "value" in schema


def test_counts_pre_aggregate_before_the_shuffle(spark):
    plan = plan_text(routing.outcome_counts(spark, tables("sf0.001")))
    assert plan.count("HashAggregate") >= 2
