"""Erasing keys from clustered logs of made-up records."""

import glob
import os

from routeflow.sources.clustered import ClusteredLogs
from tests.helpers import rows_of

KEYS = ["ann", "ann ", "Ann", "bob", "", None, "zoë", "TO", "x'y"]


def written(spark):
    logs = ClusteredLogs(spark, "clustered")
    logs.write(spark.createDataFrame([(log, i % 40, KEYS[i % 9]) for i in range(90) for log in ("filtered", "branch1")],
                                     "log string, offset long, key string"))
    return logs


def files(logs):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{logs.path.removeprefix('file:')}/*/*/*.parquet")}


def test_only_files_with_erased_keys_change(spark):
    logs = written(spark)
    rows, before = rows_of(logs.read()), files(logs)
    logs.erase(["ann", "nobody"])
    left = {r: n for r, n in rows.items() if r[2] != "ann"}
    assert rows_of(logs.read()) == left
    after = files(logs)
    assert len(before.items() & after.items()) >= len(before) * 0.6
    for path in after:
        assert "ann" not in {r.key for r in spark.read.parquet(path).collect()}
    logs.erase(["ann", "nobody"])
    assert files(logs) == after


def test_erasing_in_turn_equals_erasing_at_once(spark):
    one, other = written(spark), written(spark)
    one.erase(["bob", ""])
    one.erase(["x'y"])
    other.erase(["x'y", "", "bob", "bob"])
    assert rows_of(one.read()) == rows_of(other.read())
    one.erase([k for k in KEYS if k is not None])
    assert {r.key for r in one.read().collect()} == {None}
