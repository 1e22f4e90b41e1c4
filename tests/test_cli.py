import pytest

from routeflow.__main__ import main, resolve
from routeflow.plans import routing
from tests.helpers import tables


def test_resolve_names_plans_jobs():
    assert resolve("routing.filter_and_branch") is routing.filter_and_branch
    for bad in ("routing", "nowhere.filter_and_branch", "routing.missing"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_the_job_result_to_a_new_folder(spark, tmp_path):
    out = str(tmp_path / "counts")
    main(["routing.outcome_counts", tables("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.count() == routing.outcome_counts(spark, tables("sf0.001")).count()
    with pytest.raises(Exception):
        main(["routing.outcome_counts", tables("sf0.001"), out])
