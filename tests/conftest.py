import os
import tempfile
import time

import pytest

from routeflow.session import build_session, checkpoint_dir

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "routeflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        scratch = tempfile.mkdtemp(prefix="routeflow-tests-")
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()
