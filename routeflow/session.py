"""Session settings and the shared folder where jobs keep logs and checkpoints.

Jobs that write durable logs (the filtered log, branch logs, landed tables)
or keep streaming checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a lost
executor does not take state with it. Only a local session that names no such
folder gets a fresh one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for; any of them can be overridden by the caller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "routeflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """Folder for durable job output: the session's checkpoint folder.

    A local session without one gets a fresh folder, which is also set as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write logs")
    root = tempfile.mkdtemp(prefix="routeflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder at ``path`` on its own file system, if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def local_path(path: str) -> str | None:
    """The file-system path of a local location (plain or ``file:``), else None."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return None if "://" in path else path
