"""Spark session helpers and the shared work folder.

Jobs that write tables (the daily store, run logs, saved models, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables survive the loss of any executor and can cut long lineages.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "revwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (a small side becomes a
    broadcast only once its measured size is under the threshold), coalesces
    small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered; a cluster must name a shared folder itself.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="revwise-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it uses."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/revwise/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df):
    """Reliably checkpoint a small aggregate that a plan reads more than once.

    Spark would otherwise recompute it, scanning its input again, for every
    branch that uses it. Use it only on results bounded by the key space
    (days x countries, one row per period or country), never on line-sized
    tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Thread-pool settings of the numeric libraries inside Python workers.
SINGLE_THREAD_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def single_threaded_workers(spark: SparkSession) -> None:
    """Run the numeric libraries of Python workers on one thread each.

    Grouped fits already use every core, one task per core; letting each
    task's linear algebra start its own thread pool oversubscribes the cores
    and roughly doubles the fit time. Workers take their environment from
    the Spark context when a Python function is created, so this applies to
    the functions built after the call. Settings already present are kept.
    """
    env = spark.sparkContext.environment
    for key, value in SINGLE_THREAD_ENV.items():
        env.setdefault(key, value)
