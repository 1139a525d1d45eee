"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting and runtime broadcast conversion, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "mawsim", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the context if needed).

    On a cluster the folder must be set by the operator of the cluster; a job
    refuses to invent one.  In local mode, where every task runs on this
    machine, a folder under the system temporary directory is used when none
    is set, the same one for every session, so job state (model registry,
    stream checkpoints) carries over between sessions as it would on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # RDD checkpoints go to <folder>/<context id>; job state lives in <folder>.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = os.path.join(tempfile.gettempdir(), "mawsim-checkpoint")
    sc.setCheckpointDir(configured)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder under the shared checkpoint root for one job over one source folder.

    Jobs that keep state between runs (model registry, stream checkpoints,
    landed tables) use the same folder every time they read the same sources.
    """
    root = checkpoint_root(spark)
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/mawsim/{tag}/{name}"


def fresh_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """A new, empty folder for one run of a job (never reused, never deleted)."""
    base = work_dir(spark, source_dir, name)
    stamp = hashlib.sha1(os.urandom(16)).hexdigest()[:10]
    return f"{base}/run-{stamp}"
