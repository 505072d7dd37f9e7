"""Spark session helpers shared by every job.

Jobs never build their own session inside library functions: callers pass one in. These helpers
exist for command-line runs and for finding the shared work folder a cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(app_name: str = "statlake", master: str | None = None, delta: bool = False) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    ANSI mode stays on (Spark's default), so arithmetic overflow fails loudly; all divisions in
    the library are guarded. Time zone is UTC because ledger export instants are UTC. ``delta``
    adds the settings that Delta tables need; its package must then be on the class path.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if delta:
        builder = builder.config("spark.sql.extensions", "io.delta.sql.DeltaSparkSessionExtension").config(
            "spark.sql.catalog.spark_catalog", "org.apache.spark.sql.delta.catalog.DeltaCatalog"
        )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    On a cluster this must be a shared file system path set by the operator. Only a local-mode
    session with neither gets a private temporary folder, set as its checkpoint folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statlake-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, name: str) -> str:
    """Join a folder and a child name, accepting roots with or without a trailing slash."""
    return root.rstrip("/") + "/" + name.lstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop-compatible store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if the folder does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (its parent folders too)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """Let a task list many folders of what is opened inside; by default, up to 10,000 folders get a task each."""
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)
