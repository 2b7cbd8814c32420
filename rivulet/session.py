"""Session settings and shared storage locations.

Every job in this library is a plain DataFrame transformation, so it runs in
whatever session the caller hands it. ``build_session`` is a convenience for
scripts and tests: UTC session time, adaptive execution on and the web UI off.

Jobs that write files (sinks, streaming checkpoints, lineage cuts) put them
under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting. Only a local-mode session without that
setting gets a fresh private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "rivulet", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.parquet.aggregatePushdown", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a private folder of its own, which is
    then registered as the session's checkpoint folder; a cluster session
    without one is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs that write")
    folder = tempfile.mkdtemp(prefix="rivulet-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_step(df: DataFrame) -> DataFrame:
    """As ``cut_lineage``, and free the disk that the step's shuffles took as soon as it is stored.

    For steps that shuffle much more than they keep. ``df`` should not be used again afterwards,
    as Spark would have to shuffle anew.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        return cut_lineage(df.select("*"))  # a query takes the setting over when it is made
    finally:
        spark.conf.set(CLEANUP_KEY, before)
