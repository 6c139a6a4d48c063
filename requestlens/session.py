"""Session helpers: a configured local session and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "requestlens", cores: int = 8) -> SparkSession:
    """A local session tuned for small inputs, as used by tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local master without one gets a fresh folder of
    its own; a cluster without the setting is an error, because a folder on
    one machine would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="requestlens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/requestlens/{name}-{uuid.uuid4().hex}"
