"""Session settings the jobs rely on, and where jobs keep their output."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins from
# runtime sizes (a small side becomes a broadcast only after it is measured),
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings of ``RECOMMENDED_CONF`` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. On a
    local master without either, a private temporary folder is set up so that
    tests and single-machine runs work; on a cluster that is an error, because
    a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="rowsmith-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder where a job run over ``source_dir`` keeps its tables and progress.

    The folder is named by a digest of the source's whole path, so no two sources
    share it. It depends on nothing else, so a rerun after a stop
    finds what the stopped run left and finishes the same tables.
    """
    return f"{checkpoint_root(spark)}/rowsmith-jobs/{job}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()}"
