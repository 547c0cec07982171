"""Session helpers: a configured local session and the shared work folder.

Jobs that write intermediate tables (exports read back, stream state, merge
snapshots) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster. Only a local-mode session without that
setting gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "labourlens") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only for a local session without one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions expose only the configuration.
        if configured:
            return configured
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder: this job writes intermediate tables there.")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder: this job writes intermediate tables there.")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labourlens-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/labourlens/{purpose}-{uuid.uuid4().hex[:12]}"

