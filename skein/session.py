"""Session settings and the shared work folder for job outputs.

Jobs that cut lineage or persist intermediate tables write below the folder
named by ``spark.checkpoint.dir``, which on a cluster points at shared storage.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "skein", partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.speculation", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only for local sessions."""
    try:
        context = spark.sparkContext
    except Exception:  # a remote session: only the configured folder is known
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        return root.rstrip("/")
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = context.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on shared storage; the jobs write "
                "intermediate tables and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="skein-")
    context.setCheckpointDir(root)
    got = context.getCheckpointDir()
    return (got or root).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint root and read from there.

    For loops that join a table with itself: unlike after ``checkpoint()``, the planner knows
    the true size of the result, where estimates would multiply with every round."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
