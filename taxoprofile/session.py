"""Session helpers: a local session for tests and the checkpoint folder rule."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "taxoprofile") -> SparkSession:
    """A local session sized for tests and single-machine runs (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only in local mode.

    On a cluster the folder must be a shared one named by ``spark.checkpoint.dir``; a
    machine-local folder would lose checkpoints with the executor that wrote them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="taxoprofile-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later plans start from stored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest row count a lookup table may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when its counted size is within ``max_rows``.

    Use it on materialized (checkpointed or cached) tables so the count is cheap; larger
    tables are left to a shuffle join, where adaptive execution handles skew.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal out few rows, each of which makes many, over all cores; by their own size Spark would put them all into one task."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for files a job writes and reads back, inside the checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/taxoprofile-{name}-{uuid.uuid4().hex[:12]}"
