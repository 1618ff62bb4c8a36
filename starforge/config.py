"""Session-level helpers: where the library keeps its tables, and sensible defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Catalogue tables up to this many bytes are broadcast to every executor; larger ones
# are joined by shuffle, where adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_settings(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting if a deployment turned them off."""
    for key, value in _RECOMMENDED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without that setting gets a fresh temporary folder, which is
    then also set as its checkpoint folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="starforge-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/starforge/{name}-{uuid.uuid4().hex[:12]}"
