"""Defaults shared by every job, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    """The detector's default parameters."""

    window: str = "1 minute"          # tumbling event-time window
    watermark_delay: str = "5 seconds"  # live stream's event-time delay
    deviations: float = 2.0           # two-sigma tests
    lookback_minutes: int = 30        # dashboard range
    # Largest statistics table (estimated bytes) that is broadcast to the
    # trades; beyond it the join shuffles both sides and AQE splits skewed keys.
    max_broadcast_bytes: int = 64 * 1024 * 1024


DEFAULTS = Defaults()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and materialised tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a private temporary folder;
    on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="tradewatch-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
