"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that must write intermediate or output tables (CSV exports, stream sinks,
stream checkpoints) place them under the folder named by the
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
Only when the setting is absent and Spark runs in local mode does a private
temporary folder stand in for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(app_name: str = "stormgauge", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    In local mode without the setting a temporary folder is created once per
    process and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder would not be visible to other
    executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="stormgauge-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK["dir"])
    return _LOCAL_FALLBACK["dir"]


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/stormgauge/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
