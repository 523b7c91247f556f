"""Session settings and the shared work folder that jobs write their outputs under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting that names the folder jobs write published tables, snapshots and quarantines to.
OUTPUT_DIR_CONF = "starmart.output.dir"


def local_session(cores: int = 8, app_name: str = "starmart", **conf: str) -> SparkSession:
    """A local session with the settings the library expects: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set, since executors and the driver need one file system. Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their outputs: ``starmart.output.dir`` or a folder in the shared one."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark).rstrip("/") + "/starmart"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never writes over what it or another run reads."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
