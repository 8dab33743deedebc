"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "leadlytics", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the operators assume.

    Stored times are zone-less, so the session zone is pinned to UTC. Adaptive
    execution stays on so joins and skewed keys are re-planned at run time.
    The number of shuffle partitions stays as configured unless it is given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and table versions.

    Uses the cluster's ``spark.checkpoint.dir``. Where that is unset, a folder
    under the session warehouse (shared storage on a cluster) is chosen and
    registered as the checkpoint folder. A warehouse on a machine's own disk
    is refused when the session runs on a cluster: executors could not share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_leadlytics_checkpoints"
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root, unique to this run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
