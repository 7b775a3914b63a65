"""Session helpers: a local session for development and the shared folder for lineage cuts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "metaprot",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs are tuned for.

    On a cluster, create the session with the cluster's own builder instead and set
    ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder used to cut lineage and keep job state.

    It is the session's checkpoint folder: ``SparkContext.getCheckpointDir()`` when set,
    else the ``spark.checkpoint.dir`` setting, else a folder inside the warehouse location,
    which every executor can reach as well; the choice is installed on the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for one run's output, in the folder that every executor can reach."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def lasting_folder(spark: SparkSession, name: str, version: str) -> str:
    """A path in the warehouse location that is the same for every session."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{version}"
