"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (partition coalescing and
# skew-join splitting), UTC wall-clock timestamps, ANSI arithmetic, no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "hinterland",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's settings.

    On a cluster pass ``master=None`` to keep the submitted master and size
    ``shuffle_partitions`` to the data (a few hundred MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's reliable checkpoint folder, set to ``fallback`` only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    it is; ``fallback`` should itself be a shared location (the workspace).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, defaulting to one under the (shared) warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return checkpoint_dir(spark, f"{warehouse}/_checkpoints")


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a scan of it.

    Later consumers read the stored columns (with pruning and pushdown)
    instead of recomputing the plan, and the lineage is cut, so a lost
    executor never replays the upstream work. ``compression`` names another
    codec than the session's, for tables of much text.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}_{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
