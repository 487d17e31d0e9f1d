"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: UTC for all date and time logic, adaptive execution for runtime
# re-planning (partition coalescing, skew splits, join conversion), microsecond Parquet
# timestamps so that min/max statistics allow row-group skipping on time filters, and exact
# decimal money arithmetic (a sum of two DECIMAL(38,8) keeps 8 decimals instead of rounding).
REQUIRED_CONF = {
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "ledgerflow.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that results depend on (time zone, timestamp encoding)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call setCheckpointDir) to a "
            "folder on shared storage before running ledgerflow jobs.")
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the warehouse layers.

    ``ledgerflow.warehouse.dir`` when set; otherwise a ``ledgerflow`` folder beside the
    checkpoints, which is shared storage on a cluster.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/ledgerflow"
