"""Session settings shared by every job.

The engine relies on UTC for all instants, adaptive query execution for
runtime re-planning (partition coalescing, skew splitting and broadcast
conversion by measured size) and RocksDB for streaming state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings that can change on a live session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint directory already set
    on the context). Jobs never fall back to a machine-local folder: a missing
    setting is an error the caller has to fix.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_value)
    return conf_value.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
