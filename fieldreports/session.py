"""Session helpers: building a session and locating shared folders.

Outputs and checkpoints must live on storage every executor sees.  The
checkpoint folder is read from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory); the output root comes from
``spark.fieldreports.outputDir`` or, failing that, the warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.fieldreports.outputDir"


def build_session(master: str | None = None, app_name: str = "fieldreports", **conf) -> SparkSession:
    """A session with the settings the reports expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Stream state (one entry per call) lives off-heap in RocksDB.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs write their tables."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/fieldreports"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``; only
    when neither is set does it fall back to a folder under the output root,
    and registers that folder with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file on the cluster's file system, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath)
