"""Session helpers: a tuned SparkSession and the shared work folder of a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the panel jobs rely on. Shuffle partitions follow the cluster; AQE coalesces
# small partitions, splits skewed join partitions and turns small joins into broadcasts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let Spark delete checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "panelcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the panel defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables that jobs keep: ``spark.checkpoint.dir``.

    Where the session names none, a folder in the warehouse serves, which every executor
    reaches too. A machine-local temporary folder is never used.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/panelcast-work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


HOT_ROWS_CONF = "spark.panelcast.hotRows"


def hot_rows(spark: SparkSession, default: int | None) -> int | None:
    """Hot-player threshold for this session: ``spark.panelcast.hotRows`` if set, else ``default``.

    ``off`` disables the split path.
    """
    value = spark.conf.get(HOT_ROWS_CONF, None)
    if value is None or value == "":
        return default
    return None if value.lower() == "off" else int(value)


NETWORK_SHARDS_CONF = "spark.panelcast.networkShards"


def network_shards(spark: SparkSession, default: int) -> int:
    """How many tasks train the neural regressor side by side: ``spark.panelcast.networkShards`` if set."""
    return int(spark.conf.get(NETWORK_SHARDS_CONF, None) or default)
