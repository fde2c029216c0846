"""SparkSession creation and library configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Minimum number of rows per block when a key is split into blocks.
MIN_BLOCK_ROWS = "spark.emberline.minBlockRows"
# Maximum number of distinct event times for which watermarks use an inline lookup instead of a shuffle.
MAX_WATERMARK_STEPS = "spark.emberline.maxWatermarkSteps"
# Number of input batches used to replay a stored table; the job is restarted between batches.
REPLAY_DELIVERIES = "spark.emberline.replay.deliveries"
# JDBC URL of the database that the stored-table queries write to.
JDBC_URL = "spark.emberline.jdbc.url"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # With artifact isolation, every streaming query start has to warm up its own class loader and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a micro-batch's plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session setting as an integer, or ``default`` if it is unset."""
    return int(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to any unset config keys for the duration of the ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
