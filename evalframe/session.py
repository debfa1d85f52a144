"""SparkSession builders for the CLI and tests, and helpers for inspecting session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid recompilation: one job or stream batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site for each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session that takes its master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName("evalframe")
        .config(map={**_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def local_session(cores: int, config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_config, **(config or {})})


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def fixed_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution cannot resize.

    Uses the larger of the shuffle partition count and the default parallelism. In local mode with
    shuffle partitions unset, uses the default parallelism.
    """
    cores = spark.sparkContext.defaultParallelism
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return cores
    return max(cores, int(spark.conf.get(config_key)))
