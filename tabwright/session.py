"""SparkSession builders with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down plans over wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so wide projections would run interpreted.
    HUGE_METHOD_LIMIT_SETTING: "8000",
}


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set in the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def configure_wide_projection_codegen(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT limit, unless a limit is already configured."""
    set_default(spark, HUGE_METHOD_LIMIT_SETTING, SETTINGS[HUGE_METHOD_LIMIT_SETTING])


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        cores = spark.sparkContext.defaultParallelism
        set_default(spark, "spark.sql.shuffle.partitions", str(cores))
    return spark


def local_session(
    app_name: str, cores: int = 8, driver_memory: str = "6g"
) -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.log.level": "ERROR",
    }
    return build_session(app_name, settings)
