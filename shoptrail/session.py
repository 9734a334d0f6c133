"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

# These can only be set at session startup. They reduce the planning overhead incurred by every micro-batch.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only where the cluster or the caller has not set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write timestamps with row-group statistics to enable data skipping on time-range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "shoptrail",
    settings: dict[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and shared directory are set through ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
