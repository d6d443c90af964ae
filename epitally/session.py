"""Build a Spark session tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from epitally.storage import is_local

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs that checkpoint in every batch would otherwise fill the shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Acts as the minimum file split size. A default-sized split of compressed JSON takes seconds.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column makes a plan several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    merged_settings = {**SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if is_local(spark):
        for key, value in _local_mode_settings(spark).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def _local_mode_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # Every partition commits a state store per batch, so the default of 200 is slow.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local disk the default manager runs several shell commands for every file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
