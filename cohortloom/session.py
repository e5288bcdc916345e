"""SparkSession configuration shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled rows are only about ten bytes each, so the 1 MB default would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than the default 100, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cohortloom", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from spark-submit or `settings`."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
