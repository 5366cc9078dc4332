"""SparkSession setup for the CLI and the tests.

Job results do not depend on these settings: any session works, in any time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so let Spark split wide projections instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelmill").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
