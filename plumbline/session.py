"""Build a Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "plumbline",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session, with ``conf`` overriding :data:`SETTINGS`.

    If ``master`` is omitted, ``spark-submit`` determines it. Results do not depend on these
    settings, so jobs also work with an externally created session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
