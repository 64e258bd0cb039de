"""Spark session setup with defaults tuned for these jobs."""

from pyspark.sql import SparkSession

DEFAULTS = {
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # With isolation, every stream gets its own class loader and recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM doesn't JIT-compile longer methods, which makes wide projections several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LOCAL_DEFAULTS = {
    # On a local disk, the default manager spawns several processes for each file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``.

    The library works in any classic (non-Connect) session; none of these settings are required
    for correctness.
    """
    local_conf = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("waybill").config(
        map=DEFAULTS | local_conf | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
