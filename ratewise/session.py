"""SparkSession factory with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same few hundred stages. These three settings let Spark reuse the compiled code for each.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "ratewise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the recommended settings."""
    sc = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    )
    conf = sc.getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
