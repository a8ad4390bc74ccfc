"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins with measured sizes (so a
# broadcast only happens behind a size check), splits skewed join partitions
# and coalesces small shuffle partitions; the session zone is pinned so that
# zone-free stamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "relata",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``shuffle_partitions`` should follow the data: about one partition per
    128-256 MB of shuffled data on a cluster, the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    context = classic_context(spark)
    if context is not None:
        context.setLogLevel("ERROR")
    return spark


def classic_context(spark: SparkSession):
    """The session's SparkContext, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Tasks the cluster runs at once: the default parallelism, or the shuffle
    partition count where the context is not reachable (Spark Connect)."""
    context = classic_context(spark)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(context.defaultParallelism, shuffle) if context is not None else shuffle
