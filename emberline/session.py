"""Session settings the jobs rely on, and where jobs keep their work files."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for correctness or scale.  Adaptive execution re-plans
# joins and aggregations from runtime sizes: it coalesces small shuffle
# partitions, turns joins with a small side into broadcasts only when the
# measured size is under the threshold, and splits skewed join partitions
# (one address or one file may hold a large share of all rows).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # target shuffle partition size after coalescing, and scan split size:
    # large enough that a 100 TB input is tens of thousands of tasks, small
    # enough that a task's sort and aggregation buffers fit in executor memory
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.ansi.enabled": "true",
    # streaming state outside the executors' heap, saved change by change
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "emberline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that must cut lineage or keep state write below this folder, which
    every executor can reach.  It is read from ``spark.checkpoint.dir``, which
    outlives the application; a folder set on the running session alone serves
    only that session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for work tables"
        )
    return root.rstrip("/")
