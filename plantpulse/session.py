"""Session settings and shared-storage locations.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage every executor can
reach); nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; callers may override any.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution size shuffle partitions from measured stage output:
    # shuffles start with many partitions (hash and range alike) and are
    # coalesced towards the advisory size, so the global sorts and range
    # partitioning of exports and loads scale with the data.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "plantpulse", **conf: str
) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides.

    Without ``master`` the cluster manager given to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    When neither is set, it falls back to a folder inside the session's SQL
    warehouse (``spark.sql.warehouse.dir``), the location Spark itself uses
    for managed tables and which a cluster keeps on shared storage; it never
    picks a machine-local temporary folder.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_plantpulse_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get())


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the session's checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/plantpulse-{name}-{uuid.uuid4().hex[:12]}"
