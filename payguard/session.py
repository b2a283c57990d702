"""Spark session helpers and the shared work folder.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``.  Library code never invents a local
temporary folder: callers that run without a cluster (tests, a laptop) pass
``fallback`` explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task of `spread` gets at most, when their number is known.
ROWS_PER_TASK = 100_000
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "payguard", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Order: the context's folder, then ``spark.checkpoint.dir``, then
    ``fallback``, then a folder under the session's warehouse directory
    (where Spark keeps managed tables, so it is shared on a cluster).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = configured or fallback
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_payguard_checkpoints"
    if not configured:
        spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` as Parquet to the shared work folder and read it back, which cuts its lineage.

    Nothing reads the shuffle files of the write again, so they are removed when it ends.
    """
    path, conf = work_folder(df.sparkSession, name), df.sparkSession.conf
    usual = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str, rows: int = 0) -> DataFrame:
    """`df` dealt out by `key` over every core, and over more tasks when `rows` is large.

    Tables that compress well are read by few tasks, too few for work that costs much time per row.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK), key)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/payguard-work/{name}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """The folder of this name under the shared checkpoint root, for tables that several jobs use."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/payguard-tables/{name}"
