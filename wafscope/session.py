"""Session helpers: a tuned local or cluster session, and the checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# SQL settings the reports rely on.  Times are computed with integer
# arithmetic on epoch values, so results do not depend on the session time
# zone; UTC only makes displayed timestamps read as UTC.
RECOMMENDED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "wafscope",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the reports expect.

    On a cluster leave ``master`` unset and let ``spark-submit`` choose it;
    ``shuffle_partitions`` should then be sized so that one shuffle partition
    holds roughly 128-256 MB of the largest aggregation input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_SQL_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the cluster names one.

    Iterative jobs cut their lineage there and stored outputs default to it.
    When the session names none, a folder under the session's warehouse
    directory (the cluster's table storage) is used, never a folder local to
    one machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_wafscope_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str, data_dir: str, *settings: object, as_of_now: bool = False) -> str:
    """The default folder for what a job stores: the same one in every session.

    It lies beside the sessions' own folders in the shared checkpoint folder,
    and is named by the job, its input folder and its ``settings``.  With
    ``as_of_now`` the names, sizes and times of the input tables count too, so
    results of tables that have changed since are not found again.
    """
    named = [data_dir.rstrip("/"), *map(str, settings)]
    if as_of_now:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        named += sorted(
            f"{f.getPath().getName()} {fs.getContentSummary(f.getPath()).getLength()} {f.getModificationTime()}"
            for f in fs.listStatus(path)
        )
    tag = hashlib.sha1("\n".join(named).encode()).hexdigest()[:12]
    # Spark gives each session a new folder inside the one that was configured.
    shared = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/wafscope/{job}/{tag}"
