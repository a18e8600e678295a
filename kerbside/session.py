"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or streaming progress need a folder that
every executor can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; it is read from the session, never invented.  Only a
local-mode session without one (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_KEY = "kerbside.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kerbside") -> SparkSession:
    """A session with the settings the analyses assume: UTC, ANSI, AQE on."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also set on the context.

    Read from the context or from ``spark.checkpoint.dir``.  A local session
    without one gets a new private folder; a cluster session without one is
    an error, because a machine-local folder would not be seen by the other
    executors.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="kerbside-ckpt-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir().rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and stored in the shared checkpoint folder.

    Use it when one result feeds several writes or is written and then
    returned: the plan runs once, lineage is cut, and a lost executor costs
    a re-read of the stored copy instead of a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their named outputs.

    ``kerbside.output.dir`` when set, else ``outputs`` inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/outputs"
