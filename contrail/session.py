"""Session defaults and shared work folders.

Jobs that write intermediate tables (models, stream sinks, summary tables) put
them below the folder the cluster names in ``spark.checkpoint.dir``: that folder
is shared by every executor and survives the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this library: adaptive execution re-plans
# joins and shuffle sizes at runtime, splits skewed partitions, and the session
# time zone is pinned so that timestamp arithmetic never depends on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files of DataFrames that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "contrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create a session with the library's defaults applied.

    An already active session is returned as it is, with those of ``conf`` applied
    that can still change, so jobs started from a notebook or a test keep that
    session's settings. Sizes such as the number of shuffle partitions are left to
    the cluster and to ``spark-submit``.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        for key, value in (conf or {}).items():
            if active.conf.isModifiable(key):
                active.conf.set(key, value)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or a checkpoint
    folder already set on the context). Only a local-mode session without one,
    as in a notebook or a test, gets a fresh temporary folder. On a cluster that is
    an error: a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master == "local" or sc.master.startswith("local["):
        folder = tempfile.mkdtemp(prefix="contrail-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all "
        "executors (for example on HDFS or an object store)")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A folder that every session with the same ``spark.checkpoint.dir`` shares.

    Spark gives each session a checkpoint folder of its own below that setting;
    this one lies beside them, so a later session finds what is kept there.
    """
    return f"{checkpoint_root(spark).rstrip('/').rsplit('/', 1)[0]}/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Repeated steps need this: unlike a checkpoint, a table tells the planner its true
    size, where estimates would multiply with every join.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
