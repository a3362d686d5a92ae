"""Session settings and shared storage helpers.

Jobs that cut lineage or write intermediate reports use the folder the
cluster names in ``spark.checkpoint.dir``.  It must be shared storage
(HDFS, object store) on a cluster.  Only a local-mode session without that
setting gets a private temporary folder, so tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job of this package is tuned for; applied by ``build_session``.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "logweave", conf: dict[str, str] | None = None
) -> SparkSession:
    """A SparkSession with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up from the session settings.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/logweave-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it to at most ``max_rows``.

    Beyond the bound the frame is returned unhinted and Spark joins it by
    shuffle (adaptive execution may still broadcast it from measured sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
