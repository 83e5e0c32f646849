"""Session settings and the shared work folder.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
execution (runtime broadcast of small lookups, skew-join splitting, partition
coalescing), ranking-window group limits, timestamps without time zone, and
the RocksDB state store, which keeps the streaming jobs' de-duplication
state (every row identity seen) on local disk instead of executor heap.

Jobs that write (snapshots, streaming checkpoints, lineage cuts) put their
files under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only a local-mode session without that setting
falls back to a fresh folder on the one machine it runs on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime SQL settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this application's written intermediates.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the master is local, a new folder on this machine is created and also
    registered as the context's checkpoint folder; on a cluster an unset
    value is an error, because executors could not share a local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="mailsift-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/mailsift/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new folder and return it read back, so that later
    steps neither compute it again nor depend on executors that held it."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
