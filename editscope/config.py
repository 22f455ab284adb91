"""Where jobs write their outputs and checkpoints.

Jobs that must persist a result (TSV exports, Parquet tables, streaming
checkpoints) write below the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  When the setting is missing and Spark runs in
local mode (tests, a laptop), a fresh folder is created and registered as
the checkpoint directory; on a cluster the setting is required, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed for.  They are applied by the
# command-line runner and the tests; library functions do not change a
# caller's session except where noted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="editscope-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or object storage) before running editscope jobs"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/editscope/{job}/{uuid.uuid4().hex}"
