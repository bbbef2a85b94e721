"""Session settings and the shared folder that jobs write to.

Jobs that store tables or cut lineage write below the folder the cluster names
in ``spark.checkpoint.dir``; that folder is shared by every executor, so a lost
executor never takes stored work with it.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; dates are computed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings of RECOMMENDED_CONF on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder shared by the cluster, as named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder when it was set with
    ``setCheckpointDir``. When neither is set, a local-mode session (one
    machine, no other executors) gets a fresh scratch folder as its checkpoint
    folder; any other session raises, since a machine-local folder would be
    invisible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_version_id() -> str:
    """A sortable, unique name for one write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of job ``name``."""
    return f"{shared_dir(spark)}/feedgate/{name}/{new_version_id()}"
