"""Session settings and the shared work folder.

Jobs that write (landed responses, staged partitions, status tables,
streaming checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A local session
without that setting gets a fresh private folder so that examples and tests
run unchanged; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from measured sizes and
# splits skewed shuffle partitions; broadcasts happen only under the size
# threshold, so a dimension that outgrows it falls back to a sort-merge join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "almanac",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with RECOMMENDED_CONF applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only a local-mode session may fall back to a new private folder, which is
    then also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="almanac-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
