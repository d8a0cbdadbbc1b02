"""Session construction and shared-folder helpers.

Jobs that write intermediate tables or streaming checkpoints need a folder
that every executor can reach.  On a cluster this is the folder named by
``spark.checkpoint.dir``; the helpers below read it from the running
session and never fall back to a machine-local folder unless Spark runs in
local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes:
# it broadcasts a join side only when its measured size is below the
# threshold, splits skewed shuffle partitions, and coalesces small ones, so
# a generous initial partition count costs little.  The RocksDB state store
# keeps streaming state (one current version per review) on local disk with
# incremental checkpoints instead of in executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "palate",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session.  When it is unset and
    Spark runs in local mode a fresh folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error, since
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="palate-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of a job.

    The folder itself is not created; the writer that uses it does that.
    """
    root = shared_root(spark)
    return f"{root}/palate/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for tables that later steps read several times (a fitted token
    map, normalised weights): the copy is computed once, survives the loss
    of an executor, and keeps downstream plans short.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and continue from the copy.

    Takes a fraction of the room of :func:`materialize` where values repeat,
    as ids and words do.  The size of the copy is known, so Spark sends a
    small one to every task instead of shuffling what it is joined with.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
