"""Session settings and shared storage locations.

Every job expects the settings below; ``configure`` applies the ones that are
safe to change on a running session, and ``build_session`` starts a new one.
Shared storage (checkpoints, job outputs) always comes from the cluster's
``spark.checkpoint.dir``; only a local session without that setting gets a
private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on: adaptive execution with skew-join
# splitting, UTC session time (day arithmetic on TIMESTAMP_NTZ must not shift),
# and Arrow for the few Python steps.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SHUFFLE_START_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

OUTPUT_DIR_CONF = "basketworth.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def start_shuffles_finely(spark: SparkSession, partitions: int = 200) -> None:
    """Let shuffles start with many partitions, unless the session names a number.

    Adaptive execution joins the small ones, so what a task holds stays near
    its target size instead of growing with the table.
    """
    if spark.conf.get(SHUFFLE_START_CONF, None) is None:
        spark.conf.set(SHUFFLE_START_CONF, str(partitions))


def build_session(master: str | None = None, app_name: str = "basketworth",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Start (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config(SHUFFLE_START_CONF, str(shuffle_partitions))
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local session without one gets a fresh private folder; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="basketworth-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``basketworth.output.dir`` or a child of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_dir(spark), "basketworth-output")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return _join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared checkpoint folder and read it back.

    What follows then reads the table, however often it is used and whichever
    executor is lost, instead of repeating the work behind ``df``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model fitting) so that a lost executor
    recomputes from the checkpoint, not from the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bytes_read(df: DataFrame) -> int:
    """Spark's estimate of what ``df`` reads; very large where it does not know."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(k).stats().sizeInBytes()) for k in range(leaves.size()))


def dealt(df: DataFrame, *keys: str, part: int = 8 << 20) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, in one partition for each ``part`` bytes that it reads.

    So a task that groups whole rows holds as many of them in a large table as
    in a small one, whatever the session's number of shuffle partitions.
    """
    size = _bytes_read(df)
    if size >= 1 << 60:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, size // part, min(cores, size >> 20)), *keys)


def spread(df: DataFrame, key: str, least: int = 50_000, most: int = 250_000) -> DataFrame:
    """Deal ``df`` evenly by its unique ``key``, whatever files or joins it comes from.

    For work that passes over the rows many times.  All cores take part as soon
    as each gets ``least`` rows; no task gets many more than ``most``.
    """
    rows = df.count()
    tasks = max(1, min(df.sparkSession.sparkContext.defaultParallelism, rows // least), -(-rows // most))
    return df.repartition(tasks, key)
