"""Job outputs that replace what an earlier run wrote.

Each write lands in a folder of its own, under a name that readers pass over,
as all names that begin with ``_``.  Once it is complete, the files of the
version before are put aside in such a folder, and the new ones take their
place.  So a plain read of the table's folder gives the newest version alone,
and nothing is deleted.  ``_SUCCESS`` is moved last: without it, a table is
not complete.  Rewriting one partition leaves the others untouched.

Saved models keep a folder for each version, of which the newest counts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketworth.session import _join


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the new content of the table at ``table_dir``; returns that folder."""
    version = new_version()
    waiting = _join(table_dir, f"_new-{version}")
    df.write.parquet(waiting)
    fs, folder = file_system(df.sparkSession, table_dir)
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(start, end, names: list[str]) -> None:
        for name in names:
            if not fs.rename(path(start, name), path(end, name)):
                raise OSError(f"{name} could not be moved from {start} to {end}")

    def content(of) -> list[str]:
        names = [s.getPath().getName() for s in fs.listStatus(of)]
        return [n for n in names if n == "_SUCCESS" or not n.startswith(("_", "."))]

    earlier = path(folder, f"_earlier-{version}")
    before = content(folder)
    if before:
        fs.mkdirs(earlier)
        move(folder, earlier, sorted(before, key=lambda n: n != "_SUCCESS"))
    move(path(waiting), folder, sorted(content(path(waiting)), key=lambda n: n == "_SUCCESS"))
    return table_dir


def commit(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, for writers that leave no such mark themselves."""
    fs, marker = file_system(spark, _join(version, "_SUCCESS"))
    fs.create(marker).close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a saved model, or None."""
    fs, p = file_system(spark, table_dir)
    if not fs.exists(p):
        return None
    committed = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                committed.append(st.getPath().toString())
    return max(committed) if committed else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table at ``table_dir``, or None if it was never completely written."""
    fs, marker = file_system(spark, _join(table_dir, "_SUCCESS"))
    return spark.read.parquet(table_dir) if fs.exists(marker) else None


def publish_partition(df: DataFrame, table_dir: str, column: str, value: str) -> str:
    """Write ``df`` as the new content of one partition ``column=value`` of a partitioned table."""
    return publish(df.drop(column), _join(table_dir, f"{column}={value}"))


def read_partitioned(spark: SparkSession, table_dir: str, column: str) -> DataFrame | None:
    """Union of all complete partitions, with the partition column restored."""
    from pyspark.sql import functions as F

    fs, p = file_system(spark, table_dir)
    if not fs.exists(p):
        return None
    frames = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            part = read_current(spark, st.getPath().toString())
            if part is not None:
                frames.append(part.withColumn(column, F.lit(name.split("=", 1)[1])))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
